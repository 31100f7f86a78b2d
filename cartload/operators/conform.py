"""Projection of source records onto a fixed table schema."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cartload.functions.values import safe_cast_sql

_LINEAGE_COLUMNS = {"batch_id": "batch_id", "seq": "seq"}


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str | None] | None = None,
    default_expr: Callable[[str], str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project `df` onto exactly the columns and types of `schema`, followed by those in `keep`.

    `column_mapping` maps a target column to its source SQL expression, or to None if the source
    lacks it. Unmapped columns use `default_expr(column)` if given, and otherwise the source column
    of the same name if there is one. Strings that cannot be cast to the target type become null.
    """
    explicit_exprs = {**_LINEAGE_COLUMNS, **(column_mapping or {})}
    fallback = default_expr or {column: column for column in df.columns}.get
    source_exprs = {
        name: explicit_exprs[name] if name in explicit_exprs else fallback(name)
        for name in schema.names
    }
    projected = df.selectExpr(
        *(f"{source or 'NULL'} AS {name}" for name, source in source_exprs.items()),
        *keep,
    )
    return projected.selectExpr(
        *map(_build_cast_expr, projected.schema.fields, schema.fields), *keep
    )


def _build_cast_expr(source: StructField, target: StructField) -> str:
    name = target.name
    data_type = target.dataType.simpleString()
    if source.dataType == target.dataType:
        return name
    if isinstance(source.dataType, StringType):
        return f"{safe_cast_sql(name, data_type)} AS {name}"
    return f"CAST({name} AS {data_type}) AS {name}"
