"""Marketing attribution from the key/value attributes that the storefront attaches to each order.

Most values have two possible sources: a flat attribute, and the JSON context stored in another
attribute. The flat value takes precedence unless it is missing or empty. Keys are case-sensitive,
a duplicate key resolves to its last entry even if that is null, and a malformed context is ignored.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartload.functions.documents import quote_json_numbers, with_object
from cartload.functions.fields import first_non_empty, sql_string_literal
from cartload.functions.values import parse_timestamp
from cartload.operators.conform import conform_to_schema
from cartload.schemas import table_schema
from cartload.settings import ATTRIBUTE_LAYOUT, AttributeLayout
from cartload.sources.runs import filter_by_runs

IS_ORDER = "has_name AND NOT has_parent"
ORDER_ID = "substring_index(id, '/', -1)"


def filter_recently_changed(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs' lines, excluding those updated before the cutoff, in either run mode.

    Lines without `updatedAt` are kept: the export often omits it because the source has already
    applied the load window.
    """
    is_before_cutoff = parse_timestamp("updatedAt") < F.col("cutoff")
    return filter_by_runs(lines, runs, ~is_before_cutoff.eqNullSafe(True))


def order_attributes(
    lines: DataFrame, layout: AttributeLayout = ATTRIBUTE_LAYOUT
) -> DataFrame:
    """Build one `order_attributes` row per order line of the parsed export, without a shuffle."""
    attributed = with_attributes(lines.filter(IS_ORDER), layout, layout)
    return conform_to_schema(
        attributed.withColumn(
            "raw_attributes", F.when(F.size("_bag") > 0, F.to_json("_bag"))
        ),
        table_schema("order_attributes"),
        {"order_id": ORDER_ID, "order_name": "name", "created_at": "createdAt"},
    )


def with_attributes(
    orders: DataFrame, columns: Iterable[str], layout: AttributeLayout
) -> DataFrame:
    """Add the named attribution columns, parsed from `customAttributes`."""
    paths = {column: layout[column].context_path for column in columns}
    context_columns = [column for column, path in paths.items() if path]
    df = with_attribute_map(orders)
    exprs = {column: attribute_value_sql(layout[column].key) for column in paths}
    if context_columns:
        df = with_context(
            df, [paths[column] for column in context_columns], layout["ctx"].key
        )
        # Use a single zip_with over two arrays. A conditional per column would make the generated
        # method too large for the JVM to compile.
        flat_sql = ", ".join(exprs[column] for column in context_columns)
        context_sql = ", ".join(
            f"context.{paths[column]}" for column in context_columns
        )
        coalesced_sql = f"zip_with(array({flat_sql}), array({context_sql}), (a, b) -> {first_non_empty('a', 'b')})"
        df = df.selectExpr("*", f"{coalesced_sql} AS _chosen")
        exprs.update(
            {
                column: f"_chosen[{index}]"
                for index, column in enumerate(context_columns)
            }
        )
    return df.selectExpr(
        "*", *(f"{expr} AS {column}" for column, expr in exprs.items())
    )


def with_attribute_map(orders: DataFrame) -> DataFrame:
    """Convert `customAttributes` to the map read by `attribute_value_sql`, in first-seen key order.

    Most orders have no empty or duplicate keys, so their entries skip deduplication.
    """
    keys = "array_except(customAttributes.key, array('', NULL))"
    position_from_end = "int(array_position(reverse(customAttributes.key), wanted))"
    last_entries = f"transform({keys}, wanted -> element_at(customAttributes, -{position_from_end}))"
    entries = (
        f"if(size({keys}) = size(customAttributes), customAttributes, {last_entries})"
    )
    return orders.selectExpr("*", f"map_from_entries({entries}) AS _bag")


def with_context(df: DataFrame, paths: Sequence[str], context_key: str) -> DataFrame:
    """Add a `context` struct with the values at the dotted `paths`. Requires `with_attribute_map`.

    The context is null unless its text is one complete JSON object. Numbers are kept as strings,
    because analytics IDs such as `1608610563.10` only look numeric.
    """
    quoted_df = df.withColumn(
        "_context_text", quote_json_numbers(F.expr(attribute_value_sql(context_key)))
    )
    return with_object(quoted_df, "_context_text", _context_schema(paths), "context")


def attribute_value_sql(key: str) -> str:
    """Return SQL for the value of the last attribute with `key`. Requires `with_attribute_map`."""
    return f"_bag[{sql_string_literal(key)}]"


def _context_schema(paths: Sequence[str]) -> StructType:
    schema = StructType()
    for name in dict.fromkeys(path.partition(".")[0] for path in paths):
        nested_paths = [
            path.partition(".")[2] for path in paths if path.startswith(f"{name}.")
        ]
        schema.add(
            name, _context_schema(nested_paths) if nested_paths else StringType()
        )
    return schema
