"""Deduplication of the record versions produced by overlapping deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest `version_cols` for each key. Nulls sort lowest.

    Partial aggregation means each task shuffles at most one row per key, regardless of the number
    of duplicates. Select only the required columns before calling this.
    """
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(version_cols)})) AS _winner"
    )
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_winner.*")


def get_latest_updates(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    replaced_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest incoming row per non-null key if it is new or newer than the existing row.

    `existing` must have at most one row per key. If `replaced_cols` is given, their values in the
    existing row are added as a `replaced` struct. Keys are unique on both sides of the join, so it
    reuses the shuffle from deduplication.
    """
    return filter_newer_records(
        latest(incoming, keys, version_cols),
        existing,
        keys,
        version_cols,
        replaced_cols,
    )


def filter_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    replaced_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `get_latest_updates`, for `incoming` rows already deduplicated with `latest`."""
    version_expr = f"struct({', '.join(version_cols)})"
    replaced_exprs = (
        [f"struct({', '.join(replaced_cols)}) AS replaced"] if replaced_cols else []
    )
    existing_versions = existing.selectExpr(
        *keys, f"{version_expr} AS _held", *replaced_exprs
    )
    joined = incoming.join(existing_versions, list(keys), "left")
    return joined.filter(f"_held IS NULL OR {version_expr} > _held").drop("_held")
