"""Exact ranks, order statistics and gaps over groups too large for one task.

Rows are range-partitioned by their sort order. Each range is processed by one task, and combining
the results needs only one summary row per range and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.session import materialize, shuffle_partitions


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_col: Column | str | None = None,
) -> DataFrame:
    """Add `preceding`, the number of earlier rows with the same key, and the key's `total` count.

    `order_by` must uniquely order the rows of each key. If given, `count_col` is the number of
    rows that each row represents, as in a histogram.
    """
    weight = F.lit(1) if count_col is None else count_col
    partitioned = _assign_range_partitions(df, [*keys, *order_by])
    # This window only processes one summary row per range.
    key_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_range",
            (F.sum("_size").over(key_window.orderBy("_range")) - F.col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(key_window).alias("total"),
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding = F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
    local_positions = _repartition_by_range_id(partitioned).withColumn(
        "preceding", preceding
    )
    return lookup(local_positions, offsets, [*keys, "_range"]).selectExpr(
        *df.columns, "_offset + preceding AS preceding", "total"
    )


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's distinct non-null values with `copies`, `preceding` and `total` counts."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    return with_positions(counts, keys, [value_col], "copies")


def value_at_position(value_col: str, position: Column) -> Column:
    """Build an aggregate over a `histogram` that returns the value at a 1-based sort position."""
    contains_position = (position - F.col("preceding")).between(1, F.col("copies"))
    return F.max(F.when(contains_position, F.col(value_col)))


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each key's non-null values, averaging the middle two if needed."""
    midpoint = (F.col("total") + 1) / 2
    median = (
        value_at_position(value_col, F.floor(midpoint))
        + value_at_position(value_col, F.ceil(midpoint))
    ) / 2
    return histogram(df, keys, value_col).groupBy(*keys).agg(median.alias("median"))


def gaps(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return the inclusive ranges of integers missing between the min and max of `sequence_col`."""
    partitioned = _assign_range_partitions(
        df.select(sequence_col).dropna().distinct(), [sequence_col]
    )
    next_value = F.lead(sequence_col).over(
        Window.partitionBy("_range").orderBy(sequence_col)
    )
    within_ranges = _repartition_by_range_id(partitioned).select(
        F.col(sequence_col).alias("_below"), next_value.alias("_above")
    )
    between_ranges = (
        partitioned.groupBy("_range")
        .agg(F.min(sequence_col).alias("_first"), F.max(sequence_col).alias("_below"))
        .select(
            "_below", F.lead("_first").over(Window.orderBy("_range")).alias("_above")
        )
    )
    return (
        within_ranges.unionByName(between_ranges)
        .filter("_above - 1 > _below")
        .selectExpr("_below + 1 AS gap_start", "_above - 1 AS gap_end")
    )


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # Hash partitioning would assign several ranges to some tasks and none to others.
    return df.repartitionById(shuffle_partitions(df.sparkSession), "_range")
