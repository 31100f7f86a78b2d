"""Time-series operators over each key's rows.

A window partitioned only by key would send all rows of a hot key to one task. These operators
first partition by key and UTC day, then link the days through their few boundary rows. A task
therefore processes either one day of a key or at most three rows for each of its days. The input
must have one row per key and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartload.functions.times import utc_day
from cartload.operators.joins import lookup


def build_validity_periods(
    versions: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every version in which `tracked_cols` changed.

    Comparisons are null-safe. Adds `valid_to`, the start of the next period, and `previous`, a
    struct of the previous period's `time_col` and tracked values. Each is null if there is no
    such period.
    """
    state = F.struct(*tracked_cols)
    snapshot = F.struct(time_col, *tracked_cols)

    def is_unchanged(window: WindowSpec) -> Column:
        return state.eqNullSafe(F.lag(state).over(window))

    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    daily_changes = (
        versions.withColumn("_day", utc_day(time_col))
        .withColumn("_repeats", is_unchanged(day_window))
        .filter("NOT _repeats")
        .withColumns(
            {
                "_place": F.row_number().over(day_window),
                "previous": F.lag(snapshot).over(day_window),
                "valid_to": F.lead(time_col).over(day_window),
            }
        )
    )
    # A day's first row may just repeat the previous day's state. If it is dropped, the second row
    # becomes the first, so both are boundary rows.
    is_day_start = F.col("_place") <= 2
    boundary_window = _cross_day_window(
        keys, is_day_start | F.col("valid_to").isNull()
    ).orderBy(time_col)
    is_continuation = (F.col("_place") == 1) & is_unchanged(boundary_window)
    period_starts = daily_changes.withColumn("_repeats", is_continuation).filter(
        "NOT _repeats"
    )
    return period_starts.select(
        *versions.columns,
        F.coalesce("valid_to", F.lead(time_col).over(boundary_window)).alias(
            "valid_to"
        ),
        F.when(is_day_start, F.lag(snapshot).over(boundary_window))
        .otherwise(F.col("previous"))
        .alias("previous"),
    )


def carry(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    backwards: bool = False,
) -> DataFrame:
    """Forward-fill nulls in `value_col` within each key, or backward-fill if `backwards` is set."""
    sort_order = F.desc(time_col) if backwards else F.asc(time_col)
    day_window = Window.partitionBy(*keys, "_day")
    ordered_day_window = day_window.orderBy(sort_order)
    is_day_end = F.col("_closes_day")
    preceding_days_window = (
        _cross_day_window(keys, is_day_end)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_non_null = F.last(value_col, ignorenulls=True)
    return (
        df.withColumn("_day", utc_day(time_col))
        .withColumns(
            {
                value_col: last_non_null.over(ordered_day_window),
                "_closes_day": F.lead(time_col).over(ordered_day_window).isNull(),
            }
        )
        .withColumn(
            "_opening", F.when(is_day_end, last_non_null.over(preceding_days_window))
        )
        .withColumn(
            value_col,
            F.coalesce(
                value_col, F.first("_opening", ignorenulls=True).over(day_window)
            ),
        )
        .select(*df.columns)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Join each row to its key's latest event with `event_time_col` at or before `time_col`.

    Rows with a null key, a null timestamp or no matching event get nulls. Events must be unique
    per key and `event_time_col`. Each distinct key and timestamp is looked up once, regardless of
    how many rows share it, and no row is compared with more than one event.
    """
    join_keys = [*keys, time_col]
    payload = F.struct(*(column for column in events.columns if column not in keys))
    timeline = (
        events.select(
            *keys, F.col(event_time_col).alias(time_col), payload.alias("_event")
        )
        .unionByName(df.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.first("_event", ignorenulls=True).alias("_event"))
    )
    filled_timeline = carry(timeline, keys, time_col, "_event")
    return lookup(df, filled_timeline, join_keys, "left").select(
        *df.columns, "_event.*"
    )


def _cross_day_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Return a window that partitions boundary rows by key and all other rows by key and day."""
    return Window.partitionBy(*keys, F.when(~is_boundary, F.col("_day")))
