"""Point-in-time backlog of orders awaiting shipment at each run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.times import SECONDS_PER_DAY
from cartload.functions.values import (
    parse_money,
    sum_quantity,
    parse_timestamp,
    sum_money,
)
from cartload.operators.timelines import build_validity_periods
from cartload.operators.versions import latest
from cartload.sources.feeds import Feeds, collect_by_run
from cartload.tables.current import is_sale, record_versions

AGE_THRESHOLD_DAYS = {"over_2_days": 2, "over_7_days": 7}


def open_orders_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count, value and age of the orders that were open at the start of each run.

    An order's state at a given time is its latest version as of that time, regardless of when the
    version arrived. Each open period is mapped to the range of runs it covers, and the periods are
    pre-aggregated by range before being exploded into individual runs.
    """
    feeds = Feeds(spark, input_dir)
    runs_df = feeds.read("load_runs")
    run_starts = sorted(
        collect_by_run(runs_df.select("batch_id", F.unix_micros("as_of"))).values()
    )

    status = F.col("fulfillment_status")
    created_at = parse_timestamp("created_at")
    is_open = (
        is_sale()
        & parse_timestamp("closed_at").isNull()
        & ~status.eqNullSafe("fulfilled")
    )
    order_state = F.struct(
        created_at.alias("created_at"),
        status.eqNullSafe("partial").alias("is_partial"),
        parse_money("current_total_price").alias("value"),
    )
    versions_df = record_versions(
        feeds.read("paged_orders"),
        "order_id",
        open=F.when(is_open & created_at.isNotNull(), order_state),
    )
    deduplicated_df = latest(
        versions_df.dropna(subset="updated_at"), ["order_id", "updated_at"], ["seq"]
    )

    created_micros = F.unix_micros("open.created_at")
    bounds = {
        "first_run": F.greatest(F.unix_micros("updated_at"), created_micros),
        "end_run": F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1)),
        **{
            name: created_micros + days * SECONDS_PER_DAY * 10**6 + 1
            for name, days in AGE_THRESHOLD_DAYS.items()
        },
    }
    backlog_by_run_df = (
        build_validity_periods(deduplicated_df, ["order_id"], "updated_at", ["open"])
        .dropna(subset="open")
        .select(
            "open.*",
            *(
                _count_runs_before(bound, run_starts).alias(name)
                for name, bound in bounds.items()
            ),
        )
        .groupBy(*bounds)
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_partial").alias("partial"),
            F.sum("value").alias("value"),
            F.min("created_at").alias("oldest"),
        )
        .selectExpr(
            "*",
            "explode(if(first_run < end_run, sequence(first_run, end_run - 1), NULL)) AS run",
        )
    )
    aged_order_counts = (
        sum_quantity(F.when(F.col("run") >= F.col(name), F.col("orders"))).alias(name)
        for name in AGE_THRESHOLD_DAYS
    )
    # An unpartitioned window is safe here because there is only one row per run.
    indexed_runs_df = runs_df.withColumn(
        "run", F.row_number().over(Window.orderBy("as_of")) - 1
    )
    return (
        indexed_runs_df.join(backlog_by_run_df, "run", "left")
        .groupBy("batch_id")
        .agg(
            sum_quantity("orders").alias("open_orders"),
            sum_quantity("partial").alias("partly_shipped"),
            *aged_order_counts,
            sum_money("value").alias("open_value"),
            F.min("oldest").alias("oldest_created_at"),
        )
    )


def _count_runs_before(timestamp_micros: Column, run_starts: list[int]) -> Column:
    """Count the sorted `run_starts` that are earlier than a timestamp, using binary search."""
    starts_array = F.expr(
        f"CAST(array({', '.join(map(str, run_starts))}) AS ARRAY<BIGINT>)"
    )
    steps = F.lit([2**bit for bit in range(len(run_starts).bit_length(), -1, -1)])

    def apply_search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, count + step - 1) < timestamp_micros, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), apply_search_step)
