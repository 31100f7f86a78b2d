"""Volume and freshness checks that detect silent failures in the daily job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.times import SECONDS_PER_HOUR, utc_day, whole_seconds_between
from cartload.functions.values import parse_timestamp
from cartload.settings import INCREMENTAL
from cartload.sources.feeds import Feeds
from cartload.sources.runs import read_runs

# The feeds that contain each daily run's incremental changes.
CHANGE_FEEDS = (
    "paged_orders",
    "paged_customers",
    "product_pages",
    "order_transactions",
    "bulk_attributes",
)

# Number of previous runs in the row count baseline, and the factor by which a batch may deviate.
BASELINE_RUN_COUNT = 7
VOLUME_TOLERANCE = 2

# A daily job should load a change within 24 hours, plus a grace period for a late start.
OVERDUE_HOURS = 26


def delivery_volume_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect volume anomalies by comparing each daily run's row count per feed with earlier runs.

    A fetcher that stops after one page, or fetches everything, fails no load and is only caught here.
    `usual_rows` is the median of the previous seven non-empty daily batches, so outages do not skew
    the baseline. The `verdict` is `missing`, `low`, `high`, `normal`, or `unknown` if no baseline exists.
    """
    feeds = Feeds(spark, input_dir)
    feed_dfs = (
        feeds.read(feed).select(F.lit(feed).alias("feed"), "batch_id")
        for feed in CHANGE_FEEDS
    )
    row_counts = reduce(DataFrame.union, feed_dfs).groupBy("feed", "batch_id").count()
    expected_batches = read_runs(feeds, INCREMENTAL).select(
        F.explode(F.lit(list(CHANGE_FEEDS))).alias("feed"), "batch_id"
    )
    # These window partitions are small, with at most one row per run.
    row_count = F.col("rows_delivered")
    baseline = F.col("usual_rows")
    median_window = Window.partitionBy("feed", row_count > 0).orderBy("batch_id")
    rolling_median = F.percentile(row_count, 0.5).over(
        median_window.rowsBetween(1 - BASELINE_RUN_COUNT, 0)
    )
    feed_window = Window.partitionBy("feed").orderBy("batch_id")
    previous_median = F.last("recent", True).over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    volume_status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count * VOLUME_TOLERANCE < baseline, "low")
        .when(row_count > baseline * VOLUME_TOLERANCE, "high")
        .otherwise("normal")
    )
    return (
        expected_batches.join(row_counts, ["feed", "batch_id"], "left")
        .select(
            "feed", "batch_id", F.coalesce("count", F.lit(0)).alias("rows_delivered")
        )
        .withColumn("recent", F.when(row_count > 0, rolling_median))
        .withColumn("usual_rows", previous_median)
        .withColumn("verdict", volume_status)
        .drop("recent")
    )


def change_loading_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the load latency of order changes by the day on which they occurred.

    Latency is the time from a version's `updated_at` to the start of the first daily run that loads
    it, and is `overdue` above 26 hours. See `missed_changes_audit` for versions that no run loaded.
    """
    feeds = Feeds(spark, input_dir)
    changes = feeds.read("paged_orders").select(
        "batch_id", "id", parse_timestamp("updated_at").alias("at")
    )
    latency_seconds = F.greatest(whole_seconds_between("at", F.min("as_of")), F.lit(0))
    return (
        changes.join(read_runs(feeds, INCREMENTAL), "batch_id")
        .filter(F.col("at") >= F.col("cutoff"))
        .groupBy("id", "at")
        .agg(latency_seconds.alias("seconds"))
        .groupBy(utc_day("at").alias("day"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("seconds") > OVERDUE_HOURS * SECONDS_PER_HOUR).alias(
                "overdue"
            ),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
