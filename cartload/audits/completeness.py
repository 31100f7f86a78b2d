"""Completeness checks across all daily incremental loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.times import SECONDS_PER_HOUR, utc_day, format_utc_timestamp
from cartload.functions.values import (
    sum_quantity,
    parse_timestamp,
    safe_cast_sql,
    parse_integer,
)
from cartload.operators.joins import lookup
from cartload.operators.ordering import gaps
from cartload.operators.timelines import carry
from cartload.settings import INCREMENTAL
from cartload.sources.feeds import Feeds
from cartload.sources.runs import read_runs
from cartload.tables.products import product_records
from cartload.tables.transactions import transaction_records

CANDIDATE_LOOKBACK_HOURS = (12, 24, 36, 48, 72, 96, 168, 336)

FOREIGN_KEY_RELATIONSHIPS = (
    "order_customer",
    "line_product",
    "line_variant",
    "response_order",
    "transaction_parent",
)


def lookback_window_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the order records that each daily run's lookback window drops, keeps and reloads.

    `uncovered_seconds` is the gap between the previous run and this run's cutoff. Any change made
    during that gap would have been missed.
    """
    feeds = Feeds(spark, input_dir)
    is_kept = F.col("updated_at") >= F.col("cutoff")
    version_counts = (
        _read_order_versions(feeds)
        .join(read_runs(feeds, INCREMENTAL), "batch_id")
        .groupBy(
            "batch_id",
            is_kept.alias("is_kept"),
            F.when(is_kept, F.struct("order_id", "updated_at")).alias("version"),
        )
        .count()
    )
    # Duplicates are already aggregated, so this window sees one row per version and run.
    first_run = F.min("batch_id").over(Window.partitionBy("version"))

    def count_records_where(condition: str) -> Column:
        return sum_quantity(F.when(F.expr(condition), F.col("count")))

    batch_counts = (
        version_counts.withColumn("first_run", first_run)
        .groupBy("batch_id")
        .agg(
            count_records_where("is_kept IS NULL").alias("undated"),
            count_records_where("NOT is_kept").alias("too_old"),
            count_records_where("is_kept").alias("kept"),
            count_records_where("is_kept AND first_run < batch_id").alias(
                "seen_before"
            ),
        )
    )
    # This window is unpartitioned, but it only sees one row per run.
    previous_start = F.lag(F.unix_seconds("as_of")).over(Window.orderBy("batch_id"))
    return (
        read_runs(feeds)
        .withColumn("gap", F.unix_seconds("cutoff") - previous_start)
        .filter(F.col("run_mode") == INCREMENTAL)
        .join(batch_counts, "batch_id", "left")
        .select(
            "batch_id",
            format_utc_timestamp("cutoff").alias("cutoff"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in batch_counts.columns[1:]
            ),
            F.expr("if(gap < 0, 0, gap) AS uncovered_seconds"),
        )
    )


def lookback_window_tuning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the order versions that each candidate lookback window would load and miss.

    Includes every order version since the first run, whether from a daily run or a backfill.
    `versions_lost` counts versions outside every daily run's window. `rows_loaded` counts a version
    once per window that contains it, which measures the reprocessing cost of a longer lookback.
    """
    feeds = Feeds(spark, input_dir)
    first_run_start = feeds.read("load_runs").agg(F.min("as_of")).scalar()
    versions = (
        _read_order_versions(feeds)
        .filter(F.col("updated_at") > first_run_start)
        .drop("batch_id")
    )
    max_lookback_days = max(CANDIDATE_LOOKBACK_HOURS) // 24 + 1
    run_starts_by_day = (
        read_runs(feeds, INCREMENTAL)
        .withColumn(
            "day",
            F.explode(
                F.sequence(utc_day("as_of") - max_lookback_days, utc_day("as_of"))
            ),
        )
        .groupBy("day")
        .agg(F.collect_list("as_of").alias("starts"))
    )

    def is_in_window(run_start: Column) -> Column:
        age_seconds = F.unix_seconds(run_start) - F.unix_seconds("updated_at")
        return (run_start >= F.col("updated_at")) & (
            age_seconds <= F.col("lookback_hours") * SECONDS_PER_HOUR
        )

    versions_with_day = versions.distinct().withColumn("day", utc_day("updated_at"))
    return (
        lookup(versions_with_day, run_starts_by_day, ["day"], "left")
        .withColumn("lookback_hours", F.explode(F.lit(list(CANDIDATE_LOOKBACK_HOURS))))
        .withColumn(
            "loads",
            F.coalesce(F.array_size(F.filter("starts", is_in_window)), F.lit(0)),
        )
        .groupBy("lookback_hours")
        .agg(
            F.sum("loads").alias("rows_loaded"),
            F.count_if(F.col("loads") > 0).alias("versions_loaded"),
            F.count_if(F.col("loads") == 0).alias("versions_lost"),
        )
    )


def missed_changes_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order versions since the first run that no daily run loaded, e.g. after a long outage.

    `next_loaded_at` is the `updated_at` of the order's next loaded version, if any. `in_window`
    distinguishes late-arriving versions from those outside every run's lookback window.
    """
    feeds = Feeds(spark, input_dir)
    daily_runs = read_runs(feeds, INCREMENTAL)
    first_run_start = feeds.read("load_runs").agg(F.min("as_of")).scalar()
    versions = (
        _read_order_versions(feeds)
        .filter(F.col("updated_at") > first_run_start)
        .join(daily_runs, "batch_id", "left")
        .groupBy("order_id", "updated_at")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.expr("bool_or(updated_at >= cutoff) IS TRUE AS loaded"),
        )
        .withColumn("next_loaded_at", F.when(F.col("loaded"), F.col("updated_at")))
    )
    missed_versions = carry(
        versions, ["order_id"], "updated_at", "next_loaded_at", backwards=True
    ).filter("NOT loaded")
    windows_by_day = (
        daily_runs.withColumn(
            "day", F.explode(F.sequence(utc_day("cutoff"), utc_day("as_of")))
        )
        .groupBy("day")
        .agg(F.collect_list(F.struct("cutoff", "as_of")).alias("windows"))
    )
    in_window_sql = "run.cutoff <= updated_at AND updated_at <= run.as_of"
    missed_with_day = missed_versions.withColumn("day", utc_day("updated_at"))
    return lookup(missed_with_day, windows_by_day, ["day"], "left").selectExpr(
        "order_id",
        "updated_at",
        "first_batch_id",
        "next_loaded_at",
        f"exists(windows, run -> {in_window_sql}) IS TRUE AS in_window",
    )


def order_number_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranges of order numbers missing from both the bulk and the paged order feeds."""
    feeds = Feeds(spark, input_dir)
    bulk_df = feeds.parsed("bulk_orders", "number").filter(
        "has_number AND NOT has_parent"
    )
    paged_df = feeds.read("paged_orders").select("order_number")
    order_numbers = paged_df.union(bulk_df.select(parse_integer("number")))
    return gaps(order_numbers, "order_number").selectExpr(
        "*", "gap_end - gap_start + 1 AS missing"
    )


def broken_references_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check referential integrity by counting the referenced and missing ids per foreign key."""
    feeds = Feeds(spark, input_dir)
    variant_ids = F.expr(
        f"transform(variants, variant -> {safe_cast_sql('variant.id', 'bigint')})"
    )
    id_dfs = [
        _explode_reference_ids(
            feeds.read("paged_orders"),
            names={
                "order_customer": F.array("customer.id"),
                "line_product": F.col("line_items.product_id"),
                "line_variant": F.col("line_items.variant_id"),
            },
            delivers={"response_order": F.array("id")},
        ),
        _explode_reference_ids(
            feeds.read("paged_customers"),
            names={},
            delivers={"order_customer": F.array("id")},
        ),
        _explode_reference_ids(
            product_records(feeds.spread("product_pages"), "variants.id"),
            names={},
            delivers={
                "line_product": F.array("product_id"),
                "line_variant": variant_ids,
            },
        ),
        _explode_reference_ids(
            feeds.read("order_transactions"),
            names={"response_order": F.array("request_order_id")},
            delivers={},
        ),
        _explode_reference_ids(
            transaction_records(feeds.spread("order_transactions"), "parent_id"),
            names={"transaction_parent": F.array(parse_integer("parent_id"))},
            delivers={"transaction_parent": F.array("transaction_id")},
        ),
    ]
    referenced_ids = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("link", "id")
        .agg(
            F.bool_or("delivered").alias("delivered"),
            F.bool_and("delivered").alias("unnamed"),
        )
        .filter("NOT unnamed")
    )
    all_relationships = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FOREIGN_KEY_RELATIONSHIPS))).alias("link")
    )
    missing_id = F.when(~F.col("delivered"), F.col("id"))
    return (
        referenced_ids.unionByName(all_relationships, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.count("id").alias("referenced"),
            F.count(missing_id).alias("missing"),
            F.min(missing_id).alias("least_missing"),
        )
    )


def _read_order_versions(feeds: Feeds) -> DataFrame:
    return feeds.read("paged_orders").select(
        "batch_id",
        F.col("id").alias("order_id"),
        parse_timestamp("updated_at").alias("updated_at"),
    )


def _explode_reference_ids(
    df: DataFrame, names: dict[str, Column], delivers: dict[str, Column]
) -> DataFrame:
    """Explode arrays of keys into one row per `link` and non-null `id`.

    `names` maps each relationship to a record's foreign keys, and `delivers` to its primary keys.
    """
    id_structs = [
        F.struct(
            F.lit(link).alias("link"),
            F.lit(delivered).alias("delivered"),
            ids.alias("ids"),
        )
        for delivered, ids_by_link in ((False, names), (True, delivers))
        for link, ids in ids_by_link.items()
    ]
    id_arrays_df = df.select(F.inline(F.array(*id_structs)))
    return id_arrays_df.select(
        "link", "delivered", F.explode("ids").alias("id")
    ).dropna(subset="id")
