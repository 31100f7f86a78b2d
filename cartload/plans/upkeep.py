"""Maintenance jobs for loaded tables: compaction, enrichment and high-water marks."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.times import format_utc_timestamp
from cartload.functions.values import parse_timestamp
from cartload.operators.joins import lookup
from cartload.operators.versions import latest
from cartload.plans.store import run_store
from cartload.sinks.table import Table
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds, batch_id_filter, malformed_texts
from cartload.sources.runs import read_runs
from cartload.tables import bulk_orders
from cartload.tables.paged_orders import filter_orders_for_runs
from cartload.tables.transactions import requested_transactions


def compact_orders(table: Table, daily_runs: Collection[int]) -> DataFrame:
    """Deduplicate `orders` to one row per order version, partitioned by order month.

    Paged rows from `daily_runs` take precedence over bulk rows, which lack some columns; ties go to
    the latest arrival. Rows with a null id are not treated as duplicates and are all kept. Readers
    see the old table until the rewrite is complete. Returns, per month, the row counts before and
    after compaction and the number of distinct orders.
    """
    original_df = table.read_partitioned()
    flagged_df = original_df.dropna(subset="order_id").withColumn(
        "is_paged", batch_id_filter(daily_runs)
    )
    deduplicated_df = latest(
        flagged_df, ["order_id", "updated_at"], ["is_paged", "seq"]
    ).drop("is_paged")
    table.replace(
        deduplicated_df.unionByName(original_df.filter("order_id IS NULL")),
        partitioned=True,
    )

    before_df = original_df.selectExpr(
        "order_month", "false AS kept", "NULL AS order_id"
    )
    after_df = table.read_partitioned().selectExpr(
        "order_month", "true AS kept", "order_id"
    )
    return (
        before_df.unionByName(after_df)
        .groupBy("order_month")
        .agg(
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_after"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def orders_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pending daily loads of `orders`, then drop duplicates from overlapping windows."""
    warehouse = Warehouse(spark, output_dir)
    report = run_store(spark, input_dir, warehouse.folder, tables=["orders"])
    return compact_orders(warehouse.table("orders"), [run for run, _ in report.loads])


def refund_lines_with_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich bulk refund lines with the product, variant and SKU missing from their export.

    Values come from the line item in the same backfill; `matched` indicates whether one was found.
    """
    feeds = Feeds(spark, input_dir)
    join_keys = ["batch_id", "order_id", "line_item_id"]
    product_columns = ["product_id", "variant_id", "sku"]
    export_df = feeds.spread("bulk_orders")
    items_df = bulk_orders.line_items(
        export_df, [*join_keys, *product_columns], repeat_with_order=False
    )
    latest_items_df = latest(items_df.dropna(subset=join_keys), join_keys, ["seq"])
    refunds_df = bulk_orders.refunds(feeds.spread("bulk_refunds")).drop("seq")
    return lookup(
        refunds_df.drop(*product_columns), latest_items_df, join_keys, "left"
    ).selectExpr(*refunds_df.columns, "seq IS NOT NULL AS matched")


def get_high_water_mark(warehouse: Warehouse) -> DataFrame:
    """Return one row with the transaction count (`rows_total`) and max `created_at` (`latest`).

    If the table is missing or empty, the high-water mark is null and no error is raised.
    """
    transactions_df = warehouse.read("transactions")
    return transactions_df.agg(
        F.count("*").alias("rows_total"), F.max("created_at").alias("latest")
    )


def transactions_high_water_mark(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the row count and high-water mark of `transactions` after each pending run.

    An interrupted payments job resumes from the high-water mark. The mark starts from the stored
    table, if any, and only a backfill can lower it. Nothing is written.
    """
    feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    pending_runs_df = read_runs(feeds).filter(
        ~batch_id_filter(warehouse.finished_loads("transactions"))
    )
    orders_df = filter_orders_for_runs(feeds.read("paged_orders"), pending_runs_df)
    responses_df = feeds.spread("order_transactions")
    malformed_runs_df = malformed_texts(responses_df, "order_transactions").select(
        "batch_id"
    )
    load_stats_df = (
        requested_transactions(responses_df, orders_df, "created_at")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rows_total"),
            F.max(parse_timestamp("created_at")).alias("latest"),
        )
        .join(malformed_runs_df.distinct(), "batch_id", "left_anti")
    )
    # One row per run from here on. The stored table's row has a null batch_id, so it sorts first.
    run_stats_df = pending_runs_df.join(load_stats_df, "batch_id", "left").unionByName(
        get_high_water_mark(warehouse), allowMissingColumns=True
    )
    overwrite_modes = feeds.settings.replacing_modes("transactions")
    is_overwrite = (
        F.col("run_mode").isin(overwrite_modes) & F.col("rows_total").isNotNull()
    )
    since_overwrite_window = Window.partitionBy("replacements").orderBy("batch_id")
    return (
        run_stats_df.withColumn(
            "replacements", F.count_if(is_overwrite).over(Window.orderBy("batch_id"))
        )
        .select(
            "batch_id",
            F.coalesce(
                F.sum("rows_total").over(since_overwrite_window), F.lit(0)
            ).alias("rows_total"),
            format_utc_timestamp(F.max("latest").over(since_overwrite_window)).alias(
                "latest"
            ),
        )
        .dropna(subset="batch_id")
    )
