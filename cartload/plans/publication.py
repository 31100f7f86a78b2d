"""Jobs that publish warehouse tables as plain folders and report their load status."""

from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.times import format_utc_timestamp
from cartload.plans.merges import merge_orders
from cartload.plans.store import ALL_MODES, get_run_modes, run_store
from cartload.schemas import TABLES
from cartload.session import LOAD_SETTINGS, configured, run_in_parallel, materialize
from cartload.settings import BACKFILL
from cartload.sinks.publishing import PublishedFolder, publish
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds


def warehouse_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all pending runs, then return each table's high-water mark, lag and missed runs."""
    warehouse = Warehouse(spark, output_dir)
    run_store(spark, input_dir, warehouse.folder, ALL_MODES)
    return get_table_status(warehouse)


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """Return the load status of each of the ten tables, reading only the warehouse.

    `latest` is the table's maximum creation time, the high-water mark from which the payments job
    would resume. `lag_seconds` is how far it trails the start of the last run. Both are null for a
    missing or empty table. `missed_batch_ids` lists the runs that never reached the table.
    """
    run_starts = warehouse.run_starts()
    last_run_start = F.lit(max(run_starts.values(), default=None)).cast("long")

    def build_status_row(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        high_water_mark = F.max(
            "created_at" if "created_at" in df.columns else "order_created_at"
        )
        missed_runs = sorted(run_starts.keys() - warehouse.reached_runs(table_name))
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("rows_total"),
            format_utc_timestamp(high_water_mark).alias("latest"),
            (last_run_start - F.unix_seconds(high_water_mark)).alias("lag_seconds"),
            F.lit(missed_runs).cast("array<bigint>").alias("missed_batch_ids"),
        )

    return reduce(DataFrame.union, map(build_status_row, TABLES))


def warehouse_publish(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten tables and `current_orders` to `<output>/published` as they are loaded.

    Edition 1 is published before the last backfill, so readers have data while it loads, and
    edition 2 after all runs. Edition 3 tries to publish empty tables, which must be a no-op.
    """
    feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    run_modes = get_run_modes(feeds, ALL_MODES)
    backfill_runs = [run for run, mode in run_modes.items() if mode == BACKFILL]
    earlier_runs = {
        run for run in run_modes if backfill_runs and run < backfill_runs[-1]
    }

    def load_tables(runs: set[int]) -> dict[str, DataFrame]:
        # The merge reads the feeds rather than the loaded tables, so both can run in parallel.
        tasks = (
            lambda: run_store(spark, input_dir, warehouse.folder, ALL_MODES, runs),
            lambda: merge_orders(
                feeds.only(runs), f"{warehouse.folder}/current_orders"
            ).read(),
        )
        with configured(spark, LOAD_SETTINGS):
            _, current_orders_df = run_in_parallel(spark, call, tasks)
        tables = {name: warehouse.read(name) for name in TABLES}
        return {**tables, "current_orders": current_orders_df.drop("seq", "paged_seq")}

    folder = f"{warehouse.folder}/published"
    first_report = publish_tables(load_tables(earlier_runs), folder)
    tables = load_tables(run_modes.keys() - earlier_runs)
    second_report = publish_tables(tables, folder)
    third_report = publish_tables(
        {name: df.limit(0) for name, df in tables.items()}, folder
    )
    edition_reports = (
        report.selectExpr(f"{edition}L AS edition", "*")
        for edition, report in enumerate((first_report, second_report, third_report), 1)
    )
    return reduce(DataFrame.union, edition_reports)


def publish_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Overwrite each table's copy in `folder`, then read the copies back and summarize them."""
    spark = next(iter(tables.values())).sparkSession

    def publish_table(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        status = "replaced" if publish(tables[name], path, replace=True) else "skipped"
        return (
            PublishedFolder(spark, path)
            .read("batch_id BIGINT")
            .groupBy("batch_id")
            .count()
            .agg(
                F.lit(name).alias("table_name"),
                F.lit(status).alias("status"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("rows_total"),
                F.count("batch_id").alias("batches"),
                F.min("batch_id").alias("first_batch_id"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )

    with configured(spark, LOAD_SETTINGS):
        reports = run_in_parallel(spark, publish_table, tables)
    return materialize(reduce(DataFrame.union, reports))
