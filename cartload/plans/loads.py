"""Single-table loads, for populating one table without running the whole store job.

Each writes to the warehouse in `output_dir`, or to a new one in the shared folder, and follows the
store job's rules: a malformed or empty delivery leaves the table unchanged.
Loads whose deliveries can be rejected or overwritten return every row that was built, stored or
not, to show what the table is missing. The others return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from cartload.plans.store import ALL_MODES, StoreLoad, get_run_modes
from cartload.settings import BACKFILL, INCREMENTAL
from cartload.sinks.warehouse import SUPERSEDED, WRITTEN, Warehouse
from cartload.sources.feeds import Feeds, collect_batch_ids, batch_id_filter
from cartload.tables.catalog import get_latest_snapshot


def orders_backfill_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `orders` from the latest complete bulk export; return all exports' rows."""
    return _replaced(
        _plan_export_load(spark, input_dir, "orders", "bulk_orders"), output_dir
    )


def line_items_backfill_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `line_items` from the latest complete bulk export; return all exports' rows."""
    return _replaced(
        _plan_export_load(spark, input_dir, "line_items", "bulk_orders"), output_dir
    )


def discounts_backfill_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `discounts` from the latest complete bulk export; return all exports' rows."""
    return _replaced(
        _plan_export_load(spark, input_dir, "discounts", "bulk_orders"), output_dir
    )


def refunds_backfill_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `refunds` from the latest complete refund export; return all exports' rows."""
    return _replaced(
        _plan_export_load(spark, input_dir, "refunds", "bulk_refunds"), output_dir
    )


def transactions_backfill_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `transactions` with all listed orders' payments; return all backfills' rows."""
    return _replaced(
        _plan_mode_load(spark, input_dir, "transactions", BACKFILL), output_dir
    )


def transactions_incremental_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all payments of recently changed orders to `transactions`; return all runs' rows."""
    return _load_and_read_all_runs(
        _plan_mode_load(spark, input_dir, "transactions", INCREMENTAL), output_dir
    )


def discount_catalog_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `discount_catalog` with the latest complete snapshot, and return the table."""
    feeds = Feeds(spark, input_dir)
    run_modes = dict.fromkeys(get_latest_snapshot(feeds), BACKFILL)
    return _load_and_read_table(
        StoreLoad(feeds, run_modes, ["discount_catalog"]), output_dir
    )


def orders_incremental_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the orders changed in each daily run's window to `orders`, and return the table."""
    return _load_and_read_table(
        _plan_mode_load(spark, input_dir, "orders", INCREMENTAL), output_dir
    )


def line_items_incremental_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all line items of recently changed orders to `line_items`, and return the table."""
    return _load_and_read_table(
        _plan_mode_load(spark, input_dir, "line_items", INCREMENTAL), output_dir
    )


def discounts_incremental_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the discounts of recently changed orders to `discounts`, and return the table."""
    return _load_and_read_table(
        _plan_mode_load(spark, input_dir, "discounts", INCREMENTAL), output_dir
    )


def refunds_incremental_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the refund lines of recently changed orders to `refunds`, and return the table."""
    return _load_and_read_table(
        _plan_mode_load(spark, input_dir, "refunds", INCREMENTAL), output_dir
    )


def customers_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append customers from backfills and daily runs to `customers`, and return the table."""
    return _load_and_read_table(
        _plan_mode_load(spark, input_dir, "customers", ALL_MODES), output_dir
    )


def products_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append products from backfills and daily runs to `products`; return all runs' rows."""
    return _load_and_read_all_runs(
        _plan_mode_load(spark, input_dir, "products", ALL_MODES), output_dir
    )


def variants_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the variants of each loaded product to `variants`; return all runs' rows."""
    return _load_and_read_all_runs(
        _plan_mode_load(spark, input_dir, "variants", ALL_MODES), output_dir
    )


def order_attributes_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append recently changed orders' attribution to `order_attributes`; return all runs' rows."""
    return _load_and_read_all_runs(
        _plan_mode_load(spark, input_dir, "order_attributes", ALL_MODES), output_dir
    )


def orders_union_dialects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest complete bulk export and all later incremental runs into `orders`.

    The source formats are not normalized: bulk rows keep their upper-case statuses and JSON tags.
    """
    warehouse = Warehouse(spark, output_dir)
    _load_latest_backfill(
        _plan_export_load(spark, input_dir, "orders", "bulk_orders"), warehouse
    )
    _plan_mode_load(spark, input_dir, "orders", INCREMENTAL).run(warehouse)
    return warehouse.read("orders")


def _plan_export_load(
    spark: SparkSession, input_dir: str, table_name: str, feed: str
) -> StoreLoad:
    """Plan each delivery as a backfill, even without a run record: full exports need no window."""
    feeds = Feeds(spark, input_dir)
    return StoreLoad(
        feeds,
        dict.fromkeys(collect_batch_ids(feeds.read(feed)), BACKFILL),
        [table_name],
    )


def _plan_mode_load(
    spark: SparkSession, input_dir: str, table_name: str, mode: str
) -> StoreLoad:
    feeds = Feeds(spark, input_dir)
    return StoreLoad(feeds, get_run_modes(feeds, mode), [table_name])


def _load_latest_backfill(backfill_job: StoreLoad, warehouse: Warehouse) -> None:
    """Load only the latest backfill, falling back to all if it does not supersede earlier ones."""
    (table_name,), feeds = backfill_job.tables, backfill_job.feeds
    if BACKFILL in feeds.settings.replacing_modes(table_name):
        latest_run_mode = dict.fromkeys(list(backfill_job.run_modes)[-1:], BACKFILL)
        report = StoreLoad(feeds, latest_run_mode, [table_name]).run(warehouse)
        if any(load.status in (WRITTEN, SUPERSEDED) for load in report.loads.values()):
            return
    backfill_job.run(warehouse)


def _replaced(backfill_job: StoreLoad, output_dir: str | None) -> DataFrame:
    warehouse = Warehouse(backfill_job.feeds.spark, output_dir)
    _load_latest_backfill(backfill_job, warehouse)
    return _read_all_run_rows(backfill_job, warehouse)


def _load_and_read_all_runs(job: StoreLoad, output_dir: str | None) -> DataFrame:
    warehouse = Warehouse(job.feeds.spark, output_dir)
    job.run(warehouse)
    return _read_all_run_rows(job, warehouse)


def _read_all_run_rows(job: StoreLoad, warehouse: Warehouse) -> DataFrame:
    """Read stored runs from the table and rebuild rejected or overwritten runs from the feeds."""
    (table_name,) = job.tables
    stored_runs = warehouse.stored_runs(table_name) & job.run_modes.keys()
    df = warehouse.read(table_name).filter(batch_id_filter(stored_runs))
    if missing_runs := job.run_modes.keys() - stored_runs:
        df = df.union(job.build(table_name, missing_runs).drop("seq"))
    return df


def _load_and_read_table(job: StoreLoad, output_dir: str | None) -> DataFrame:
    warehouse = Warehouse(job.feeds.spark, output_dir)
    job.run(warehouse)
    return warehouse.read(*job.tables)
