"""Erase customer PII from every stored table version without changing sales figures."""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.audits.deletions import find_deleted_records
from cartload.files import HadoopFileSystem
from cartload.plans import loads, merges
from cartload.plans.store import ALL_MODES, load_runs
from cartload.plans.sync import publish_if_changed
from cartload.session import run_in_parallel, materialize, scratch_folder, table_path
from cartload.sinks.catalog import get_published_copy
from cartload.sinks.keyed import KeyedTable, open_table
from cartload.sinks.publishing import EDITION_FOLDERS
from cartload.sinks.suppression import PII_TABLES, Suppression
from cartload.sinks.table import Table, last_commit
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from cartload.tables.order_versions import order_buyers

_BUILDERS = {
    "customers": loads.customers_load,
    "orders": loads.orders_union_dialects,
    "order_attributes": loads.order_attributes_load,
    "transactions": merges.transactions_current_merge,
}

# A name from `PII_TABLES`, paired with a stored table that holds rows of that type.
_NamedTable = tuple[str, Table | KeyedTable]


class IncompleteErasure(RuntimeError):
    """Raised when the tables were rewritten but files in `folders` still contain erased PII."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["The erasure is incomplete. Remove or renew:", *folders])
        )
        self.folders = folders


def erase_customers(
    tables: Mapping[str, Table], customers_df: DataFrame, copy_dirs: Iterable[str] = ()
) -> None:
    """Erase customer PII from `customers`, `orders`, `order_attributes` and `transactions`.

    `customers_df` holds the `customer_id` values to erase. These customers and their orders are
    first added to the `Suppression` list stored next to the tables, since the rewrite removes the
    link between them. This makes the job safe to rerun and stops later loads restoring the data.

    Only superseded folders written by the given `Table` objects are deleted. Older ones are then
    scanned for erased values, as are the Parquet copies of the four tables under `copy_dirs`:
    `current_*` tables, and published and replaced editions. Raises `IncompleteErasure` listing
    every folder that still contains one; a normal return means none was found.
    """
    suppression = Suppression.beside(tables["orders"].spark, tables["orders"].path)
    pii_tables = [(name, tables[name]) for name in PII_TABLES]
    _suppress_and_rewrite(suppression, pii_tables, customers_df)
    _verify_erasure(suppression, pii_tables, list(copy_dirs))


def erase_from_warehouse(
    warehouse: Warehouse,
    customers_df: DataFrame,
    published_dirs: Collection[str] = (),
    database: str | None = None,
) -> None:
    """Erase PII like `erase_customers`, across loaded tables, current tables and published copies.

    Copies that `sync` wrote to `published_dirs`, as folders or as tables in `database`, are
    republished even if that leaves them empty. `IncompleteErasure` then lists only what
    remains: superseded folders and exports.
    """
    spark = warehouse.spark
    pii_tables = {name: (name, warehouse.table(name)) for name in PII_TABLES}
    for name in PII_TABLES:
        if last_commit(spark, path := f"{warehouse.folder}/current_{name}").version:
            pii_tables[f"current_{name}"] = name, open_table(spark, path)
    _suppress_and_rewrite(warehouse.erased, pii_tables.values(), customers_df)

    def republish(table_name: str) -> None:
        for folder in published_dirs:
            published_copy = get_published_copy(spark, folder, table_name, database)
            published_copy.recover()
            if published_copy.edition():
                publish_if_changed(
                    warehouse, table_name, published_copy, even_if_empty=True
                )

    run_in_parallel(spark, republish, pii_tables)
    _verify_erasure(
        warehouse.erased, pii_tables.values(), [warehouse.folder, *published_dirs]
    )


def customer_data_erasure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four PII tables to `<output>/erased` and erase customers deleted at the source.

    Returns each column's non-null count before and after the erasure. Raises
    `IncompleteErasure` if an older file of these tables, or a copy elsewhere in the output
    folder, still contains an erased value.
    """
    folder = table_path(spark, output_dir, "erased")

    def write_table(name: str) -> Table:
        with scratch_folder(spark) as staging_dir:
            df = _BUILDERS[name](spark, input_dir, staging_dir)
            table = Table(spark, f"{folder}/{name}", df.schema)
            table.replace(df)
        return table

    tables = dict(zip(_BUILDERS, run_in_parallel(spark, write_table, _BUILDERS)))
    before_df = materialize(_count_populated_values(tables, "values_before"))
    copy_dirs = [output_dir, f"{output_dir}/published"] if output_dir else []
    erase_customers(tables, _get_deleted_customers(Feeds(spark, input_dir)), copy_dirs)
    return before_df.join(
        _count_populated_values(tables, "values_after"), ["table_name", "column_name"]
    )


def rebuild_after_erasure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four PII tables in `<output>/rebuilt` without writing deleted customers' PII.

    The feeds still contain customers deleted at the source, so they and their orders are added to
    the suppression list before the regular loads and merges run. Returns row counts per table and
    run, with `personal_rows` counting those that have a customer, attributes or a card number.
    """
    feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, table_path(spark, output_dir, "rebuilt"))
    warehouse.erased.add_customers(_get_deleted_customers(feeds))
    warehouse.erased.add_orders(order_buyers(feeds))
    report_columns = {
        "customers": ("batch_id", "customer_id"),
        "order_attributes": ("batch_id", "raw_attributes"),
        "current_orders": ("batch_id", "customer_id"),
        "current_transactions": ("last_batch_id", "card_last4"),
    }

    def rebuild_table(name: str) -> DataFrame:
        if name in merges.CURRENT_TABLES:
            df = merges.catch_up(feeds, name, warehouse.folder)
        else:
            load_runs(feeds, warehouse, ALL_MODES, tables=[name])
            df = warehouse.read(name)
        return df.select(F.lit(name), *report_columns[name]).toDF(
            "table_name", "batch_id", "personal"
        )

    rebuilt_df = reduce(DataFrame.union, map(rebuild_table, report_columns))
    return rebuilt_df.groupBy("table_name", "batch_id").agg(
        F.count("*").alias("rows_total"), F.count("personal").alias("personal_rows")
    )


def _get_deleted_customers(feeds: Feeds) -> DataFrame:
    return find_deleted_records(feeds, ["paged_customers"]).selectExpr(
        "record_id AS customer_id"
    )


def _suppress_and_rewrite(
    suppression: Suppression,
    pii_tables: Collection[_NamedTable],
    customers_df: DataFrame,
) -> None:
    """Suppress the customers and their orders; rewrite tables whose active files hold their PII."""
    suppression.add_customers(customers_df)
    for name, table in pii_tables:
        if name == "orders":
            suppression.add_orders(_get_underlying_table(table).read())

    def rewrite_table(named_table: _NamedTable) -> None:
        name, table = named_table
        if not suppression.exposed(name, _get_underlying_table(table).read()).isEmpty():
            table.replace(suppression.applied(name, table.read()))
        _get_underlying_table(table).remove_own_obsolete_folders()

    run_in_parallel(customers_df.sparkSession, rewrite_table, pii_tables)


def _verify_erasure(
    suppression: Suppression,
    pii_tables: Collection[_NamedTable],
    root_dirs: Collection[str],
) -> None:
    """Raise if a superseded table folder, or a copy under `root_dirs`, contains erased PII."""
    tables = [(name, _get_underlying_table(table)) for name, table in pii_tables]
    spark = tables[0][1].spark
    rewritten_paths = {table.path for _, table in tables}
    folders_to_scan = {
        folder: (name, table.schema)
        for name, table in reversed(tables)
        for folder in {
            *table.obsolete_folders(),
            *_find_copy_folders(spark, root_dirs, name),
        }
        - rewritten_paths
    }

    def may_contain_pii(folder: str) -> bool:
        """Scan for erased PII. A killed write's `_temporary` can't be scanned, so it is flagged."""
        name, schema = folders_to_scan[folder]
        if HadoopFileSystem(spark, folder).exists(f"{folder}/_temporary"):
            return True
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(folder, pathGlobFilter="*.parquet")
        return not suppression.exposed(name, df).isEmpty()

    scan_results = zip(
        folders_to_scan, run_in_parallel(spark, may_contain_pii, folders_to_scan)
    )
    if flagged_folders := sorted(
        folder for folder, is_flagged in scan_results if is_flagged
    ):
        raise IncompleteErasure(flagged_folders)


def _get_underlying_table(table: Table | KeyedTable) -> Table:
    """Return the physical table. A keyed table's log also holds superseded row versions."""
    return table.log if isinstance(table, KeyedTable) else table


def _find_copy_folders(
    spark: SparkSession, root_dirs: Iterable[str], table_name: str
) -> Iterator[str]:
    """Yield the folders named after a table in `root_dirs` and their edition subfolders."""
    for root in root_dirs:
        for parent in (root, *(f"{root}/{subfolder}" for subfolder in EDITION_FOLDERS)):
            for entry in HadoopFileSystem(spark, root).names(parent):
                if re.fullmatch(rf"(current_)?{table_name}(-\w+)?", entry):
                    yield f"{parent}/{entry}"


def _count_populated_values(
    tables: Mapping[str, Table], count_column: str
) -> DataFrame:
    def count_non_nulls(name: str, table: Table) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count({column})" for column in table.schema.names
        )
        return (
            table.read()
            .selectExpr(f"map({map_entries}) AS counts")
            .selectExpr(
                f"'{name}' AS table_name",
                f"explode(counts) AS (column_name, {count_column})",
            )
        )

    return reduce(DataFrame.union, map(count_non_nulls, tables, tables.values()))
