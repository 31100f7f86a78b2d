"""Merge deliveries into current-state tables with one row per order, product or payment.

Tables are partitioned by ID range. A merge reads only the partitions its deliveries touch and
writes only what changed. Merges are idempotent and order-independent; the `*_current_merge` jobs
merge any pending deliveries and return the table.

A truncated delivery that is refetched is merged again. Its records then replace the same versions
from the first fetch, whose child rows may have been lost, but never versions from a later run.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.conform import conform_to_schema
from cartload.operators.joins import lookup
from cartload.operators.versions import filter_newer_records, latest
from cartload.schemas import TABLE_COLUMNS, struct_of, table_schema
from cartload.session import LOAD_SETTINGS, cached, configured, materialized, table_path
from cartload.sinks.keyed import KeyedTable, read_table
from cartload.sinks.partitions import id_range_partition
from cartload.sinks.suppression import Suppression
from cartload.sinks.table import last_commit
from cartload.sources.feeds import Feeds, collect_batch_ids, batch_id_filter
from cartload.tables import products
from cartload.tables.order_versions import (
    ORDER_VERSION,
    discounts_of,
    line_items_of,
    order_buyers,
    order_versions,
    refunds_of,
    versions_with_known_refunds,
)
from cartload.tables.transactions import TRANSACTION_MAPPING, transaction_records

# `catch_up` commits after this many deliveries to limit the work lost on failure.
DELIVERIES_PER_MERGE = 64

# Internal columns that only order a record's versions and are of no use to downstream readers.
VERSION_COLUMNS = ("seq", "paged_seq", "position")

_ORDER_FEEDS = ("bulk_orders", "paged_orders")
_PRODUCT_VERSION = ["updated_at", "seq", "position"]


def merge_orders(feeds: Feeds, path: str) -> KeyedTable:
    """Upsert the delivered order versions, never overwriting a newer version."""
    versions_df = _apply_suppression("orders", order_versions(feeds), feeds, path)
    return _merge_versions(versions_df, feeds, path, "order_id", ORDER_VERSION)


def merge_line_items(feeds: Feeds, path: str) -> KeyedTable:
    """Replace the line items of each updated order with those of its latest version."""
    return _merge_order_children(
        order_versions(feeds, columns=[]), feeds, path, "line_items", line_items_of
    )


def merge_discounts(feeds: Feeds, path: str) -> KeyedTable:
    """Replace the discounts of each updated order with those of its latest version."""
    return _merge_order_children(
        order_versions(feeds, columns=[]), feeds, path, "discounts", discounts_of
    )


def merge_refunds(feeds: Feeds, path: str) -> KeyedTable:
    """Replace the refund lines of each updated order with those of its latest version.

    A backfill whose refund export is missing or truncated leaves the stored lines unchanged.
    """
    return _merge_order_children(
        versions_with_known_refunds(feeds), feeds, path, "refunds", refunds_of
    )


def merge_products(feeds: Feeds, path: str) -> KeyedTable:
    """Upsert the delivered product versions, including those outside their run's window."""
    records_df = products.product_records(
        feeds.spread("product_pages"), *products.HEADER_FIELDS
    )
    versions_df = products.products(records_df).dropna(subset="product_id")
    return _merge_versions(versions_df, feeds, path, "product_id", _PRODUCT_VERSION)


def merge_variants(feeds: Feeds, path: str) -> KeyedTable:
    """Replace each updated product's variants with its latest version's, deduplicated by ID."""
    pages_df = feeds.spread("product_pages")
    keys = ["product_id", "variant_id"]
    records_df = products.product_records(pages_df, "id").dropna(subset="product_id")
    versions_df = records_df.selectExpr(
        "string(product_id) AS product_id", *_PRODUCT_VERSION
    )

    def get_variants(parents_df: DataFrame) -> DataFrame:
        variants_df = products.variants(
            products.product_records(pages_df, "variants")
        ).dropna(subset=keys)
        current_df = lookup(
            variants_df, parents_df.select("seq", "position"), ["seq", "position"]
        )
        return latest(current_df, keys, ["variant_position"])

    return _merge_children(
        versions_df,
        feeds,
        path,
        "product_id",
        _PRODUCT_VERSION,
        "variants",
        get_variants,
    )


def merge_transactions(feeds: Feeds, path: str) -> KeyedTable:
    """Upsert the latest record for each transaction, tracking its first and last batch IDs."""
    key = "transaction_id"
    order_by = ["seq", "position"]
    fields = [
        field for field in table_schema("transactions") if field.name != "order_name"
    ]
    records_df = transaction_records(feeds.spread("order_transactions")).dropna(
        subset=key
    )
    versions_df = (
        conform_to_schema(
            records_df, StructType(fields), TRANSACTION_MAPPING, keep=["position"]
        )
        .selectExpr("*", "batch_id AS first_batch_id", "batch_id AS last_batch_id")
        .drop("batch_id")
    )
    table = _open_id_keyed_table(feeds, path, versions_df.schema, key)
    value_columns = [
        name
        for name in versions_df.columns
        if name != key and not name.endswith("_batch_id")
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(key).agg(
            F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("last_copy"),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
        return aggregated_df.select(
            key, "last_copy.*", "first_batch_id", "last_batch_id"
        )

    incoming_df = _apply_suppression(
        "transactions", deduplicate(versions_df), feeds, path
    )
    with materialized(feeds.spark, incoming_df) as updates_df:
        table.put(
            deduplicate(
                updates_df.unionByName(_read_matching_rows(table, updates_df, feeds))
            )
        )
    return table


# Maps each current-state table to its merge function and source feeds.
CURRENT_TABLES = {
    "current_orders": (merge_orders, _ORDER_FEEDS),
    "current_line_items": (merge_line_items, _ORDER_FEEDS),
    "current_discounts": (merge_discounts, _ORDER_FEEDS),
    "current_refunds": (merge_refunds, [*_ORDER_FEEDS, "bulk_refunds"]),
    "current_products": (merge_products, ["product_pages"]),
    "current_variants": (merge_variants, ["product_pages"]),
    "current_transactions": (merge_transactions, ["order_transactions"]),
}


def catch_up(feeds: Feeds, table_name: str, output_dir: str | None = None) -> DataFrame:
    """Merge pending deliveries into one of the `CURRENT_TABLES`, and return the table."""
    (merge_fn, source_feeds), path = CURRENT_TABLES[table_name], table_path(
        feeds.spark, output_dir, table_name
    )
    previous_commit = last_commit(feeds.spark, path)
    seen_markers = set(previous_commit.progress.get("late", ()))
    late_deliveries = feeds.late_deliveries().items()
    new_late_runs = {
        marker: run
        for marker, (run, feed) in late_deliveries
        if feed in source_feeds and marker not in seen_markers
    }
    merged_runs = sorted(
        set(previous_commit.progress.get("merged", ())) - set(new_late_runs.values())
    )
    batch_ids_df = reduce(
        DataFrame.union, (feeds.read(feed).select("batch_id") for feed in source_feeds)
    )
    pending_runs = collect_batch_ids(batch_ids_df.filter(~batch_id_filter(merged_runs)))
    if not previous_commit.version and not pending_runs:
        merge_fn(feeds.only([]), path)
    # Order records are filtered by their run's window, so runs stay pending until it is recorded.
    load_runs_df = feeds.only(pending_runs).read("load_runs")
    finalized_runs = set(
        collect_batch_ids(load_runs_df)
        if "paged_orders" in source_feeds
        else pending_runs
    )
    for offset in range(0, len(pending_runs), DELIVERIES_PER_MERGE):
        chunk = pending_runs[offset : offset + DELIVERIES_PER_MERGE]
        merged_runs = merged_runs + [run for run in chunk if run in finalized_runs]
        merge_fn(feeds.only(chunk), path).record(
            {"merged": merged_runs, "late": sorted({*seen_markers, *new_late_runs})}
        )
    return read_table(feeds.spark, path).drop(*VERSION_COLUMNS)


def orders_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return the latest version of each order across the bulk and paged feeds."""
    return catch_up(Feeds(spark, input_dir), "current_orders", output_dir)


def line_items_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return each order's current line items, so edits never double-count sales."""
    return catch_up(Feeds(spark, input_dir), "current_line_items", output_dir)


def discounts_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return each order's current applied discounts, which have no key of their own."""
    return catch_up(Feeds(spark, input_dir), "current_discounts", output_dir)


def refunds_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return each order's current refund lines, so no refund is double-counted."""
    return catch_up(Feeds(spark, input_dir), "current_refunds", output_dir)


def products_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return one current row per product. Unlike `products`, it joins without fan-out."""
    return catch_up(Feeds(spark, input_dir), "current_products", output_dir)


def variants_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return each product's current variants, deleting those it no longer lists."""
    return catch_up(Feeds(spark, input_dir), "current_variants", output_dir)


def transactions_current_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and return the latest state of each transaction, even if its order is not listed."""
    return catch_up(Feeds(spark, input_dir), "current_transactions", output_dir)


def _open_id_keyed_table(
    feeds: Feeds, path: str, schema: StructType, key: str
) -> KeyedTable:
    return KeyedTable(
        feeds.spark, path, schema, [key], id_range_partition(key, feeds.settings)
    )


def _apply_suppression(
    table_name: str, df: DataFrame, feeds: Feeds, path: str
) -> DataFrame:
    if suppression := Suppression.beside(feeds.spark, path):
        suppression.add_orders(order_buyers(feeds))
    return suppression.applied(table_name, df)


def _read_matching_rows(
    table: KeyedTable, incoming_df: DataFrame, feeds: Feeds
) -> DataFrame:
    """Return the stored rows that match the incoming keys.

    Positions are not comparable across two fetches of a delivery, so stored rows from a refetched
    run have their `seq` reset to just before the run's first value.
    """
    existing_df = table.matching(incoming_df)
    max_delivery_rows = feeds.settings.max_delivery_rows
    refetched_offsets = {
        run * max_delivery_rows for run, _ in feeds.late_deliveries().values()
    }

    def reset_refetched_seq(seq: Column) -> Column:
        run_offset = seq - 1 - F.pmod(seq - 1, F.lit(max_delivery_rows))
        return F.when(run_offset.isin(refetched_offsets), run_offset).otherwise(seq)

    seq_columns = {"seq", "paged_seq"}.intersection(
        existing_df.columns if refetched_offsets else ()
    )
    return existing_df.withColumns(
        {name: reset_refetched_seq(F.col(name)) for name in seq_columns}
    )


def _merge_versions(
    versions_df: DataFrame, feeds: Feeds, path: str, key: str, order_by: Sequence[str]
) -> KeyedTable:
    table = _open_id_keyed_table(feeds, path, versions_df.schema, key)
    latest_df = latest(versions_df, [key], order_by)
    with configured(feeds.spark, LOAD_SETTINGS), cached(latest_df) as incoming_df:
        table.put(
            filter_newer_records(
                incoming_df,
                _read_matching_rows(table, incoming_df, feeds),
                [key],
                order_by,
            )
        )
    return table


def _merge_children(
    versions_df: DataFrame,
    feeds: Feeds,
    path: str,
    key: str,
    order_by: Sequence[str],
    table_name: str,
    get_children: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    """Replace the child rows of every parent whose version is newer than the last one merged.

    A parent may have no children, so merged versions are tracked in a separate table. That table
    is written last, so an interrupted merge can simply be rerun.
    """
    spark = feeds.spark
    versions_table = _open_id_keyed_table(
        feeds, f"{path}_versions", versions_df.schema, key
    )
    child_table = _open_id_keyed_table(
        feeds, path, struct_of(f"{TABLE_COLUMNS[table_name]}, batch_id BIGINT"), key
    )
    with cached(latest(versions_df, [key], order_by)) as incoming_df:
        newer_df = filter_newer_records(
            incoming_df,
            _read_matching_rows(versions_table, incoming_df, feeds),
            [key],
            order_by,
        )
        with materialized(spark, newer_df) as updated_parents_df:
            child_table.put(
                get_children(updated_parents_df), cleared=updated_parents_df
            )
            versions_table.put(updated_parents_df)
    return child_table


def _merge_order_children(
    versions_df: DataFrame,
    feeds: Feeds,
    path: str,
    table_name: str,
    get_order_children: Callable[[DataFrame, Feeds], DataFrame],
) -> KeyedTable:
    get_children = partial(get_order_children, feeds=feeds)
    return _merge_children(
        versions_df, feeds, path, "order_id", ORDER_VERSION, table_name, get_children
    )
