"""Detect hard deletes in the source, which daily incremental loads do not capture."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.files import HadoopFileSystem
from cartload.functions.fields import extract_gid_id
from cartload.operators.joins import lookup
from cartload.session import materialize
from cartload.settings import BACKFILL
from cartload.sources.feeds import Feeds, batch_id_filter, parse_json_feed
from cartload.sources.fetched import RawFiles

ENTITY_FEEDS = ("bulk_orders", "paged_orders", "paged_customers", "product_pages")

_VARIANT_IDS = (
    "flatten(array_compact(transform(products, product -> product.variants.id)))"
)


def deleted_records_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders, customers, products and variants missing from the latest complete backfill."""
    return find_deleted_records(Feeds(spark, input_dir), ENTITY_FEEDS)


def find_deleted_records(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    """Return the ids in the given feeds that were last seen before their entity's latest snapshot.

    A snapshot is a backfill batch with at least one id of that entity and no malformed payloads.
    A truncated export or a listing recovered with a page missing is therefore not evidence of
    deletion. Pending runs in `raw_files`, next to the feeds, are treated as already ingested.
    """
    has_raw_files = HadoopFileSystem(feeds.spark, feeds.folder).exists(
        feeds.path("raw_files")
    )
    raw_files = RawFiles(feeds.spark, feeds.folder) if has_raw_files else None

    def read_with_pending(feed: str) -> DataFrame:
        df = feeds.read(feed)
        return (
            df.unionByName(raw_files.preview(feed), allowMissingColumns=True)
            if raw_files
            else df
        )

    def read_entity_ids(feed: str) -> DataFrame:
        is_incomplete = batch_id_filter(
            batch_id
            for batch_id, batch_feed in feeds.incomplete_deliveries()
            if batch_feed == feed
        )
        ids_df = _extract_entity_ids(read_with_pending(feed), feed)
        return ids_df.withColumn("malformed", F.col("malformed") | is_incomplete)

    entity_ids = materialize(reduce(DataFrame.union, map(read_entity_ids, feed_names)))
    backfills = read_with_pending("load_runs").filter(F.col("run_mode") == BACKFILL)
    latest_snapshots = (
        entity_ids.filter("is_listing")
        .groupBy("entity", "batch_id")
        .agg(
            F.expr("bool_or(record_id != '') AND NOT bool_or(malformed) AS is_complete")
        )
        .filter("is_complete")
        .join(backfills, "batch_id", "left_semi")
        .groupBy("entity")
        .agg(F.max("batch_id").alias("snapshot_batch_id"))
    )
    batch_ranges = (
        entity_ids.filter("record_id != ''")
        .groupBy("entity", "record_id")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    return lookup(batch_ranges, latest_snapshots, ["entity"]).filter(
        "last_batch_id < snapshot_batch_id"
    )


def _extract_entity_ids(df: DataFrame, feed: str) -> DataFrame:
    """Return a row for each entity id and each `malformed` payload in the feed.

    `is_listing` is true if backfills use this feed for a full listing of the entity.
    """
    if feed == "bulk_orders":
        root_records = parse_json_feed(df, feed, "id").filter("__parentId IS NULL")
        ids_df = root_records.selectExpr(
            "*", "'order' AS entity", f"{extract_gid_id('id')} AS record_id"
        )
    elif feed == "product_pages":
        stack_sql = f"stack(2, 'product', products.id, 'variant', {_VARIANT_IDS}) AS (entity, ids)"
        pages = parse_json_feed(df, feed, "id", "variants.id").selectExpr(
            "*", stack_sql
        )
        ids_df = pages.withColumn("record_id", F.explode_outer("ids"))
    else:
        entity = "order" if feed == "paged_orders" else "customer"
        ids_df = df.selectExpr(
            "batch_id",
            f"'{entity}' AS entity",
            "string(id) AS record_id",
            "false AS malformed",
        )
    is_listing = F.lit(feed != "paged_orders").alias("is_listing")
    return ids_df.select("entity", "record_id", "batch_id", "malformed", is_listing)
