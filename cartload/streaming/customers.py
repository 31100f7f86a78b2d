"""Streaming jobs for customer records and order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.text import filled, label
from cartload.functions.times import utc_day
from cartload.functions.values import parse_timestamp
from cartload.operators.versions import latest, get_latest_updates
from cartload.schemas import struct_of
from cartload.session import materialized
from cartload.settings import Settings
from cartload.sinks.keyed import KeyedTable
from cartload.sinks.partitions import day_range_partition, id_range_partition
from cartload.sinks.suppression import Suppression
from cartload.sources.feeds import Feeds, parse_json_feed
from cartload.streaming.jobs import StreamJob
from cartload.streaming.rollups import RunningTotals, replacing_facts, to_signed_deltas
from cartload.tables import attributes
from cartload.tables.current import RECORD_VERSION
from cartload.tables.customers import customers

_CAMPAIGN_DAY_SCHEMA = "day DATE, source STRING, campaign STRING, orders BIGINT"


def upsert_customers(
    records: DataFrame, output_dir: str, settings: Settings = Settings()
) -> StreamJob:
    """Upsert the latest record per customer. A late, older version never overwrites a newer one.

    Versions are compared against the target table, which keeps personal data out of the checkpoint,
    where an erasure would miss it. Customers already erased from `output_dir` are suppressed.
    """
    spark = records.sparkSession
    path = f"{output_dir}/current_customers"
    versions = customers(records)
    keys = ["customer_id"]
    table = KeyedTable(
        spark, path, versions.schema, keys, id_range_partition("customer_id", settings)
    )
    suppression = Suppression(spark, output_dir)

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        latest_df = suppression.applied(
            "customers", latest(batch_df, keys, RECORD_VERSION)
        )
        with materialized(spark, latest_df) as incoming:
            table.put(
                get_latest_updates(
                    incoming, table.matching(incoming), keys, RECORD_VERSION
                )
            )

    return StreamJob(
        versions, process_batch, lambda: table.read().drop("seq"), f"{path}_checkpoint"
    )


def campaign_orders(export: DataFrame, output_dir: str, feeds: Feeds) -> StreamJob:
    """Count daily orders and visitors per last-touch source and campaign, applying corrections."""
    lines = parse_json_feed(export, "bulk_attributes")
    orders = lines.filter(f"{attributes.IS_ORDER} AND id IS NOT NULL")
    columns = ["lt_source", "lt_campaign", "visitor_id"]
    attributed = attributes.with_attributes(
        orders, columns, feeds.settings.attribute_layout
    )
    versions = attributed.select(
        F.expr(attributes.ORDER_ID).alias("order_id"),
        "seq",
        utc_day(parse_timestamp("createdAt")).alias("day"),
        label("lt_source").alias("source"),
        label("lt_campaign").alias("campaign"),
        filled("visitor_id").alias("visitor_id"),
    )
    spark = export.sparkSession
    path = f"{output_dir}/campaign_orders"
    keys = ["day", "source", "campaign"]
    day_partition = day_range_partition("unix_date(day)", feeds.settings)
    order_partition = id_range_partition("order_id", feeds.settings)
    facts = KeyedTable(
        spark, f"{path}_facts", versions.schema, ["order_id"], order_partition
    )
    visitor_schema = struct_of(f"{_CAMPAIGN_DAY_SCHEMA}, visitor_id STRING")
    visitors = RunningTotals(
        spark, f"{path}_visitors", visitor_schema, [*keys, "visitor_id"], day_partition
    )
    totals = RunningTotals(
        spark,
        path,
        struct_of(f"{_CAMPAIGN_DAY_SCHEMA}, visitors BIGINT"),
        keys,
        day_partition,
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with replacing_facts(spark, facts, batch_df, ["seq"]) as changes:
            order_deltas = to_signed_deltas(changes).withColumnRenamed("sign", "orders")
            with materialized(spark, visitors.after(order_deltas)) as visitor_totals:
                # A visitor counts towards a group for as long as they have at least one order in it.
                visitor_delta = "if(visitor_id IS NULL, 0, int(orders > 0) - int(orders_before > 0))"
                deltas = visitor_totals.selectExpr(
                    *keys,
                    "orders - orders_before AS orders",
                    f"{visitor_delta} AS visitors",
                )
                totals.put_once(totals.after(deltas), epoch_id)
                visitors.put_once(visitor_totals, epoch_id)

    return StreamJob(versions, process_batch, totals.read, f"{path}_checkpoint")
