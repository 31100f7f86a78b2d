"""Current-state views: the latest version of each order, customer, product and payment.

Feeds contain duplicate records, and versions can arrive out of order. Reports build on these
deduplicated views to avoid double counting. Each view takes the columns to select, which
reduces both the data scanned and the data shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.records import select_element_fields
from cartload.functions.text import discount_code
from cartload.functions.values import parse_timestamp
from cartload.operators.versions import latest
from cartload.sources.feeds import Feeds
from cartload.tables import attributes
from cartload.tables.catalog import discount_catalog, get_latest_snapshot
from cartload.tables.products import product_records
from cartload.tables.transactions import transaction_records

RECORD_VERSION = ["updated_at", "seq"]


def record_versions(records: DataFrame, key: str, **columns: Column | str) -> DataFrame:
    """Select the id (aliased to `key`), version columns and given columns from paged records."""
    return records.select(
        F.col("id").alias(key),
        parse_timestamp("updated_at").alias("updated_at"),
        "seq",
        *(_column(source).alias(name) for name, source in columns.items()),
    )


def is_sale() -> Column:
    """Return a predicate matching orders that are neither test orders nor cancelled."""
    return F.expr("test IS NOT TRUE") & parse_timestamp("cancelled_at").isNull()


def latest_orders(feeds: Feeds, **columns: Column | str) -> DataFrame:
    """Return `order_id` and the given columns from each order's latest paged record."""
    versions = record_versions(feeds.read("paged_orders"), "order_id", **columns)
    return latest(versions, ["order_id"], RECORD_VERSION).drop(*RECORD_VERSION)


def sales(feeds: Feeds, **columns: Column | str) -> DataFrame:
    """Return the orders whose latest record satisfies `is_sale`."""
    return (
        latest_orders(feeds, _is_sale=is_sale(), **columns)
        .filter("_is_sale")
        .drop("_is_sale")
    )


def customer_sales(feeds: Feeds, **columns: Column | str) -> DataFrame:
    """Return sales with non-null `customer_id` and `created_at`, including both columns."""
    sales_df = sales(
        feeds,
        customer_id="customer.id",
        created_at=parse_timestamp("created_at"),
        **columns,
    )
    return sales_df.dropna(subset=["customer_id", "created_at"])


def sold_lines(feeds: Feeds, *fields: str, **columns: Column | str) -> DataFrame:
    """Return one row per sold line item, with its `fields` and the given order columns."""
    sales_df = sales(
        feeds, _lines=select_element_fields("line_items", *fields), **columns
    )
    return sales_df.selectExpr("order_id", *columns, "inline(_lines)")


def discount_code_uses(feeds: Feeds, **columns: Column | str) -> DataFrame:
    """Return one row per sale and distinct normalized discount `code`, with the given columns."""
    codes = F.array_distinct(F.array_compact(F.transform("_codes", discount_code)))
    sales_df = sales(feeds, _codes="discount_applications.code", **columns)
    return sales_df.withColumn("code", F.explode(codes)).drop("_codes")


def latest_customers(feeds: Feeds, **columns: Column | str) -> DataFrame:
    """Return `customer_id` and the given columns from each customer's latest record."""
    versions = record_versions(feeds.read("paged_customers"), "customer_id", **columns)
    return latest(versions, ["customer_id"], RECORD_VERSION).drop(*RECORD_VERSION)


def latest_products(feeds: Feeds, *fields: str) -> DataFrame:
    """Return `product_id` and the given fields (as strings) from each product's latest record."""
    records = product_records(feeds.spread("product_pages"), *fields)
    version_columns = [*RECORD_VERSION, "position"]
    valid_records = records.filter("product_id IS NOT NULL").drop("batch_id")
    return latest(valid_records, ["product_id"], version_columns).drop(*version_columns)


def latest_transactions(feeds: Feeds, *fields: str) -> DataFrame:
    """Return the latest record per `transaction_id`, with `request_order_id` and the `fields`."""
    records = transaction_records(feeds.spread("order_transactions"), *fields)
    valid_records = records.filter("transaction_id IS NOT NULL").drop("batch_id")
    return latest(valid_records, ["transaction_id"], ["seq", "position"]).drop(
        "seq", "position"
    )


def latest_custom_attributes(
    feeds: Feeds, order_id: str = attributes.ORDER_ID
) -> DataFrame:
    """Return the most recently received `customAttributes` per `order_id` (a string here)."""
    lines = feeds.parsed("bulk_attributes", "id", "customAttributes")
    order_attributes = lines.filter(
        f"{attributes.IS_ORDER} AND id IS NOT NULL"
    ).selectExpr(f"{order_id} AS order_id", "seq", "customAttributes")
    return latest(order_attributes, ["order_id"], ["seq"]).drop("seq")


def latest_attributes(feeds: Feeds, *columns: str) -> DataFrame:
    """Return the given attribution columns per order, decoding only its latest attributes."""
    layout = feeds.settings.attribute_layout
    decoded = attributes.with_attributes(
        latest_custom_attributes(feeds), columns, layout
    )
    return decoded.select("order_id", *columns)


def catalog_by_code(feeds: Feeds, *columns: str) -> DataFrame:
    """Return the latest complete catalog, keeping the last row received per normalized `code`."""
    snapshot_feeds = feeds.only(get_latest_snapshot(feeds))
    catalog = discount_catalog(snapshot_feeds.spread("bulk_discounts"))
    normalized = catalog.select(discount_code("code").alias("code"), "seq", *columns)
    return latest(normalized.filter("code IS NOT NULL"), ["code"], ["seq"]).drop("seq")


def _column(source: Column | str) -> Column:
    return F.col(source) if isinstance(source, str) else source
