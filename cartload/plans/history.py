"""Build SCD Type 2 history tables and snapshot diffs from delivered record versions."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.records import differing_fields
from cartload.functions.values import parse_money, parse_timestamp, parse_integer
from cartload.operators.joins import lookup
from cartload.operators.nesting import explode_with_position
from cartload.operators.timelines import build_validity_periods
from cartload.operators.versions import latest
from cartload.session import table_path
from cartload.sinks.table import store
from cartload.sources.feeds import Feeds
from cartload.tables.catalog import list_complete_snapshots, discount_catalog
from cartload.tables.current import record_versions
from cartload.tables.products import product_records

# Catalog columns used for change detection. Usage counters are excluded as they change constantly.
TRACKED_DISCOUNT_FIELDS = (
    "code",
    "ends_at",
    "starts_at",
    "status",
    "title",
    "usage_limit",
    "value",
    "value_type",
)


def customer_consent_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each customer's email and SMS consent.

    Versions are ordered by `updated_at`, not by arrival; those without a timestamp are ignored.
    """
    versions_df = record_versions(
        Feeds(spark, input_dir).read("paged_customers"),
        "customer_id",
        email_state="email_marketing_consent.state",
        sms_state="sms_marketing_consent.state",
    )
    deduped_df = latest(
        versions_df.dropna(subset="updated_at"), ["customer_id", "updated_at"], ["seq"]
    )
    state_columns = ["email_state", "sms_state"]
    history_df = build_validity_periods(
        deduped_df, ["customer_id"], "updated_at", state_columns
    ).selectExpr(
        "customer_id",
        "updated_at AS valid_from",
        "valid_to",
        *state_columns,
        "valid_to IS NULL AS is_current",
    )
    return store(history_df, table_path(spark, output_dir, "customer_consent_history"))


def price_versions(feeds: Feeds) -> DataFrame:
    """Return the last-delivered prices per variant and `valid_from` (the variant's update time)."""
    variant_fields = ("id", "updated_at", "price", "compare_at_price")
    products_df = product_records(
        feeds.spread("product_pages"),
        *(f"variants.{field}" for field in variant_fields),
    )
    arrival_order = ["seq", "position", "variant_position"]
    prices_df = explode_with_position(
        products_df, "variants", "variant", "variant_position"
    ).select(
        parse_integer("variant.id").alias("variant_id"),
        parse_timestamp("variant.updated_at").alias("valid_from"),
        "product_id",
        parse_money("variant.price").alias("price"),
        parse_money("variant.compare_at_price").alias("compare_at_price"),
        *arrival_order,
    )
    keys = ["variant_id", "valid_from"]
    return latest(prices_df.dropna(subset=keys), keys, arrival_order).drop(
        *arrival_order
    )


def price_periods(feeds: Feeds) -> DataFrame:
    """Return the validity periods of each variant's price and compare-at price."""
    price_columns = ["price", "compare_at_price"]
    return build_validity_periods(
        price_versions(feeds), ["variant_id"], "valid_from", price_columns
    ).select("variant_id", "valid_from", "valid_to", "product_id", *price_columns)


def variant_price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each variant's price periods, ignoring inventory and text changes."""
    history_df = price_periods(Feeds(spark, input_dir))
    return store(history_df, table_path(spark, output_dir, "variant_price_history"))


def discount_catalog_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the discounts added, removed or changed between consecutive complete snapshots.

    Every load overwrites the whole catalog, so changes cannot be derived from the table itself.
    """
    feeds = Feeds(spark, input_dir)
    snapshot_ids = list_complete_snapshots(feeds)
    definitions_df = (
        discount_catalog(feeds.only(snapshot_ids).spread("bulk_discounts"))
        .dropna(subset="discount_id")
        .selectExpr(
            "batch_id AS snapshot",
            "discount_id",
            f"struct(seq, {', '.join(TRACKED_DISCOUNT_FIELDS)}) AS definition",
        )
    )
    comparison_df = (
        lookup(
            definitions_df,
            _pair_consecutive_snapshots(spark, snapshot_ids),
            ["snapshot"],
        )
        .groupBy("batch_id", "discount_id", "previous_batch_id")
        .agg(
            F.expr(
                "max(definition) FILTER (WHERE snapshot = previous_batch_id) AS old"
            ),
            F.expr("max(definition) FILTER (WHERE snapshot = batch_id) AS new"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_fields = differing_fields("old", "new", TRACKED_DISCOUNT_FIELDS)
    return (
        comparison_df.withColumn("change", change_type)
        .withColumn(
            "changed_fields",
            F.when(change_type == "changed", changed_fields).otherwise(F.array()),
        )
        .filter("change != 'changed' OR size(changed_fields) > 0")
        .drop("old", "new")
    )


def _pair_consecutive_snapshots(
    spark: SparkSession, snapshot_ids: list[int]
) -> DataFrame:
    """Return two rows per consecutive snapshot pair, one with each ID as join key `snapshot`."""
    pairs = pa.table(
        {
            "previous_batch_id": pa.array(snapshot_ids[:-1], pa.int64()),
            "batch_id": pa.array(snapshot_ids[1:], pa.int64()),
        }
    )
    join_key = F.explode(F.array("previous_batch_id", "batch_id"))
    return spark.createDataFrame(pairs).withColumn("snapshot", join_key)
