"""Reports on discount definitions, redeem codes and sales performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.values import parse_money, sum_money
from cartload.operators.joins import lookup
from cartload.operators.versions import latest
from cartload.sources.feeds import Feeds
from cartload.tables import catalog
from cartload.tables.current import catalog_by_code, discount_code_uses


def discount_rules_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each discount's value, target, allocation, audience and minimums per snapshot."""
    definitions_df = (
        Feeds(spark, input_dir).parsed("bulk_discounts").filter(catalog.IS_DEFINITION)
    )
    rule_columns = (
        rule.alias(name) for name, rule in catalog.discount_rule_columns().items()
    )
    return definitions_df.select(
        "batch_id", F.col("id").alias("discount_id"), *rule_columns
    )


def discount_redeem_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every discount code in the latest complete snapshot with its usage count.

    The catalog table stores only each discount's first code, flagged here by `in_catalog`, so it
    undercounts usage for discounts with multiple codes.
    """
    feeds = Feeds(spark, input_dir)
    export_df = feeds.only(catalog.get_latest_snapshot(feeds)).spread("bulk_discounts")
    catalog_df = catalog.discount_catalog(export_df).selectExpr(
        "discount_id", "status", "code AS first_code", "seq"
    )
    discounts_df = latest(catalog_df, ["discount_id"], ["seq"])
    return lookup(
        catalog.redeem_codes(export_df), discounts_df, ["discount_id"]
    ).selectExpr(
        "discount_id",
        "code",
        "status",
        "times_used",
        "code <=> first_code AS in_catalog",
    )


def discount_code_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales by discount code, including unused codes and codes missing from the catalog.

    A sale with multiple codes is attributed in full to each of them.
    """
    feeds = Feeds(spark, input_dir)
    redemptions_df = discount_code_uses(
        feeds,
        customer_id="customer.id",
        total_price=parse_money("total_price"),
        total_discounts=parse_money("total_discounts"),
    )
    usage_df = redemptions_df.groupBy("code").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        sum_money("total_price").alias("revenue"),
        sum_money("total_discounts").alias("discounts_given"),
    )
    return (
        catalog_by_code(feeds, "discount_id", "status")
        .join(usage_df, "code", "full")
        .fillna(0)
    )
