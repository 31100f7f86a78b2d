"""Audits of the bulk order export, whose load silently drops some lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.records import differing_fields
from cartload.operators.joins import lookup, nullable_key_lookup
from cartload.session import materialize, table_path
from cartload.sinks.table import store
from cartload.sources.feeds import Feeds, collect_batch_ids
from cartload.tables import bulk_orders, paged_orders
from cartload.tables.bulk_orders import IS_DISCOUNT, IS_LINE_ITEM, IS_ORDER, PARENT_KEY

LOADED_OUTCOMES = ("order", "line_item", "discount")

# Fields that must match between the bulk and paged order feeds.
RECONCILED_FIELDS = (
    "created_at",
    "customer_id",
    "financial_status",
    "total_price",
    "total_tax",
    "updated_at",
)


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Assign each parsed export line an `outcome`: its record type, or the reason it is dropped."""
    line_type = (
        F.when(F.col("malformed"), "malformed")
        .when(~F.col("well_formed"), "empty")
        .when(F.expr(IS_ORDER), "order")
        .when(~F.col("has_parent"), "other_root")
        .when(F.expr(IS_LINE_ITEM), "line_item")
        .when(F.expr(IS_DISCOUNT), "discount")
        .otherwise("other_child")
    )
    classified_df = materialize(
        lines.select(*PARENT_KEY, "seq", "id", "has_parent", line_type.alias("kind"))
    )
    parent_keys = classified_df.filter("kind = 'order' AND id IS NOT NULL").selectExpr(
        "batch_id", "id AS __parentId", "true AS found"
    )
    return nullable_key_lookup(
        classified_df, parent_keys.distinct(), PARENT_KEY
    ).selectExpr(
        "batch_id", "seq", "if(has_parent AND found IS NULL, 'orphan', kind) AS outcome"
    )


def bulk_line_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each order export's lines by outcome, and quarantine those that are not loaded."""
    feeds = Feeds(spark, input_dir)
    dropped_seq = F.when(~F.col("outcome").isin(*LOADED_OUTCOMES), F.col("seq"))
    outcome_counts = materialize(
        classify_export_lines(feeds.parsed("bulk_orders", "id"))
        .groupBy("batch_id", "outcome", dropped_seq.alias("dropped_seq"))
        .agg(F.count("*").alias("lines"), F.min("seq").alias("first_seq"))
    )
    dropped_df = outcome_counts.selectExpr("dropped_seq AS seq", "outcome").dropna(
        subset="seq"
    )
    quarantined_df = lookup(feeds.read("bulk_orders"), dropped_df, ["seq"])
    store(quarantined_df, table_path(spark, output_dir, "quarantined_order_lines"))
    return outcome_counts.groupBy("batch_id", "outcome").agg(
        F.sum("lines").alias("lines"), F.min("first_seq").alias("first_seq")
    )


def bulk_children_grouped(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each parent's child ids in arrival order, and the number of order lines with its id.

    All of a parent's children are collected into one row, so only ids and sequence numbers are
    included. The loads join children to parents instead and do not need this aggregation.
    """
    is_child = F.isnotnull("__parentId")
    child_entries = F.collect_list(
        F.when(is_child & F.isnotnull("id"), F.struct("seq", "id"))
    )
    return (
        Feeds(spark, input_dir)
        .parsed("bulk_orders", "id")
        .filter(is_child | F.expr(IS_ORDER))
        .groupBy("batch_id", F.coalesce("__parentId", "id").alias("parent_id"))
        .agg(
            F.count_if(is_child).alias("children"),
            F.sort_array(child_entries)["id"].alias("child_ids"),
            F.count_if(~is_child).alias("order_lines"),
        )
        .filter("children > 0")
    )


def dialect_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each order between the bulk export and the paged listing of the same backfill."""
    feeds = Feeds(spark, input_dir)
    for feed in ("bulk_orders", "paged_orders"):
        feeds = feeds.only(collect_batch_ids(feeds.read(feed)))

    def select_comparison_struct(orders: DataFrame, source_name: str) -> DataFrame:
        return orders.withColumn(
            "financial_status", F.lower("financial_status")
        ).select(
            "batch_id",
            "order_id",
            F.struct("seq", *RECONCILED_FIELDS).alias(source_name),
        )

    columns = ["order_id", *RECONCILED_FIELDS]
    bulk_df = select_comparison_struct(
        bulk_orders.orders(feeds.spread("bulk_orders"), columns), "bulk"
    )
    paged_df = select_comparison_struct(
        paged_orders.orders(feeds.read("paged_orders"), columns), "paged"
    )
    in_both = F.isnotnull("bulk") & F.isnotnull("paged")
    mismatched_fields = F.when(
        in_both, differing_fields("bulk", "paged", RECONCILED_FIELDS)
    )
    outcome = (
        F.when(F.isnull("paged"), "bulk_only")
        .when(F.isnull("bulk"), "paged_only")
        .when(F.size("differing_fields") > 0, "differs")
        .otherwise("match")
    )
    return (
        bulk_df.unionByName(paged_df, allowMissingColumns=True)
        .dropna(subset="order_id")
        .groupBy("batch_id", "order_id")
        .agg(F.max("bulk").alias("bulk"), F.max("paged").alias("paged"))
        .withColumn("differing_fields", mismatched_fields.otherwise(F.array()))
        .select("batch_id", "order_id", outcome.alias("outcome"), "differing_fields")
    )
