"""Reports on payment attempts and their parent-child transaction chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.times import utc_month
from cartload.functions.values import parse_timestamp, parse_integer
from cartload.operators.graphs import find_roots
from cartload.sources.feeds import Feeds
from cartload.tables.current import latest_transactions
from cartload.tables.transactions import IS_ATTEMPT, IS_FAILURE


def gateway_failure_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the payment failure rate and top error code by month, gateway and card brand."""
    brand_col = "payment_details.credit_card_company"
    fields = ("kind", "status", "created_at", "gateway", "error_code", brand_col)
    counts_by_reason = (
        latest_transactions(Feeds(spark, input_dir), *fields)
        .filter(IS_ATTEMPT)
        .groupBy(
            utc_month(parse_timestamp("created_at")).alias("month"),
            "gateway",
            F.col(brand_col).alias("card_brand"),
            F.when(F.expr(IS_FAILURE), F.col("error_code")).alias("reason"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.expr(IS_FAILURE)).alias("failures"),
        )
    )
    reason_sort_key = F.when(
        F.isnotnull("reason"), F.struct(-F.col("failures"), "reason")
    )
    return counts_by_reason.groupBy("month", "gateway", "card_brand").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("attempts")).alias("failure_rate"),
        F.min_by("reason", reason_sort_key).alias("top_error_code"),
    )


def transaction_chain_roots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each transaction to its root transaction by following `parent_id` to any depth.

    `chain_state` is `complete`, `parent_missing` if the root references a parent that was never
    ingested, or `cycle` if there is no root.
    """
    transactions = latest_transactions(
        Feeds(spark, input_dir), "parent_id", "kind"
    ).select("transaction_id", parse_integer("parent_id").alias("parent_id"), "kind")
    chain_state = (
        F.when(F.isnull("root"), "cycle")
        .when(F.isnull("root.parent_id"), "complete")
        .otherwise("parent_missing")
    )
    return find_roots(transactions, "transaction_id", "parent_id").select(
        "transaction_id",
        F.col("root.transaction_id").alias("root_id"),
        F.col("root.kind").alias("root_kind"),
        F.col("depth").cast("int"),
        chain_state.alias("chain_state"),
    )
