"""Rank orders for manual review by anomaly score. No fraud labels are required.

Each signal maps an order to a small integer level, where higher is more suspicious. An order's
surprisal for a signal is the negative log of the share of orders at or above its level, and its
score is the sum over all signals, as in Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions" (2022).
"""

import math
from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.records import true_condition_names
from cartload.functions.text import filled, label
from cartload.functions.values import parse_money, log_scaled
from cartload.operators.joins import nullable_key_lookup
from cartload.operators.ordering import with_positions
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.tables.current import latest_transactions, sales
from cartload.tables.transactions import IS_ATTEMPT, IS_FAILURE

# A signal is reported as a reason if at most this share of all orders reach the order's level.
REASON_SHARE_THRESHOLD = 0.05


def suspicious_order_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each sale's anomaly `score`, 1-based `review_rank` and the `reasons` it stands out."""
    signals = {
        "high_value": _log_bucket(F.col("total_price")),
        "deep_discount": F.floor(10 * F.col("discount_share")),
        "address_mismatch": F.expr("if(other_country, 2, if(other_zip, 1, 0))"),
        "shared_network_address": _log_bucket(F.col("buyers_at_address") - 1),
        "failed_payments": _log_bucket(F.col("failed_attempts")),
        "many_cards": _log_bucket(F.col("cards") - 1),
    }
    detail_cols = ["order_id", "total_price", "failed_attempts", "cards"]
    levels = materialize(
        _build_order_features(Feeds(spark, input_dir))
        .withColumns(signals)
        .select(*detail_cols, *signals)
    )
    surprisals = _surprisal_by_signal(levels, list(signals))
    reasons = {
        signal: value >= -math.log(REASON_SHARE_THRESHOLD)
        for signal, value in surprisals.items()
    }
    scored = levels.select(
        *detail_cols,
        reduce(add, surprisals.values()).alias("score"),
        true_condition_names(reasons).alias("reasons"),
    )
    return with_positions(scored, [], [F.desc("score"), "order_id"]).selectExpr(
        "order_id", "preceding + 1 AS review_rank", "score", "reasons", *detail_cols[1:]
    )


def _build_order_features(feeds: Feeds) -> DataFrame:
    discounts = parse_money("total_discounts")
    discount_share = F.try_divide(discounts, discounts + parse_money("subtotal_price"))
    orders = materialize(
        sales(
            feeds,
            total_price=parse_money("total_price"),
            discount_share=F.least(F.greatest(discount_share, F.lit(0)), F.lit(1)),
            other_country=_addresses_differ("country_code"),
            other_zip=_addresses_differ("zip"),
            client_ip=filled("browser_ip"),
            buyer=F.coalesce(
                F.col("customer.id").cast("string"), label("contact_email")
            ),
        )
    )
    buyers_per_ip = (
        orders.dropna(subset="client_ip")
        .groupBy("client_ip")
        .agg(F.count_distinct("buyer").alias("buyers_at_address"))
    )
    card_col = "payment_details.credit_card_number"
    payment_stats = (
        latest_transactions(feeds, "kind", "status", card_col)
        .filter(IS_ATTEMPT)
        .groupBy(F.col("request_order_id").alias("order_id"))
        .agg(
            F.count_if(F.expr(IS_FAILURE)).alias("failed_attempts"),
            F.count_distinct(card_col).alias("cards"),
        )
    )
    enriched = nullable_key_lookup(orders, buyers_per_ip, ["client_ip"])
    return enriched.join(payment_stats, "order_id", "left").fillna(
        0, ["failed_attempts", "cards"]
    )


def _log_bucket(amount: Column) -> Column:
    """Bucket a value in log steps of about 28%, so any amount or count needs under 200 buckets."""
    return F.floor(4 * log_scaled(amount))


def _addresses_differ(field: str) -> Column:
    return label(f"billing_address.{field}") != label(f"shipping_address.{field}")


def _surprisal_by_signal(levels: DataFrame, signals: list[str]) -> dict[str, Column]:
    """Return, per signal, the negative log of the share of orders at or above a row's level."""
    signal_window = Window.partitionBy("signal")
    count_at_or_above = F.sum("count").over(signal_window.orderBy(F.desc("level")))
    surprisal_df = (
        levels.unpivot([], signals, "signal", "level")
        .groupBy("signal", "level")
        .count()
        .select(
            "signal",
            "level",
            F.log(F.sum("count").over(signal_window) / count_at_or_above),
        )
    )
    map_entries = defaultdict(list)
    for signal, level, surprisal in surprisal_df.collect():
        map_entries[signal].append(f"{level}L, {surprisal!r}D")
    return {
        signal: F.expr(f"map({', '.join(map_entries[signal] or ['0L, 0D'])})[{signal}]")
        for signal in signals
    }
