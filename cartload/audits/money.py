"""Reconcile order totals, payments and refunds, and detect discount rule violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.records import select_element_fields, true_condition_names
from cartload.functions.values import (
    HIGH_PRECISION_TYPE,
    MONEY_TYPE,
    parse_money,
    exact,
    parse_timestamp,
    sum_money,
    safe_cast_sql,
)
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.tables.current import (
    catalog_by_code,
    discount_code_uses,
    latest_orders,
    latest_transactions,
)


def order_total_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each order's lines sum to its subtotal, and subtotal + tax + shipping to its total.

    A gap is null when an amount is missing or unparseable. The order is then `incomplete`,
    unless the other gap already shows a `mismatch`.
    """
    orders = latest_orders(
        Feeds(spark, input_dir),
        lines=select_element_fields(
            "line_items", "quantity", "price", "total_discount"
        ),
        subtotal=parse_money("subtotal_price"),
        tax=parse_money("total_tax"),
        shipping=parse_money("total_shipping_price_set.shop_money.amount"),
        total=parse_money("total_price"),
    )
    price_sql = safe_cast_sql("line.price", MONEY_TYPE)
    discount_sql = safe_cast_sql("line.total_discount", MONEY_TYPE)
    running_total_sql = f"try_cast(net + line.quantity * {price_sql} - coalesce({discount_sql}, 0) AS {MONEY_TYPE})"
    lines_net_sql = f"aggregate(coalesce(lines, array()), CAST(0 AS {MONEY_TYPE}), (net, line) -> {running_total_sql})"
    is_balanced = (F.col("subtotal_gap") == 0) & (F.col("total_gap") == 0)
    return (
        orders.withColumn("lines_net", F.expr(lines_net_sql))
        .selectExpr(
            "order_id",
            "lines_net",
            f"CAST(subtotal - lines_net AS {MONEY_TYPE}) AS subtotal_gap",
            f"CAST(total - subtotal - tax - shipping AS {MONEY_TYPE}) AS total_gap",
        )
        .withColumn(
            "verdict",
            F.when(is_balanced, "balanced")
            .when(~is_balanced, "mismatch")
            .otherwise("incomplete"),
        )
    )


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each order's charged and refunded amounts against its current total price."""
    feeds = Feeds(spark, input_dir)
    balance = F.col("balance")
    payment_status = (
        F.when(balance == 0, "settled")
        .when(balance > 0, "overpaid")
        .when(balance < 0, "underpaid")
        .otherwise("unknown")
    )
    return (
        latest_orders(feeds, expected=parse_money("current_total_price"))
        .join(_sum_transactions_by_order(feeds), "order_id", "left")
        .fillna(0, ["charged", "refunded"])
        .selectExpr(
            "order_id",
            "charged",
            "refunded",
            "expected",
            f"CAST(charged - refunded - expected AS {MONEY_TYPE}) AS balance",
        )
        .withColumn("verdict", payment_status)
    )


def refund_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each refunded order's refund transactions against its refund line items.

    The `refunds` table contains only line items, so it omits refunds that have none, such as
    shipping or goodwill refunds. `unexplained` is the amount that a sum over that table would miss.
    It is negative when refund line items are not covered by a successful refund transaction.
    """
    feeds = Feeds(spark, input_dir)
    amount_exprs = (
        safe_cast_sql(f"line.{field}", MONEY_TYPE)
        for field in ("subtotal", "total_tax")
    )
    line_total_sql = " + ".join(f"coalesce({amount}, 0)" for amount in amount_exprs)
    itemised_sql = f"""aggregate(flatten(array_compact(lines)), CAST(0 AS {MONEY_TYPE}),
        (total, line) -> try_cast(total + {line_total_sql} AS {MONEY_TYPE}))"""
    orders = latest_orders(
        feeds, lines=F.coalesce("refunds.refund_line_items", F.array())
    )
    return (
        orders.join(_sum_transactions_by_order(feeds), "order_id", "left")
        .fillna(0, ["refunded"])
        .filter("size(lines) > 0 OR refunded != 0")
        .selectExpr(
            "order_id",
            "size(lines) AS refunds",
            "size(lines) - size(filter(lines, own -> size(own) > 0)) AS refunds_without_lines",
            f"{itemised_sql} AS itemised",
            "refunded AS paid_back",
        )
        .withColumn("unexplained", F.expr("paid_back - itemised").try_cast(MONEY_TYPE))
    )


def discount_rule_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per discount code redemption and current catalog rule that it violates.

    Rules cover validity dates, minimum quantity or amount, once-per-customer use and usage limits.
    Redemptions are counted in chronological order. Unknown values never count as a violation.
    """
    feeds = Feeds(spark, input_dir)
    rules = catalog_by_code(
        feeds,
        "discount_id",
        "starts_at",
        "ends_at",
        "minimum_quantity",
        "minimum_purchase_amount",
        "applies_once_per_customer",
        "usage_limit",
    )
    redemptions = discount_code_uses(
        feeds,
        created_at=parse_timestamp("created_at"),
        customer_id="customer.id",
        units=F.expr(
            "aggregate(line_items.quantity, 0L, (sum, more) -> sum + coalesce(more, 0))"
        ),
        purchase=exact("subtotal_price") + exact("total_discounts"),
    )
    redemptions_with_rules = materialize(
        lookup(redemptions.dropna(subset="created_at"), rules, ["code"])
    )

    violation_conditions = {
        "too_early": F.expr("created_at < starts_at"),
        "too_late": F.expr("created_at > ends_at"),
        "too_few_units": F.expr("coalesce(units, 0) < minimum_quantity"),
        "too_small": F.expr(
            f"purchase < try_cast(minimum_purchase_amount AS {HIGH_PRECISION_TYPE})"
        ),
    }
    violation_dfs = (
        redemptions_with_rules.withColumn(
            "breach", F.explode(true_condition_names(violation_conditions))
        ),
        _find_repeat_redemptions(redemptions_with_rules).withColumn(
            "breach", F.lit("repeat_use")
        ),
        _find_redemptions_over_limit(redemptions_with_rules).withColumn(
            "breach", F.lit("over_limit")
        ),
    )
    row_level_df, repeat_use_df, over_limit_df = (
        df.select("order_id", "code", "breach", "discount_id") for df in violation_dfs
    )
    return row_level_df.union(repeat_use_df).union(over_limit_df)


def _sum_transactions_by_order(feeds: Feeds) -> DataFrame:
    """Sum successful transactions into `charged` and `refunded` amounts per `order_id`."""

    def amount_for_kinds(*kinds: str) -> Column:
        return F.when(F.col("kind").isin(*kinds), parse_money("amount"))

    return (
        latest_transactions(feeds, "kind", "status", "amount")
        .filter("status = 'success'")
        .select(
            F.col("request_order_id").alias("order_id"),
            amount_for_kinds("sale", "capture").alias("charged"),
            amount_for_kinds("refund").alias("refunded"),
        )
        .groupBy("order_id")
        .agg(
            sum_money("charged").alias("charged"),
            sum_money("refunded").alias("refunded"),
        )
    )


def _find_repeat_redemptions(redemptions: DataFrame) -> DataFrame:
    key_columns = ["code", "customer_id"]
    sort_key = F.struct("created_at", "order_id")
    once_per_customer_df = redemptions.filter(
        "applies_once_per_customer AND customer_id IS NOT NULL"
    )
    first_redemptions = once_per_customer_df.groupBy(*key_columns).agg(
        F.min(sort_key).alias("first_turn")
    )
    return lookup(once_per_customer_df, first_redemptions, key_columns).filter(
        sort_key > F.col("first_turn")
    )


def _find_redemptions_over_limit(redemptions: DataFrame) -> DataFrame:
    usage_limited_df = redemptions.dropna(subset="usage_limit").select(
        "order_id", "code", "discount_id", "created_at", "usage_limit"
    )
    ranked_df = with_positions(usage_limited_df, ["code"], ["created_at", "order_id"])
    return ranked_df.filter("preceding >= usage_limit")
