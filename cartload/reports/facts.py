"""The line-level sales fact table used by dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.times import utc_day
from cartload.functions.values import MONEY_TYPE, sum_quantity
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.operators.versions import latest
from cartload.session import materialize, table_path
from cartload.sinks.table import store
from cartload.sources.feeds import Feeds
from cartload.tables.order_versions import (
    ORDER_VERSION,
    current_sold_lines,
    refunds_of,
    versions_with_known_refunds,
)

_LINE_KEY = ["order_id", "line_item_id"]


def sales_fact_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per sold line item, with its allocated shipping and tax and its refunds."""
    feeds = Feeds(spark, input_dir)
    order_columns = ["created_at", "customer_id", "total_shipping_price", "total_tax"]
    line_columns = ["product_id", "quantity", "price", "total_discount"]
    net = F.coalesce("quantity", F.lit(0)) * _amount_or_zero("price") - _amount_or_zero(
        "total_discount"
    )
    lines = current_sold_lines(feeds, order_columns, line_columns).select(
        *_LINE_KEY,
        utc_day("created_at").alias("order_date"),
        "customer_id",
        "product_id",
        "quantity",
        net.cast(MONEY_TYPE).alias("net"),
        _amount_or_zero("total_shipping_price").alias("shipping"),
        _amount_or_zero("total_tax").alias("tax"),
    )
    refunds = (
        refunds_of(
            latest(versions_with_known_refunds(feeds), ["order_id"], ORDER_VERSION),
            feeds,
        )
        .groupBy(*_LINE_KEY)
        .agg(
            sum_quantity("quantity").alias("units"),
            F.sum(_amount_or_zero("subtotal")).alias("amount"),
        )
    )
    facts = lookup(
        allocate_charge(allocate_charge(lines, "shipping"), "tax"),
        refunds,
        _LINE_KEY,
        "left",
    ).select(
        *lines.columns,
        F.coalesce("units", F.lit(0)).alias("refunded_units"),
        _amount_or_zero("amount").alias("refunded"),
    )
    return store(facts, table_path(spark, output_dir, "sales_facts"))


def allocate_charge(lines: DataFrame, charge_col: str) -> DataFrame:
    """Replace the order-level `charge_col` with per-line allocations that sum exactly to it.

    Allocations are proportional to positive `net`, or equal if no line has a positive `net`. They
    are rounded towards zero, and leftover cents are assigned by the largest remainder method,
    with ties going to the lowest line item ID.
    """
    lines = materialize(lines)
    order_totals = lines.groupBy("order_id").agg(
        F.expr("bigint(sum(greatest(net, 0)) * 100) AS _net"),
        F.count("*").alias("_lines"),
    )
    weight = "if(_net > 0, bigint(greatest(net, 0) * 100), 1)"
    weighted = lookup(lines, order_totals, ["order_id"]).selectExpr(
        *lines.columns,
        f"CAST(abs({charge_col}) * 100 AS DECIMAL(18)) * {weight} AS _part",
        "if(_net > 0, _net, _lines) AS _whole",
    )
    leftover_cents = weighted.groupBy("order_id").agg(
        F.expr("sum(_part % _whole) DIV max(_whole) AS _spare")
    )
    ranked = with_positions(
        weighted, ["order_id"], [F.expr("_part % _whole").desc(), _LINE_KEY[1]]
    )
    cents = "_part DIV _whole + int(preceding < _spare)"
    share = F.expr(f"if({charge_col} < 0, -0.01, 0.01) * ({cents})").cast(MONEY_TYPE)
    return (
        lookup(ranked, leftover_cents, ["order_id"])
        .withColumn(charge_col, share)
        .select(*lines.columns)
    )


def _amount_or_zero(column: str) -> Column:
    return F.coalesce(F.col(column).try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
