"""Reports on product sales, pricing, refunds and inventory cover."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.records import select_element_fields
from cartload.functions.times import subtract_days, utc_month
from cartload.functions.values import (
    MONEY_TYPE,
    parse_money,
    sum_quantity,
    parse_timestamp,
    sum_money,
    parse_integer,
)
from cartload.operators.itemsets import find_frequent_itemsets
from cartload.operators.joins import lookup
from cartload.operators.nesting import explode_with_position
from cartload.operators.timelines import as_of_join
from cartload.operators.versions import latest
from cartload.plans.history import price_periods
from cartload.reports.sales import line_net_amount
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.sources.runs import get_last_run_time
from cartload.tables.current import latest_products, sales, sold_lines
from cartload.tables.paged_orders import refunded_line_id

SALES_LOOKBACK_DAYS = 28


def top_products_per_month(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's top products by net sales, with their current catalog title."""
    feeds = Feeds(spark, input_dir)
    fields = ("product_id", "quantity", "price", "total_discount")
    lines = sold_lines(feeds, *fields, month=utc_month(parse_timestamp("created_at")))
    # Spark applies the per-month top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("month").orderBy(F.desc("net_sales"), "product_id")
    return (
        lines.withColumn(
            "net", line_net_amount(parse_money("price"), parse_money("total_discount"))
        )
        .dropna(subset=["month", "product_id", "net"])
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").alias("units"), sum_money("net").alias("net_sales"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(latest_products(feeds, "title"), "product_id", "left")
        .select("month", "position", "product_id", "title", "units", "net_sales")
    )


def product_refund_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute units sold, units refunded, refunded amount and refund rate per product.

    A refund line is attributed to the product of the order's first line item with a matching ID.
    """
    orders = sales(
        Feeds(spark, input_dir),
        lines=select_element_fields("line_items", "id", "product_id", "quantity"),
        returns=F.expr(
            f"""transform(flatten(array_compact(refunds.refund_line_items)), line -> struct(
                {refunded_line_id("line")} AS line_id, line.quantity, line.subtotal))"""
        ),
    )
    sold_sql = """transform(lines, line -> struct(
        line.product_id, line.quantity AS sold, 0L AS refunded, string(NULL) AS subtotal))"""
    refunded_sql = """transform(coalesce(returns, array()), line -> struct(
        get(lines.product_id, int(array_position(lines.id, line.line_id)) - 1) AS product_id,
        0L AS sold, line.quantity AS refunded, line.subtotal))"""
    return (
        orders.selectExpr(f"inline(concat({sold_sql}, {refunded_sql}))")
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            sum_quantity("sold").alias("units_sold"),
            sum_quantity("refunded").alias("units_refunded"),
            sum_money(parse_money("subtotal")).alias("refunded_amount"),
        )
        .withColumn("refund_rate", F.try_divide("units_refunded", "units_sold"))
    )


def list_price_at_order_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each sold line item's price with its variant's list price as of the order time."""
    feeds = Feeds(spark, input_dir)
    orders = sales(
        feeds,
        created_at=parse_timestamp("created_at"),
        lines=select_element_fields("line_items", "variant_id", "price"),
    )
    lines = explode_with_position(orders, "lines", "line").select(
        "order_id",
        (F.col("position") + 1).alias("line_position"),
        "line.variant_id",
        parse_money("line.price").alias("price"),
        "created_at",
    )
    list_prices = price_periods(feeds).selectExpr(
        "variant_id", "price AS list_price", "valid_from AS list_price_since"
    )
    return (
        as_of_join(lines, list_prices, ["variant_id"], "created_at", "list_price_since")
        .drop("created_at")
        .withColumn("markdown", (F.col("list_price") - F.col("price")).cast(MONEY_TYPE))
    )


def inventory_days_of_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each variant's days of inventory cover at its trailing 28-day sales rate."""
    feeds = Feeds(spark, input_dir)
    last_run_time = get_last_run_time(feeds)
    created_at = parse_timestamp("created_at")
    is_recent = (created_at > subtract_days(last_run_time, SALES_LOOKBACK_DAYS)) & (
        created_at <= last_run_time
    )
    demand = (
        sold_lines(feeds, "variant_id", "quantity", is_recent=is_recent)
        .filter("is_recent")
        .groupBy("variant_id")
        .agg(F.sum("quantity").alias("units_28d"))
    )
    products = latest_products(
        feeds, "variants.id", "variants.sku", "variants.inventory_quantity"
    )
    variants = explode_with_position(products, "variants", "variant").select(
        "product_id",
        parse_integer("variant.id").alias("variant_id"),
        "variant.sku",
        parse_integer("variant.inventory_quantity").alias("inventory_quantity"),
        "position",
    )
    inventory = latest(
        variants.dropna(subset="variant_id"), ["product_id", "variant_id"], ["position"]
    )
    on_hand = F.expr("double(if(inventory_quantity < 0, 0, inventory_quantity))")
    units_sold = F.col("units_28d")
    return inventory.join(demand, "variant_id", "left").select(
        "product_id",
        "variant_id",
        "sku",
        "inventory_quantity",
        F.coalesce(units_sold, F.lit(0)).alias("units_28d"),
        F.when(units_sold > 0, SALES_LOOKBACK_DAYS * on_hand / units_sold).alias(
            "days_of_cover"
        ),
    )


def approx_best_selling_skus(
    spark: SparkSession, input_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the SKUs that account for at least `min_share` of all units sold (default 0.5%).

    Partial aggregation by SKU keeps the shuffle proportional to the catalog size. That is cheap
    enough to return exact counts, even though an estimate would be acceptable.
    """
    units_by_sku = (
        sold_lines(Feeds(spark, input_dir), "sku", "quantity")
        .filter("quantity > 0 AND sku != ''")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("units"))
    )
    total_units = units_by_sku.agg(F.sum("units")).scalar()
    return units_by_sku.withColumn("total_units", total_units).filter(
        F.expr("units / total_units") >= min_share
    )


def baskets(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize one basket of distinct `product_ids` per order, dropping empty baskets."""
    items = F.array_distinct(F.array_compact("product_ids"))
    order_baskets = orders.select(
        F.col("order_id").alias("basket"), items.alias("items"), *extra_columns
    )
    return materialize(order_baskets.filter(F.size("items") > 0))


def product_pairs(materialized_baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find product pairs that occur in at least `min_orders` baskets, with confidence and lift."""
    singletons, pairs = find_frequent_itemsets(
        materialized_baskets, min_orders, max_size=2
    )
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS orders"
    )
    for side in "ab":
        counts = singletons.selectExpr(
            f"items[0] AS product_{side}", f"baskets AS baskets_{side}"
        )
        pairs = lookup(pairs, counts, [f"product_{side}"])
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "orders",
        "orders / baskets_a AS confidence_ab",
        "orders / baskets_b AS confidence_ba",
        f"double(orders) * {materialized_baskets.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def products_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product pairs bought together in at least two orders, with confidence and lift."""
    orders = sales(Feeds(spark, input_dir), product_ids="line_items.product_id")
    return product_pairs(baskets(orders))


def frequent_bundles(
    spark: SparkSession, input_dir: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more products, as bundle candidates."""
    orders = sales(Feeds(spark, input_dir), product_ids="line_items.product_id")
    _, *bundles = find_frequent_itemsets(baskets(orders), min_orders, max_size)
    return reduce(DataFrame.union, bundles).selectExpr(
        "items AS product_ids", "size(items) AS bundle_size", "baskets AS orders"
    )
