"""Sales reports. Test and cancelled orders are excluded, and amounts are summed to the cent."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.records import select_element_fields
from cartload.functions.text import label
from cartload.functions.times import utc_day, utc_month
from cartload.functions.values import (
    MONEY_TYPE,
    parse_money,
    parse_timestamp,
    sum_money,
    number,
)
from cartload.sources.feeds import Feeds
from cartload.tables.current import RECORD_VERSION, is_sale, record_versions, sales
from cartload.tables.order_versions import current_sales, current_sold_lines

# The reported quantiles and their accuracy (the reciprocal of the allowed relative rank error).
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1_000


def line_net_amount(price: Column, discount: Column) -> Column:
    """Return a line item's net amount: quantity times price, minus any discount."""
    return F.col("quantity") * price - F.coalesce(discount, F.lit(0))


def monthly_net_sales_by_vendor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, units, gross sales and sales net of discounts by month and vendor.

    Orders are deduplicated to their latest version across both source formats. Line items without
    a quantity or price are excluded, and refunds are not subtracted.
    """
    line_columns = ["vendor", "quantity", "price", "total_discount"]
    lines = current_sold_lines(Feeds(spark, input_dir), ["created_at"], line_columns)
    price = F.col("price").try_cast(MONEY_TYPE)
    discount = F.col("total_discount").try_cast(MONEY_TYPE)
    return (
        lines.filter(F.isnotnull("quantity") & price.isNotNull())
        .groupBy(utc_month("created_at").alias("month"), "vendor")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            sum_money(F.col("quantity") * price).alias("gross_sales"),
            sum_money(line_net_amount(price, discount)).alias("net_sales"),
        )
    )


def daily_sales_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales by order date and returns by refund date, with running totals."""
    orders = sales(
        Feeds(spark, input_dir),
        created_at="created_at",
        subtotal_price="subtotal_price",
        refunds=select_element_fields("refunds", "created_at", "refund_line_items"),
    )
    sale_sql = """named_struct(
        'booked_at', created_at, 'is_sale', true, 'amounts', array(subtotal_price))"""
    refunds_sql = """transform(coalesce(refunds, array()), refund -> named_struct(
        'booked_at', refund.created_at, 'is_sale', false,
        'amounts', refund.refund_line_items.subtotal))"""
    is_sale_entry = F.col("is_sale")
    daily_totals = (
        orders.selectExpr(f"inline(array_prepend({refunds_sql}, {sale_sql}))")
        .withColumn("amount", F.explode_outer("amounts"))
        .groupBy(utc_day(parse_timestamp("booked_at")).alias("day"))
        .agg(
            F.count_if(is_sale_entry).alias("orders"),
            sum_money(F.when(is_sale_entry, parse_money("amount"))).alias("sold"),
            sum_money(F.when(~is_sale_entry, parse_money("amount"))).alias("returned"),
        )
        .dropna(subset="day")
        .withColumn("net", (F.col("sold") - F.col("returned")).cast(MONEY_TYPE))
    )
    # An unpartitioned window is safe here: there is one row per day regardless of store size.
    day_window = Window.orderBy(F.unix_date("day"))
    return daily_totals.withColumns(
        {
            "net_7d": F.sum("net")
            .over(day_window.rangeBetween(-6, 0))
            .cast(MONEY_TYPE),
            "net_to_date": F.sum("net").over(day_window).cast(MONEY_TYPE),
        }
    )


def sales_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-run deltas and running totals of monthly orders and revenue net of refunds.

    Refunds, edits and cancellations can change a month long after it was reported. This report
    shows which run changed it and by how much, and reproduces the totals as of any earlier run.
    """
    versions = record_versions(
        Feeds(spark, input_dir).read("paged_orders"),
        "order_id",
        batch_id="batch_id",
        month=F.when(is_sale(), utc_month(parse_timestamp("created_at"))),
        amount=F.coalesce(parse_money("current_total_price"), F.lit(0)),
    )
    # Partitions of both windows hold at most one row per run.
    order_window = Window.partitionBy("order_id").orderBy("batch_id")
    month_window = Window.partitionBy("month").orderBy("batch_id")
    previous_version = F.max("new").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas_sql = "stack(2, new.month, 1, new.amount, old.month, -1, -old.amount)"
    return (
        versions.groupBy("order_id", "batch_id")
        .agg(F.max(F.struct(*RECORD_VERSION, "month", "amount")).alias("new"))
        .withColumn("old", previous_version)
        .filter("old IS NULL OR new > old")
        .selectExpr("batch_id", f"{deltas_sql} AS (month, orders, amount)")
        .dropna(subset="month")
        .groupBy("month", "batch_id")
        .agg(
            F.sum("orders").alias("orders_change"),
            sum_money("amount").alias("revenue_change"),
        )
        .filter("orders_change != 0 OR revenue_change != 0")
        .withColumn("orders", F.sum("orders_change").over(month_window))
        .withColumn(
            "revenue", F.sum("revenue_change").over(month_window).cast(MONEY_TYPE)
        )
    )


def sales_by_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by shipping city, province, country and grand total."""
    geo_columns = ["country_code", "province_code", "city"]
    levels = F.lit(["city", "province", "country", "total"])
    orders = sales(
        Feeds(spark, input_dir),
        **{column: f"shipping_address.{column}" for column in geo_columns},
        customer_id="customer.id",
        total_price=parse_money("total_price"),
    )
    return (
        orders.rollup(*geo_columns)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("total_price").alias("revenue"),
        )
        .select("level", *geo_columns, "orders", "customers", "revenue")
    )


def order_tag_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders and revenue by tag, parsing both JSON arrays and comma-separated lists."""
    orders = current_sales(Feeds(spark, input_dir), "tags", "total_price")
    tags = F.when(
        F.isnull("paged_seq"), F.from_json("tags", "array<string>")
    ).otherwise(F.split("tags", ","))
    distinct_tags = F.array_distinct(F.array_compact(F.transform(tags, label)))
    return (
        orders.withColumn("tag", F.explode(distinct_tags))
        .groupBy("tag")
        .agg(
            F.count("*").alias("orders"),
            sum_money(F.col("total_price").try_cast(MONEY_TYPE)).alias("revenue"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month and sales channel."""
    orders = sales(
        Feeds(spark, input_dir),
        month=utc_month(parse_timestamp("created_at")),
        source_name="source_name",
        value=number("total_price"),
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset=["month", "value"])
        .groupBy("month", "source_name")
        .agg(
            F.count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
