"""Customer reports: identity resolution, lifetime value, segmentation and retention."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.text import filled, label
from cartload.functions.times import utc_day, utc_month
from cartload.functions.values import parse_money, parse_timestamp, sum_money
from cartload.operators.graphs import connected_components
from cartload.operators.joins import lookup
from cartload.operators.ordering import histogram, value_at_position
from cartload.operators.similarity import find_similar_pairs
from cartload.session import materialize, table_path
from cartload.sinks.table import store
from cartload.sources.feeds import Feeds
from cartload.tables.current import (
    customer_sales,
    latest_attributes,
    latest_customers,
    sales,
)

RFM_SCORE_BUCKETS = 5
ROLLING_DAYS = (1, 7, 28)

# 2^14 registers: at most 16 KB per day, and a standard error of 0.8 percent.
BUYER_SKETCH_BITS = 14


def customer_lifetime_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders, spend before and after refunds, and email consent per customer or buyer."""
    feeds = Feeds(spark, input_dir)
    sales_df = sales(
        feeds,
        customer_id="customer.id",
        created_at=parse_timestamp("created_at"),
        gross=parse_money("total_price"),
        net=parse_money("current_total_price"),
    )
    spend_df = (
        sales_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            sum_money("gross").alias("gross_spend"),
            sum_money("net").alias("net_spend"),
        )
    )
    customers_df = latest_customers(
        feeds, email="email", email_marketing_state="email_marketing_consent.state"
    )
    return customers_df.join(spend_df, "customer_id", "full").fillna(0)


def aggregate_buyer_totals(feeds: Feeds, amount_column: str) -> DataFrame:
    """Return each buyer's `last_order_at`, `orders` count and `spend` (sum of `amount_column`)."""
    return (
        customer_sales(feeds, amount=parse_money(amount_column))
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_order_at"),
            F.count("*").alias("orders"),
            sum_money("amount").alias("spend"),
        )
    )


def customer_rfm_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend after refunds.

    A score is one plus the number of full quintiles of buyers with a smaller value, so ties get
    the same score. This requires only four exact cut points per metric.
    """
    buyers_df = materialize(
        aggregate_buyer_totals(Feeds(spark, input_dir), "current_total_price")
    )
    metrics = {
        "r_score": F.unix_micros("last_order_at"),
        "f_score": F.col("orders"),
        "m_score": (F.col("spend") * 100).cast("long"),
    }
    unpivoted_df = buyers_df.select(
        *(value.alias(name) for name, value in metrics.items())
    ).unpivot([], list(metrics), "score", "value")
    cut_point_exprs = (
        value_at_position("value", F.ceil(F.col("total") * bucket / RFM_SCORE_BUCKETS))
        for bucket in range(1, RFM_SCORE_BUCKETS)
    )
    cut_points = dict(
        histogram(unpivoted_df, ["score"], "value")
        .groupBy("score")
        .agg(F.array(*cut_point_exprs))
        .collect()
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (metrics[name] > cut_point).cast("int")
            for cut_point in cut_points.get(name, ())
        )
        return reduce(add, exceeded_flags, F.lit(1))

    return buyers_df.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts, grouped by first purchase month."""
    monthly_activity_df = (
        customer_sales(Feeds(spark, input_dir), total_price=parse_money("total_price"))
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        monthly_activity_df.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("customers"), sum_money("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            "customers / cohort_size AS retention",
            "revenue",
        )
    )


def daily_buyer_sketches(feeds: Feeds) -> DataFrame:
    """Return each day's customer order count and a HyperLogLog sketch of buyer ids (`buyers`)."""
    return (
        customer_sales(feeds)
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(day_filter: Column) -> Column:
    """Estimate distinct buyers by aggregating the daily sketches that match `day_filter`."""
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(day_filter, F.col("buyers"))))


def approx_rolling_buyers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers over rolling 1, 7 and 28-day windows from stored daily sketches."""
    path = table_path(spark, output_dir, "daily_buyer_sketches")
    sketches_df = store(daily_buyer_sketches(Feeds(spark, input_dir)), path)
    age = F.col("age")
    return (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.max(F.when(age == 0, F.col("orders"))).alias("orders"),
            *(
                estimate_distinct_buyers(age < days).alias(f"buyers_{days}d")
                for days in ROLLING_DAYS
            ),
        )
        .dropna(subset="orders")
    )


def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customer accounts that share an email, phone number or visitor id.

    Matches are transitive. Each cluster is identified by its minimum customer id.
    """
    feeds = Feeds(spark, input_dir)
    customers_df = feeds.read("paged_customers").withColumnRenamed("id", "customer_id")
    accounts_df = customers_df.select("customer_id").distinct()
    contacts_df = customers_df.select(
        "customer_id",
        label("email").alias("email"),
        F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
    ).unpivot("customer_id", ["email", "phone"], "kind", "identifier")
    visitors_df = (
        feeds.read("paged_orders")
        .selectExpr("string(id) AS order_id", "customer.id AS customer_id")
        .distinct()
        .transform(lookup, latest_attributes(feeds, "visitor_id"), ["order_id"])
        .selectExpr("customer_id", "'visitor' AS kind", "visitor_id AS identifier")
        .transform(lookup, accounts_df, ["customer_id"], "left_semi")
    )
    # Link each account only to the minimum customer id per identifier to avoid all-pairs edges.
    identifiers_df = materialize(
        contacts_df.unionByName(visitors_df).filter("identifier != ''").distinct()
    )
    join_keys = ["kind", "identifier"]
    hubs_df = identifiers_df.groupBy(*join_keys).agg(
        F.min("customer_id").alias("hub"), F.count("*").alias("holders")
    )
    edges_df = lookup(identifiers_df, hubs_df.filter("holders > 1"), join_keys).select(
        "customer_id", "hub"
    )

    clusters_df = connected_components(edges_df).toDF("customer_id", "cluster_id")
    sizes_df = clusters_df.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return accounts_df.join(
        lookup(clusters_df, sizes_df, ["cluster_id"]), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def near_duplicate_customers(
    spark: SparkSession, input_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Find near-duplicate account pairs by fuzzy matching on name, street and postal code."""
    street_column = "default_address.address1"
    profile_text = F.concat_ws(
        " ", "first_name", "last_name", street_column, "default_address.zip"
    )
    profiles_df = latest_customers(
        Feeds(spark, input_dir),
        text=F.when(filled(street_column).isNotNull(), profile_text),
    )
    normalized_text = F.trim(F.regexp_replace(F.lower("text"), " +", " "))
    normalized_df = profiles_df.select(
        F.col("customer_id").alias("id"), normalized_text.alias("text")
    )
    return find_similar_pairs(normalized_df, threshold).toDF(
        "customer_a", "customer_b", "similarity"
    )
