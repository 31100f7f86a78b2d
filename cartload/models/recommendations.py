"""Product recommendations from co-purchases, with best sellers as a fallback.

A product's score for a buyer is its highest probability of appearing in a basket, either
conditional on any one product the buyer owns or unconditionally. Because the score is a maximum,
the scan of a ranked co-purchase list can stop once its entries fall below the buyer's lowest-ranked
recommendation so far, without changing the result.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.times import subtract_days
from cartload.operators.itemsets import find_frequent_itemsets
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.reports.products import baskets
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.sources.runs import get_last_run_time
from cartload.tables.current import customer_sales

# The most recent days are held out of training so the recommendations can be evaluated on them.
HOLDOUT_DAYS = 30

# Pseudo-count added to each product's basket count so that rare co-purchases are not overrated.
SHRINKAGE_BASKETS = 20

_OWNERSHIP_KEYS = ["customer_id", "product_id"]
_RANK_SORT_KEY = "struct(-score AS demerit, product_id)"


def product_recommendations(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Return each buyer's top `count` products that others have bought and they have not."""
    feeds = Feeds(spark, input_dir)
    cutoff = subtract_days(get_last_run_time(feeds), HOLDOUT_DAYS)
    orders = customer_sales(feeds, product_ids="line_items.product_id")
    history = baskets(orders.filter(F.col("created_at") < cutoff), "customer_id")
    singletons, pairs = find_frequent_itemsets(history, min_baskets=2, max_size=2)

    purchases = history.select("customer_id", F.explode("items").alias("product_id"))
    popularity = purchases.groupBy("product_id").agg(
        (F.count("*") / history.count()).alias("score")
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (given, product_id)",
        "baskets",
    )
    antecedents = singletons.selectExpr(
        "items[0] AS given", f"baskets + {SHRINKAGE_BASKETS} AS chances"
    )
    co_purchases = lookup(directed_pairs, antecedents, ["given"]).selectExpr(
        "given", "product_id", "baskets / chances AS score"
    )
    return rank_unowned_products(
        materialize(purchases.distinct()), co_purchases, popularity, count
    )


def rank_unowned_products(
    owned: DataFrame, co_purchases: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top `count` unowned products from best sellers and co-purchases.

    Ranked lists are scanned in batches of increasing size. A buyer's scan of a list stops as soon
    as its remaining entries cannot improve their top `count` (Fagin's threshold algorithm).
    """
    ranked = materialize(
        with_positions(co_purchases, ["given"], [F.desc("score"), "product_id"])
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    top_products = _get_best_seller_candidates(owned, popularity, count)
    active_scans = owned.withColumnRenamed("product_id", "given")
    start, batch_size = 0, count
    while True:
        offsets = F.explode(
            F.sequence(F.lit(start).cast("long"), F.lit(start + batch_size - 1))
        )
        lookup_keys = active_scans.withColumn("preceding", offsets)
        entries = materialize(lookup(lookup_keys, ranked, ["given", "preceding"]))
        top_products = materialize(
            entries.select(*_OWNERSHIP_KEYS, "score")
            .unionByName(top_products.drop("position"))
            .groupBy(*_OWNERSHIP_KEYS)
            .agg(F.max("score").alias("score"))
            .join(owned, _OWNERSHIP_KEYS, "left_anti")
            .withColumn("position", F.row_number().over(rank_window))
            .filter(F.col("position") <= count)
        )
        start = start + batch_size
        batch_size = 3 * batch_size
        thresholds = top_products.filter(F.col("position") == count).selectExpr(
            "customer_id", f"{_RANK_SORT_KEY} AS bar"
        )
        unfinished = entries.filter(f"preceding = {start - 1} AND total > {start}")
        active_scans = materialize(
            lookup(unfinished, thresholds, ["customer_id"], "left")
            .filter(f"bar IS NULL OR {_RANK_SORT_KEY} < bar")
            .select("customer_id", "given")
        )
        if active_scans.isEmpty():
            return top_products.select("customer_id", "position", "product_id", "score")


def _get_best_seller_candidates(
    owned: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each buyer's top `count` unowned best sellers.

    Each of those ranks either in the overall top `count` or at most `count` positions below a
    product the buyer owns.
    """
    ranked = with_positions(popularity, [], [F.desc("score"), "product_id"])
    rank_limits = owned.groupBy("customer_id").agg(
        (F.count("*") + count).alias("reach")
    )
    starts_after_owned = (
        lookup(lookup(owned, ranked, ["product_id"]), rank_limits, ["customer_id"])
        .filter("preceding < reach")
        .selectExpr("customer_id", "preceding + 1 AS start")
    )
    starts_at_top = owned.select("customer_id", F.lit(0)).distinct()
    lookup_keys = starts_after_owned.union(starts_at_top).selectExpr(
        "customer_id", f"explode(sequence(start, start + {count - 1})) AS preceding"
    )
    return lookup(lookup_keys, ranked, ["preceding"]).select(*_OWNERSHIP_KEYS, "score")
