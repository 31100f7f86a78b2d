"""Reports that attribute orders to marketing sources, campaigns and site experiments.

Source, medium and campaign are trimmed and lowercased because they are entered manually in URLs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import (
    filled,
    label,
    get_query_parameter,
    strip_query_and_fragment,
    safe_url_decode,
)
from cartload.functions.values import parse_money, sum_money, number
from cartload.operators.joins import lookup, unordered_pairs
from cartload.operators.ordering import exact_medians
from cartload.operators.walks import visit_probabilities
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.tables.current import latest_attributes, sales

TOUCH_MODELS = {"first_touch": "ft", "last_touch": "lt"}
TOUCH_FIELDS = ("source", "medium", "campaign")

# 2^13 hashes per campaign: about 64 KB, with a standard error of 1.1%. Sketches are much larger
# than typical rows, so the pairwise self-join uses a smaller tile size.
AUDIENCE_SKETCH_BITS = 13
AUDIENCE_TILE_ROWS = 64


def attributed_sales(
    feeds: Feeds, *attributes: str, **columns: Column | str
) -> DataFrame:
    """Return sales with the given order columns, left-joined to their attribution attributes."""
    orders = sales(feeds, **columns).withColumn(
        "order_id", F.col("order_id").cast("string")
    )
    return orders.join(latest_attributes(feeds, *attributes), "order_id", "left")


def attributed_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate first-touch and last-touch orders and revenue by source, medium and campaign."""
    attributes = [
        f"{touch}_{field}" for touch in TOUCH_MODELS.values() for field in TOUCH_FIELDS
    ]
    attribution_structs = (
        F.struct(
            F.lit(model).alias("model"),
            *(label(f"{touch}_{field}").alias(field) for field in TOUCH_FIELDS),
        )
        for model, touch in TOUCH_MODELS.items()
    )
    return (
        attributed_sales(
            Feeds(spark, input_dir), *attributes, total_price=parse_money("total_price")
        )
        .select("total_price", F.inline(F.array(*attribution_structs)))
        .groupBy("model", *TOUCH_FIELDS)
        .agg(F.count("*").alias("orders"), sum_money("total_price").alias("revenue"))
    )


def first_to_last_touch_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each first-touch source's orders by last-touch source, with counts and shares."""
    paths = materialize(
        latest_attributes(
            Feeds(spark, input_dir), "ft_source", "lt_source", "visitor_id"
        )
        .groupBy(
            label("ft_source").alias("first_source"),
            label("lt_source").alias("last_source"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(filled("visitor_id")).alias("visitors"),
        )
    )
    first_touch_totals = paths.groupBy("first_source").agg(
        F.sum("orders").alias("opened")
    )
    return lookup(paths, first_touch_totals, ["first_source"]).selectExpr(
        *paths.columns, "orders / opened AS share"
    )


def channel_removal_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each source's removal effect and credit share using Markov chain attribution.

    Each journey is the path start -> first-touch source -> last-touch source -> order. Together,
    the journeys define a Markov chain, and a source's removal effect is the probability that a
    random walk on that chain visits it.
    """
    orders = latest_attributes(Feeds(spark, input_dir), "ft_source", "lt_source")
    touches = F.array_distinct(
        F.array_compact(F.array(label("ft_source"), label("lt_source")))
    )
    transitions_sql = (
        "arrays_zip(array_prepend(touches, NULL), array_append(touches, string(NULL)))"
    )
    transitions = materialize(
        orders.select(touches.alias("touches"))
        .selectExpr(f"inline({transitions_sql}) AS (origin, target)")
        .groupBy("origin", "target")
        .agg(F.count("*").alias("walks"))
    )
    journey_counts = transitions.groupBy(F.col("target").alias("source")).agg(
        F.sum("walks").alias("journeys")
    )
    effects = materialize(visit_probabilities(transitions)).toDF(
        "source", "removal_effect"
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return journey_counts.join(effects, "source").withColumn(
        "credit_share", F.col("removal_effect") / total_effect
    )


def experiment_order_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute orders, visitors and order value mean, exact median and stddev per experiment."""
    experiment_col = "edge_delivery_experiment_id"
    visitor_col = "edge_delivery_visitor_id"
    feeds = Feeds(spark, input_dir)
    orders = attributed_sales(
        feeds, experiment_col, visitor_col, value=number("total_price")
    )
    experiment_orders = materialize(
        orders.select(
            F.col(experiment_col).alias("experiment_id"),
            filled(visitor_col).alias("visitor"),
            "value",
        ).filter("experiment_id != ''")
    )
    return (
        experiment_orders.groupBy("experiment_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("visitor").alias("visitors"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
        .join(
            exact_medians(experiment_orders, ["experiment_id"], "value"),
            "experiment_id",
            "left",
        )
        .withColumnRenamed("median", "median_value")
        .select(
            "experiment_id",
            "orders",
            "visitors",
            "mean_value",
            "median_value",
            "stddev_value",
        )
    )


def landing_page_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders and revenue by landing page and the UTM parameters in its URL."""
    orders = sales(
        Feeds(spark, input_dir),
        link="landing_site",
        total_price=parse_money("total_price"),
    )
    utm_parameters = ("utm_source", "utm_campaign")
    return (
        orders.filter("link != ''")
        .withColumns(
            {name: get_query_parameter("link", name) for name in utm_parameters}
        )
        .groupBy(
            strip_query_and_fragment("link").alias("path"),
            *(
                label(safe_url_decode(F.col(name))).alias(name)
                for name in utm_parameters
            ),
        )
        .agg(F.count("*").alias("orders"), sum_money("total_price").alias("revenue"))
    )


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of purchasing visitors for each campaign pair.

    Each audience is first aggregated into a theta sketch of bounded size, so the all-pairs join
    that the output requires never processes visitor-level rows.
    """
    orders = latest_attributes(
        Feeds(spark, input_dir), "visitor_id", "ft_campaign", "lt_campaign"
    )
    audiences = materialize(
        orders.filter("visitor_id != ''")
        .withColumn(
            "campaign", F.explode(F.array(label("ft_campaign"), label("lt_campaign")))
        )
        .dropna(subset="campaign")
        .groupBy("campaign")
        .agg(F.theta_sketch_agg("visitor_id", AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    union_sketch = F.theta_union("a.audience", "b.audience", AUDIENCE_SKETCH_BITS)
    intersection_sketch = F.theta_intersection("a.audience", "b.audience")
    return unordered_pairs(audiences, "campaign", AUDIENCE_TILE_ROWS).select(
        F.col("a.campaign").alias("campaign_a"),
        F.col("b.campaign").alias("campaign_b"),
        F.theta_sketch_estimate(union_sketch).alias("either_visitors"),
        F.theta_sketch_estimate(intersection_sketch).alias("both_visitors"),
    )
