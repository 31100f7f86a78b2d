"""Customer segmentation by recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.times import utc_day
from cartload.functions.values import log_scaled
from cartload.reports.customers import aggregate_buyer_totals
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.sources.runs import get_last_run_time

_RFM_COLUMNS = ("recency_days", "orders", "spend")


def customer_segments(
    spark: SparkSession, input_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Segment buyers with k-means. Features are log-scaled and standardised for equal weight."""
    feeds = Feeds(spark, input_dir)
    recency = F.date_diff(utc_day(get_last_run_time(feeds)), utc_day("last_order_at"))
    buyers = materialize(
        aggregate_buyer_totals(feeds, "total_price")
        .withColumn("recency_days", recency)
        .select("customer_id", *_RFM_COLUMNS)
    )
    scaled = [log_scaled(column) for column in _RFM_COLUMNS]
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, scaled)), F.array(*map(F.stddev_pop, scaled))
    ).first()
    if not any(stddevs):
        return buyers.withColumn("segment", F.lit(0))

    standardised = (
        (value - mean) / stddev
        for value, mean, stddev in zip(scaled, means, stddevs)
        if stddev
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))
    estimator = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
