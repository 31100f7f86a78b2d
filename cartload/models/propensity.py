"""Propensity models for refunds and repeat purchases."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import label
from cartload.functions.times import (
    SECONDS_PER_DAY,
    subtract_days,
    whole_seconds_between,
)
from cartload.functions.values import (
    parse_money,
    sum_quantity,
    parse_timestamp,
    log_scaled,
)
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.sources.runs import get_last_run_time
from cartload.tables.current import customer_sales, sales

# Refunds arrive late, so orders must reach these ages to be used for training and testing.
LABEL_MATURITY_DAYS = 60
MIN_TEST_AGE_DAYS = 30

REPEAT_HORIZON_DAYS = 60

NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 20

# L2 penalty in units of training rows. A feature needs about this many rows to have an effect.
PRIOR_STRENGTH = 10.0


def held_out(id_col: str) -> Column:
    """Assign a train/test `split` by id, holding out one in five ids for testing."""
    return F.when(F.col(id_col) % 5 == 0, "test").otherwise("train")


def fit_and_score(df: DataFrame, label_col: str) -> DataFrame:
    """Replace `features` with `score`, the predicted probability that `label_col` is true.

    The model is fitted on rows whose `split` is `train`. If they contain fewer than two classes,
    every row gets the smoothed base rate.
    """
    df = materialize(df)
    output_cols = df.drop("features").columns
    train_df = df.filter("split = 'train'").withColumn(
        "label", F.col(label_col).cast("int")
    )
    n_examples, n_positives = train_df.agg(F.count("*"), sum_quantity("label")).first()
    if n_positives in (0, n_examples):
        return df.select(
            *output_cols, F.lit((n_positives + 1) / (n_examples + 2)).alias("score")
        )
    reg_param = PRIOR_STRENGTH / n_examples
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS
    )
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return estimator.fit(train_df).transform(df).select(*output_cols, score)


def build_checkout_features() -> dict[str, Column]:
    """Return the order features available at checkout, each as an array column.

    Amounts are thermometer-encoded as every bucket they reach, so their effect can grow with size.
    """

    def cumulative_buckets(amount: Column) -> Column:
        return F.sequence(F.lit(0), F.floor(2 * log_scaled(amount)).cast("int"))

    return {
        "family": F.transform(
            "line_items.sku", lambda sku: F.substring_index(sku, "-", 1)
        ),
        "vendor": F.col("line_items.vendor"),
        "discount": F.col("discount_applications.value_type"),
        "discounted": F.array(F.array_size("discount_applications.value_type") > 0),
        "gateway": F.col("payment_gateway_names"),
        "country": F.array("shipping_address.country_code"),
        "channel": F.array("source_name"),
        "guest": F.array(F.isnull("customer.id")),
        "value": cumulative_buckets(parse_money("total_price")),
        "lines": cumulative_buckets(F.array_size("line_items.sku")),
    }


def _to_feature_tokens(feature_cols: Iterable[str]) -> Column:
    """Flatten several array columns into one array of `name=value` strings."""

    def prefix_values(name: str) -> Column:
        values = F.col(name).cast("array<string>")
        return F.transform(
            values, lambda value: F.concat(F.lit(f"{name}="), label(value))
        )

    return F.array_compact(
        F.flatten(F.array_compact(F.array(*map(prefix_values, feature_cols))))
    )


def refund_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each sale's refund probability using only features available at checkout.

    Orders with mature labels are `train`, more recent ones are `test`, and the newest are `open`.
    """
    feeds = Feeds(spark, input_dir)
    now = get_last_run_time(feeds)
    created_at = parse_timestamp("created_at")
    split = (
        F.when(created_at < subtract_days(now, LABEL_MATURITY_DAYS), "train")
        .when(created_at < subtract_days(now, MIN_TEST_AGE_DAYS), "test")
        .when(created_at.isNotNull(), "open")
    )
    refunded = F.expr("(array_size(refunds.id) > 0) IS TRUE")
    features = build_checkout_features()
    orders = sales(feeds, split=split, refunded=refunded, **features).dropna(
        subset="split"
    )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    encoded = hasher.transform(
        orders.withColumn("traits", _to_feature_tokens(features))
    )
    return fit_and_score(encoded.drop("traits", *features), "refunded")


def repeat_purchase_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each buyer's probability of ordering again within 60 days.

    The cutoff is 60 days before the last run. Sales before it provide the frequency, recency,
    tenure and spend features, and sales on or after it provide the label.
    """
    feeds = Feeds(spark, input_dir)
    cutoff = subtract_days(get_last_run_time(feeds), REPEAT_HORIZON_DAYS)
    is_prior = F.col("created_at") < cutoff
    age_days = F.when(
        is_prior, whole_seconds_between("created_at", cutoff) / SECONDS_PER_DAY
    )
    predictors = (
        F.count(age_days),
        F.count_if(age_days < REPEAT_HORIZON_DAYS),
        F.min(age_days),
        F.max(age_days),
        F.avg(F.when(is_prior, F.col("total_price"))),
    )
    buyers = (
        customer_sales(feeds, total_price=parse_money("total_price"))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_prior).alias("prior_orders"),
            F.bool_or(~is_prior).alias("bought_again"),
            array_to_vector(F.array(*map(log_scaled, predictors))).alias("features"),
        )
        .filter("prior_orders > 0")
        .withColumn("split", held_out("customer_id"))
    )
    return fit_and_score(buyers, "bought_again")
