"""Product type classification from titles and descriptions using multinomial naive Bayes.

The model is a table with one weight per observed (word, type) pair, so it scales to any number of
words and types. Products are not scored against every type; see `predict_labels`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import filled
from cartload.models.propensity import held_out
from cartload.operators.joins import lookup
from cartload.operators.scoring import predict_labels
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.tables.current import latest_products

# Jelinek-Mercer smoothing: P(word | type) gives this weight to the word's frequency within the type
# and the rest to its overall frequency. Unseen (word, type) pairs therefore need no stored weight.
OWN_SHARE = 0.5

# Weights are stored as integer millionths so that scores do not depend on summation order.
_SCALE = 1_000_000


def product_type_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict a type for every product, including `unlabelled` products that have none."""
    product_type = filled(F.trim("product_type"))
    split = F.when(product_type.isNull(), "unlabelled").otherwise(
        held_out("product_id")
    )
    title_words = F.transform(
        _tokenize(F.col("title")), lambda word: F.concat(F.lit("title:"), word)
    )
    body_words = _tokenize(F.regexp_replace("body_html", r"<[^<>]*>|&#?\w+;", " "))
    products = materialize(
        latest_products(
            Feeds(spark, input_dir), "product_type", "title", "body_html"
        ).select(
            "product_id",
            product_type.alias("product_type"),
            split.alias("split"),
            F.concat(title_words, body_words).alias("words"),
        )
    )
    predictions = predict_types(products, products.filter("split = 'train'"))
    return predictions.select("product_id", "product_type", "split", "predicted_type")


def predict_types(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a `predicted_type` based on each product's `words`, or null if `train_df` is empty."""
    product_words = products.selectExpr(
        "product_id AS item", "explode(array_append(words, '')) AS word"
    )
    predicted_labels = predict_labels(product_words, _compute_word_weights(train_df))
    predictions = predicted_labels.selectExpr(
        "item AS product_id", "label AS predicted_type"
    )
    return products.join(predictions, "product_id", "left")


def _compute_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute each word's log-odds weight per type. Priors are stored under the empty word."""
    labelled = train_df.selectExpr("product_type AS label", "words")
    occurrences = labelled.select("label", F.explode("words").alias("word"))
    counts = materialize(occurrences.groupBy("label", "word").count())
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    label_totals = counts.groupBy("label").agg(F.sum("count").alias("of_label"))
    total_count = counts.agg(F.sum("count")).first()[0]
    lift = F.expr("count / of_label / of_word") * total_count
    word_weights = lookup(
        lookup(counts, word_totals, ["word"]), label_totals, ["label"]
    ).select(
        "label", "word", F.log1p(lift * OWN_SHARE / (1 - OWN_SHARE)).alias("weight")
    )
    priors = labelled.groupBy("label").agg(F.lit(""), F.ln(F.count("*")))
    return word_weights.union(priors).withColumn(
        "weight", (F.col("weight") * _SCALE).cast("long")
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
