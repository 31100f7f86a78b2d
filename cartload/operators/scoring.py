"""Top-label prediction for a sparse linear model, without scoring every label.

Implements the MaxScore algorithm of Turtle and Flood, "Query Evaluation: Strategies and
Optimizations" (1995). A likely label is scored first to establish a lower bound. An item's most
common words, as many as cannot together exceed that bound, are then excluded from candidate
generation, so their long posting lists are never scanned in full.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup, tiled_join
from cartload.operators.versions import latest
from cartload.session import materialize


def predict_labels(item_words: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each `item`'s top `label` and its `score`, the sum of the item's word weights for it.

    `item_words` has distinct rows of `item` and `word`. `weights` has a non-negative integer
    `weight` for some pairs of `word` and `label`. Items with no weighted word are omitted.
    """
    weights = materialize(weights.select("word", "label", "weight"))
    word_stats = weights.groupBy("word").agg(
        F.count("*").alias("length"),
        F.max("weight").alias("peak"),
        F.expr("max_by(label, struct(weight, label)) AS leader"),
    )
    terms = materialize(lookup(item_words.select("item", "word"), word_stats, ["word"]))

    def join_weights(labels: DataFrame, item_terms: DataFrame) -> DataFrame:
        term_labels = item_terms.join(labels.select("item", "label"), "item")
        return term_labels.join(weights, ["word", "label"]).select(
            "item", "label", "weight"
        )

    initial_labels = _select_top_label(
        terms.selectExpr("item", "leader AS label", "peak AS weight")
    )
    initial_scores = materialize(_select_top_label(join_weights(initial_labels, terms)))

    item_window = Window.partitionBy("item")
    upper_bound = F.sum("peak").over(item_window.orderBy(F.desc("length"), "word"))
    terms = materialize(
        terms.join(initial_scores.drop("label"), "item")
        .withColumn("proposes", upper_bound > F.col("score"))
        .withColumn(
            "bar",
            F.col("score") - F.sum(F.expr("if(proposes, 0, peak)")).over(item_window),
        )
        .select("item", "word", "proposes", "bar")
    )
    candidates = (
        tiled_join(terms.filter("proposes"), weights, ["word"])
        .groupBy("item", "label", "bar")
        .agg(F.sum("weight").alias("so_far"))
        .filter("so_far > bar")
    )
    candidate_scores = _select_top_label(join_weights(candidates, terms))
    return latest(
        initial_scores.unionByName(candidate_scores), ["item"], ["score", "label"]
    )


def _select_top_label(label_weights: DataFrame) -> DataFrame:
    scores = label_weights.groupBy("item", "label").agg(F.sum("weight").alias("score"))
    return latest(scores, ["item"], ["score", "label"])
