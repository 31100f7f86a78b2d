"""Weighted mixing of data sources with exact word budgets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.documents import (
    document_key,
    lookup_documents,
    unpack_rows,
    text_or_empty,
    split_on_whitespace,
)
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.session import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row for a mix of `share` times the corpus size.

    `weights` has the columns `source` and `weight`. Each source's `target` is proportional to its
    weight, capped at `max_epochs` times its `source_size`; the excess is redistributed to the other
    sources. A source is sampled in full epochs, then in pseudorandom hash order until it reaches
    its target, rounded to the nearest word.

    Returns one row per row of `docs`, with `key`, `doc_id`, `source`, `size` (in words),
    `source_size`, `target` and `taken`. Null is treated as a regular source. Empty texts and
    sources without a positive weight are never sampled. Duplicate rows all count, and duplicate
    weights are summed. The plan depends on `seed`, but not on row order or partitioning. Long texts
    are counted in full, empty input returns an empty result, and other columns are ignored.
    """
    # `copy` is a tiebreaker that lets even duplicate rows spread across range partitions.
    doc_sizes = materialize(
        docs.select(
            document_key().alias("key"),
            "source",
            F.size(split_on_whitespace(text_or_empty())).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(source_sizes, weights, share, max_epochs)

    hashed_docs = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    doc_offsets = with_positions(
        hashed_docs, ["source"], ["lot", "key", "copy"], "size"
    )
    full_epochs = F.expr("budget DIV greatest(source_size, 1)")
    partial_epoch_words = F.expr(
        "least(greatest(budget % greatest(source_size, 1) - preceding, 0), size)"
    )
    return (
        lookup(doc_offsets, targets, ["source"])
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("taken", full_epochs * F.col("size") + partial_epoch_words)
        .select("key", "key.doc_id", "source", "size", "source_size", "target", "taken")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents sampled by `plan_mix`, with one row per zero-based `epoch`.

    In the last epoch, the one text per source that exhausts the word budget is truncated to fit.
    Duplicates of a document within a source are each sampled, but all take their other columns from
    the same row. Null and empty texts are never sampled, empty input returns an empty result, and
    an existing `epoch` column is overwritten.
    """
    epoch = F.expr("explode(sequence(0, int((taken - 1) DIV size)))")
    rows = lookup_documents(docs, plan.filter("taken > 0"), "source").withColumn(
        "epoch", epoch
    )
    remaining_words = F.expr("taken - epoch * size")
    text = F.col("row.text")
    truncated_text = F.when(
        remaining_words < F.col("size"), _truncate_to_words(text, remaining_words)
    ).otherwise(text)
    return unpack_rows(rows, "epoch", text=truncated_text)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_positions(sources, [], [F.col("source").asc_nulls_last()])
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.col("preceding") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no more sources hit a cap."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted_sources = materialize(
        lookup(source_sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    max_words = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= max_words
        remaining_budget = F.sum(
            F.col("source_size") * share - F.when(is_capped, max_words).otherwise(0)
        )
        next_rate_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        next_rate = weighted_sources.agg(next_rate_expr).first()[0]
        if next_rate is None or next_rate <= rate:
            return weighted_sources.withColumn(
                "target", F.least(F.col("weight") * rate, max_words)
            )
        rate = next_rate


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    # Possessive quantifiers are matched iteratively; greedy ones would recurse once per word.
    return F.regexp_substr(text, F.format_string(r"^(?:\s*+\S++){%d}+", num_words))
