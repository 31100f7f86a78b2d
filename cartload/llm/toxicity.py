"""Toxicity scoring with a linear model over character n-grams.

Each n-gram feature is scaled by its naive Bayes log-count ratio before logistic regression, as in
Wang and Manning, "Baselines and Bigrams" (2012). Regularization is therefore weakest on the n-grams
that naive Bayes finds most predictive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.llm.batches import (
    to_list_array,
    blocks,
    to_code_points,
    update_hashes,
    map_text_batches,
    counts_to_parent_indices,
)
from cartload.llm.documents import pack_rows, unpack_rows, text_or_empty
from cartload.llm.training import sample_labelled_documents, sigmoid
from cartload.session import materialized, scratch_folder

NGRAM_SIZES = range(3, 10)
HASH_BITS = 22
# Fraction of a feature's value that comes from presence alone, so long texts cannot dilute it away.
# The rest grows with the n-gram's count per REFERENCE_LENGTH characters and saturates as in BM25.
PRESENCE_WEIGHT = 0.4
REFERENCE_LENGTH = 2_000
# In training, an n-gram gets full weight from a text at this multiple of the text's median n-gram
# count. Insults are bursty, which distinguishes them from rare words even with few examples.
SATURATION_COUNT = 3
# Number of characters hashed per chunk, sized to fit in the CPU cache.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model holding sorted n-gram hashes and their log-odds weights."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices, values = _extract_features(texts, self.grams)
        log_odds = np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return pa.array(sigmoid(self.bias + log_odds))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 15_000,
    min_evidence: float = 14.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the model on at most `max_documents` full texts from `sample_labelled_documents`.

    Only n-grams with a G-test statistic of at least `min_evidence`, for either class, are used as
    features, so noise does not accumulate in long texts. Counts and gradients are aggregated on the
    executors, and only one weight per n-gram hash is collected. If the labels contain fewer than
    two classes, all texts get the same score.
    """
    with materialized(
        docs.sparkSession, sample_labelled_documents(docs, labels, max_documents)
    ) as sample:
        totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
        n_toxic, n_clean = (total or 0.0 for total in totals)
        if n_toxic and n_clean:
            significant = compute_log_count_ratios(sample, n_toxic, n_clean).filter(
                f"evidence >= {min_evidence}"
            )
            selected = significant.select("gram", "ratio").toArrow().sort_by("gram")
            if len(selected):
                grams, ratios = (column.to_numpy() for column in selected.columns)
                return _fit_logistic_regression(
                    sample, grams, ratios, penalty / (n_toxic + n_clean)
                )
    return ToxicityModel(
        np.zeros(0, np.int32), np.zeros(0), np.log((n_toxic + 1) / (n_clean + 1))
    )


def compute_log_count_ratios(
    sample: DataFrame, n_toxic: float, n_clean: float
) -> DataFrame:
    """Return the log-count `ratio` and G-test `evidence` per `gram` hash, given the class sizes."""

    def smoothed_rate(count_col: str, class_size: float) -> Column:
        return F.col(count_col) / class_size + 1 / (n_toxic + n_clean)

    return (
        sample.mapInArrow(_count_ngrams, "gram int, toxic float, clean float")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select(
            "gram",
            F.ln(
                smoothed_rate("toxic", n_toxic) / smoothed_rate("clean", n_clean)
            ).alias("ratio"),
            _g_test_statistic(n_toxic, n_clean).alias("evidence"),
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed only from each row's full text.

    Null or empty texts score the same as any text with none of the model's n-grams. Identical texts
    get identical scores, and empty input gives empty output. An existing `score` column is
    replaced; all other columns are preserved.
    """
    return unpack_rows(
        pack_rows(docs, score=map_text_batches(model.score, "double", text_or_empty())),
        "score",
    )


def _extract_distinct_ngrams(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, n-gram hash and count, limited to `vocabulary` if given.

    Texts are lowercased. An n-gram spans at most one word and its surrounding spaces.
    """
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    text_indices = counts_to_parent_indices(lengths)
    in_vocabulary = np.full(1 << HASH_BITS, vocabulary is None)
    if vocabulary is not None:
        in_vocabulary[vocabulary] = True
    packed_keys = []
    for offset in range(0, len(code_points), _STRIDE):
        window = np.maximum(
            code_points[offset : offset + _STRIDE + max(NGRAM_SIZES)], ord(" ")
        )
        hashes = np.zeros(len(window), np.uint64)
        in_word = np.ones(len(window), bool)
        for size in range(1, max(NGRAM_SIZES) + 1):
            last_chars = window[size - 1 :]
            hashes = update_hashes(hashes[: len(last_chars)], last_chars)
            in_word = in_word[: len(last_chars)]
            if size in NGRAM_SIZES:
                starts = np.flatnonzero(in_word)
                grams = (hashes[starts] >> np.uint64(64 - HASH_BITS)).view(np.int64)
                matches = np.flatnonzero(in_vocabulary[grams])
                match_text_indices = text_indices[offset + starts[matches]].astype(
                    np.int64
                )
                packed_keys.append(match_text_indices << HASH_BITS | grams[matches])
            if size > 1:
                in_word &= last_chars != ord(" ")
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return unique_keys >> HASH_BITS, unique_keys % (1 << HASH_BITS), counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's weighted toxic and clean document frequencies for one partition."""
    toxic_counts, clean_counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.float32)
        for texts in blocks(batch["text"], 1 << 18):
            text_indices, grams, counts = _extract_distinct_ngrams(texts)
            counts_by_text = np.split(
                counts, np.searchsorted(text_indices, range(1, len(texts)))
            )
            medians = np.array(
                [np.median(group) if len(group) else 1 for group in counts_by_text]
            )
            weights = np.minimum(
                counts / medians[text_indices] / SATURATION_COUNT, 1
            ).astype(np.float32)
            np.add.at(toxic_counts, grams, weights * labels[text_indices])
            np.add.at(clean_counts, grams, weights * (1 - labels[text_indices]))
            labels = labels[len(texts) :]
    seen = np.flatnonzero(toxic_counts + clean_counts).astype(np.int32)
    yield pa.record_batch(
        {"gram": seen, "toxic": toxic_counts[seen], "clean": clean_counts[seen]}
    )


def _g_test_statistic(n_toxic: float, n_clean: float) -> Column:
    """Return the G-test statistic of the `toxic` and `clean` columns, given the class sizes."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.nvl(count * F.ln(F.try_divide(count, positives + negatives)), F.lit(0))
            for count in (positives, negatives)
        )

    ll_present = log_likelihood(F.col("toxic"), F.col("clean"))
    ll_absent = log_likelihood(n_toxic - F.col("toxic"), n_clean - F.col("clean"))
    return (
        2
        * SATURATION_COUNT
        * (ll_present + ll_absent - log_likelihood(F.lit(n_toxic), F.lit(n_clean)))
    )


def _extract_features(texts: pa.Array, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse features as parallel arrays of text index, index into `grams` and value."""
    text_indices, matched_grams, counts = _extract_distinct_ngrams(texts, grams)
    lengths = pc.utf8_length(texts).to_numpy()[text_indices]
    density = counts / (counts + 0.5 + lengths / REFERENCE_LENGTH)
    return (
        text_indices,
        np.searchsorted(grams, matched_grams),
        PRESENCE_WEIGHT + (1 - PRESENCE_WEIGHT) * density,
    )


def _build_scaled_features(
    grams: np.ndarray, ratios: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    text_indices, feature_indices, values = _extract_features(texts, grams)
    counts = np.bincount(text_indices, minlength=len(texts))
    arrays = to_list_array(feature_indices.astype(np.int32), counts), to_list_array(
        ratios[feature_indices] * values, counts
    )
    return pa.StructArray.from_arrays(arrays, ["indices", "values"])


def _fit_logistic_regression(
    sample: DataFrame, grams: np.ndarray, ratios: np.ndarray, reg_param: float
) -> ToxicityModel:
    spark = sample.sparkSession
    feature_schema = "indices array<int>, values array<double>"
    scaled = map_text_batches(
        partial(_build_scaled_features, grams, ratios), feature_schema, F.col("text")
    )
    # Write the features in MLlib's sparse vector layout so they can be read back as VectorUDT.
    vector_sql = f"struct(0Y AS type, {len(grams)} AS size, scaled.indices, scaled.values) AS features"
    schema = StructType().add("label", "double").add("features", VectorUDT())
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, weightCol="weight"
    )
    with scratch_folder(spark) as temp_dir:
        sample.withColumn("scaled", scaled).selectExpr(
            "label", vector_sql
        ).write.parquet(temp_dir)
        weighted_labels_sql = "stack(2, 1D, label, 0D, 1 - label) AS (label, weight)"
        examples = (
            spark.read.schema(schema)
            .parquet(temp_dir)
            .selectExpr("features", weighted_labels_sql)
        )
        model = estimator.fit(examples.filter("weight > 0"))
    return ToxicityModel(grams, ratios * model.coefficients.toArray(), model.intercept)
