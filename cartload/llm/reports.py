"""Reports that run each corpus operator with production settings, one verifiable row per document.

The input directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`) and, for the
two classifiers, `labels.parquet` (`doc_id`, `quality`, `toxic`). Texts are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import bpe
from cartload.llm.documents import document_key, text_or_empty
from cartload.llm.exact_dedup import mark_exact_copies, normalised_text
from cartload.llm.licenses import LICENSE_NAMES, distinct_labels, scan_licenses
from cartload.llm.line_dedup import drop_common_lines
from cartload.llm.minhash import MinHashConfig
from cartload.llm.mixing import assign_round_robin_weights, plan_mix
from cartload.llm.near_dedup import mark_near_copies
from cartload.llm.quality_crf import score_quality, train_line_crf
from cartload.llm.quality_rules import judge_corpus
from cartload.llm.sharding import assign_shards, build_duplicate_text_edges
from cartload.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
SCORE_THRESHOLD = 0.3


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality, excluding the 20% `held_out` fold from training."""
    docs = read_documents(spark, input_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = train_line_crf(
        docs, _read_labels(spark, input_dir, "quality").filter(~is_held_out)
    )
    return _select_predictions(score_quality(docs, model), is_held_out)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the 25% `held_out` fold from training."""
    docs = read_documents(spark, input_dir)
    is_held_out = _is_in_fold(2, of=4)
    model = train_toxicity(
        docs, _read_labels(spark, input_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(score_toxicity(docs, model), is_held_out)


def common_line_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lines dropped from each document for appearing in ten or more documents."""
    cleaned_df = drop_common_lines(
        read_documents(spark, input_dir).select("doc_id", "text")
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_copy_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity on five-word shingles."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return mark_near_copies(docs, MinHashConfig(percent=85)).drop("text")


def exact_copy_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    marked_df = mark_exact_copies(
        read_documents(spark, input_dir).select("doc_id", "text", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_placements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating duplicate texts.

    `law` names the balancing criterion. When balancing by bytes, adding a shard can move any row,
    so `grown_shard` cannot be known in advance and is null.
    """
    docs = read_documents(spark, input_dir)
    checksums = docs.select(
        document_key().alias("key"), F.crc32(text_or_empty()).alias("text_crc32")
    )
    assignments = assign_shards(docs, build_duplicate_text_edges(docs), shards=8)
    criterion_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.join(checksums.distinct(), "key").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        criterion_expr,
        "shard",
        "slot",
        grown_shard_expr,
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words taken from each document, with round-robin source weights of 5, 2 and 1."""
    docs = read_documents(spark, input_dir)
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return bpe.encode(docs, bpe.Vocabulary(), with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, using the corpus's own language profiles."""
    docs = read_documents(spark, input_dir).select("doc_id", "text", "lang")
    return judge_corpus(docs).drop("lang")


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's license labels and a summary of its exact name matches (`base`)."""
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "notices", lambda span: (span.edits == 0) & span.phrase.isin(license_names)
    )
    scanned_df = scan_licenses(
        read_documents(spark, input_dir).select("doc_id", "text")
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["first_word"]).alias("first_word"),
        F.array_max(exact_matches["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(exact_matches), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(distinct_labels(exact_matches), "licenses")), ","
        ).alias("labels"),
        "score",
        F.size("notices").cast("long").alias("n_notices"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, input_dir: str, label_col: str) -> DataFrame:
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
