"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. Edge-case rows are
handled as documented by each stage's operator; `n_chars` is recomputed when a stage changes a text.
Every stage reads texts of any length without truncation and returns empty output for empty input.
All stages except the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import bpe
from cartload.llm.documents import pack_rows, unpack_rows
from cartload.llm.line_dedup import drop_common_lines
from cartload.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from cartload.llm.near_dedup import drop_near_duplicates
from cartload.llm.quality_rules import judge_corpus
from cartload.llm.reports import SOURCE_WEIGHTS, read_documents
from cartload.session import materialize_with_cleanup


def filter_by_rules(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or match no language in the corpus.

    Null or blank text counts as too short. Duplicate rows are all kept or all dropped.
    """
    evaluated = judge_corpus(pack_rows(docs, text=F.col("text"), lang=F.col("lang")))
    # A filter would be pushed down past the distance columns and recompute them per reference.
    return unpack_rows(
        evaluated.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row"))
    )


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents. No documents are dropped.

    Null text becomes an empty string. Duplicate rows are kept but count as one document.
    """
    return _unpack_with_updated_text(
        drop_common_lines(_pack_passthrough_columns(docs, "doc_id", "text"))
    )


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Null ids sort last, and ties on id are broken by a hash of the text. Duplicate rows are
    collapsed into one. Null or blank text never matches another document and is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample documents so that source word counts match the round-robin weights 5, 2 and 1.

    A document appears up to three times, and one per source is truncated to meet the budget
    exactly. The null source sorts last. Null or blank text has no words and is dropped. Duplicate
    rows are counted separately, and each can appear up to three times.
    """
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return _unpack_with_updated_text(
        apply_mix_plan(
            _pack_passthrough_columns(docs, "doc_id", "text", "source"), plan
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, the token count and a SHA-256 hash of the decoded text.

    Null or blank text produces no tokens, and duplicate rows are kept. An input column with the
    same name as one of the three output columns is overwritten.
    """
    encoded = bpe.encode(
        _pack_passthrough_columns(docs, "text"), bpe.Vocabulary(), with_decoded=True
    )
    return unpack_rows(
        encoded,
        "token_ids",
        n_tokens=F.size("token_ids").cast("long"),
        decoded_sha256=F.sha2("decoded", 256),
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the documents in `input_dir`.

    Once a stage's output is written, its input and intermediate checkpoints are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, input_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream_stages), input_dir)
        )

    return run_stages(STAGES)


def _pack_passthrough_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the operator's inputs and pack the rest into `row` to avoid column name collisions."""
    packed = pack_rows(docs, **{name: F.col(name) for name in columns})
    return packed.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_with_updated_text(packed: DataFrame) -> DataFrame:
    fields = packed.schema["row"].dataType.names
    recomputed_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in fields else {}
    )
    return unpack_rows(packed, "text", **recomputed_columns)
