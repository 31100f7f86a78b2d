"""Line-level deduplication: remove boilerplate lines shared by many documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.documents import (
    WHITESPACE_CHARS,
    bind_once,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from cartload.session import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from every `text` all lines that occur in at least `min_documents` documents.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. Lines shorter than `min_length` after trimming are never removed. Adds `n_lines` (the
    original line count) and `n_dropped`.

    Every row is preserved, even if all its lines are removed. A null or empty text counts as one
    empty line. Each document counts once per line, regardless of repeated lines or duplicate rows.
    Counting uses only a 128-bit hash of each line, and the texts are shuffled at most once. Long
    texts are not truncated, and empty input returns an empty result. Other columns are preserved
    unless their names collide with an output column.
    """
    line_hashes = materialize(
        docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        .select("key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE_CHARS)))
        .select("key", "position", _line_hash(F.col("line"), min_length).alias("hash"))
    ).dropna(subset="hash")
    # Materialize so that Spark broadcasts this only if it is small, and otherwise splits the skewed
    # join partitions.
    common_hashes = materialize(
        line_hashes.groupBy("hash")
        .agg(F.count_distinct("key").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("hash")
    )
    dropped_positions = (
        line_hashes.join(common_hashes, "hash")
        .groupBy("key")
        .agg(F.collect_set("position").alias("gone"))
    )

    rows = pack_rows(docs, key=document_key()).join(dropped_positions, "key", "left")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    cleaned_text = bind_once(
        F.split(text, "\n"), lambda lines: _remove_lines(lines, F.col("gone"))
    )
    return unpack_rows(
        rows,
        text=F.when(F.col("gone").isNull(), text).otherwise(cleaned_text),
        n_lines=F.array_size(F.split(text, "\n")).cast("long"),
        n_dropped=F.coalesce(F.array_size("gone"), F.lit(0)).cast("long"),
    )


def _line_hash(line: Column, min_length: int) -> Column:
    # For ASCII input, `lower` gives the same result as `translate` and is much faster.
    is_ascii = F.length(line) == F.octet_length(line)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return F.when(
        F.length(line) >= min_length,
        F.unhex(F.substring(F.sha2(lowercased, 256), 1, 32)),
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
