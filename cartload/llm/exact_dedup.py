"""Exact text deduplication using block IDs, with no false positives.

Texts are split into blocks, and sorting assigns the same integer ID to identical blocks. Adjacent
IDs are then repeatedly paired and assigned new IDs, following Karp, Miller and Rosenberg (1972),
until each text has a single ID. Hashes are only used for partitioning; equality is always decided
by comparing values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.documents import (
    join_document_results,
    bind_once,
    document_key,
    lookup_documents,
    replace_whitespace_with_spaces,
    unpack_rows,
    text_or_empty,
)
from cartload.operators.joins import lookup
from cartload.session import materialize

BLOCK_BYTES = 4096
# Buckets with more blocks than the threshold are salted. Only the largest MAX_SALTED_BUCKETS are,
# to bound the broadcast size; any other bucket holds under 1 / MAX_SALTED_BUCKETS of all blocks.
SKEWED_BUCKET_THRESHOLD = 64
MAX_SALTED_BUCKETS = 100_000


def normalised_text() -> Column:
    """Return the text with each run of whitespace collapsed to a single space."""

    def collapse_spaces(text: Column) -> Column:
        return F.when(
            text.contains("  "), F.regexp_replace(text, "  +", " ")
        ).otherwise(text)

    return bind_once(replace_whitespace_with_spaces(text_or_empty()), collapse_spaces)


def mark_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows by `normalised_text` and flag the document with the smallest ID in each group.

    Adds that ID as `keep_id`, the group's row count as `group_size`, and the `kept` flag. Null and
    empty texts form one group. All rows of the retained document are flagged, and ties on the
    smallest ID are broken by text hash. A text of n blocks takes log2(n) passes, each over half as
    many block IDs as the previous one. Empty input returns an empty result. Other columns are
    preserved unless their names collide with an output column.
    """
    return join_document_results(docs, _find_duplicate_groups(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per `mark_exact_copies` group, with the columns of `docs`."""
    return unpack_rows(
        lookup_documents(
            docs, _find_duplicate_groups(docs, block_bytes).filter("kept").select("key")
        )
    )


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = compute_text_identities(docs, block_bytes)
    groups = identities.groupBy("level", "name").agg(
        F.min("key").alias("first"), F.sum("copies").alias("group_size")
    )
    return lookup(identities, groups, ["level", "name"]).selectExpr(
        "key", "first.doc_id AS keep_id", "group_size", "key = first AS kept"
    )


def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the row count (`copies`) and text identity (`level`, `name`) per document `key`.

    Two documents share an identity only if their normalised texts are equal.
    """
    levels = [_assign_block_ids(_split_into_blocks(docs, block_bytes))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(_assign_pair_ids(levels[-1].filter("width > 1")))
    final_ids = (
        block_ids.filter("width = 1").withColumn("level", F.lit(level))
        for level, block_ids in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, final_ids)
        .groupBy("key", "level", "name")
        .agg(F.sum("copies").alias("copies"))
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `block`, with its index (`place`) and its text's block count (`width`).

    An empty text produces one block.
    """
    return (
        docs.select(
            document_key().alias("key"),
            normalised_text().cast("binary").alias("content"),
        )
        .withColumn(
            "width", F.expr(f"greatest(ceil(length(content) / {block_bytes}), 1)")
        )
        .withColumn("place", F.expr("explode(sequence(0, int(width) - 1))"))
        .withColumn(
            "block",
            F.substring("content", F.col("place") * block_bytes + 1, block_bytes),
        )
        .select("key", "width", "place", "block", F.hash("block").alias("bucket"))
    )


def _name(rank: Column) -> Column:
    """Pack a value's 32-bit hash bucket and its rank within that bucket into one integer ID."""
    return F.shiftleft(rank.cast("long"), 32) + F.col("bucket")


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign an ID to every block, shuffling the full set of blocks once.

    A skewed bucket of n blocks is salted into sqrt(n) partitions, which are sorted separately. One
    representative of each distinct block per partition is then sorted again to map the ranks within
    each partition to ranks within the bucket.
    """
    skewed_buckets = materialize(
        blocks.groupBy("bucket")
        .count()
        .filter(F.col("count") > SKEWED_BUCKET_THRESHOLD)
        .orderBy(F.desc("count"), "bucket")
        .limit(MAX_SALTED_BUCKETS)
        .selectExpr("bucket", "ceil(sqrt(count)) AS parts")
    )
    salted_window = Window.partitionBy("bucket", "part").orderBy("block")
    is_salted = F.col("part").isNotNull()
    is_representative = is_salted & (
        F.rank().over(salted_window) == F.row_number().over(salted_window)
    )
    ranked = materialize(
        blocks.join(F.broadcast(skewed_buckets), "bucket", "left")
        .withColumn("part", F.pmod(F.hash("key", "place"), F.col("parts")))
        .withColumn("rank", F.dense_rank().over(salted_window))
        .withColumn("specimen", F.when(is_representative, F.col("block")))
        .drop("block", "parts")
    )
    bucket_rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("specimen"))
    rank_to_id = ranked.dropna(subset="specimen").select(
        "bucket", "part", "rank", _name(bucket_rank).alias("name")
    )
    return materialize(
        ranked.filter(~is_salted)
        .withColumn("name", _name(F.col("rank")))
        .unionByName(ranked.join(rank_to_id, ["bucket", "part", "rank"]))
        .selectExpr("key", "width", "place", "1L AS copies", "name")
    )


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Assign an ID to each pair of adjacent IDs in a text, pairing a leftover last ID with null."""
    pairs = block_ids.groupBy(
        "key",
        F.expr("(width + 1) DIV 2").alias("width"),
        F.expr("place DIV 2").alias("place"),
    ).agg(
        F.expr("sum(copies) FILTER (WHERE place % 2 = 0) AS copies"),
        F.expr("max(name) FILTER (WHERE place % 2 = 0) AS former"),
        F.expr("max(name) FILTER (WHERE place % 2 = 1) AS latter"),
    )
    pair_cols = ["former", "latter"]
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*pair_cols))
    pair_ids = (
        pairs.select(*pair_cols, F.hash(*pair_cols).alias("bucket"))
        .distinct()
        .select(*pair_cols, _name(rank).alias("name"))
    )
    return materialize(lookup(pairs, pair_ids, pair_cols).drop(*pair_cols))
