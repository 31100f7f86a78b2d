"""Near-duplicate detection: tensored MinHash LSH finds candidates, full shingle sets verify them.

Texts with identical shingle sets are collapsed into one graph node up front, so duplicates add no
comparisons. Shingle sets are only materialized for texts that share an LSH bucket with another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.batches import map_text_batches
from cartload.llm.buckets import build_prefix_filter_buckets, find_similar_components
from cartload.llm.documents import (
    join_document_results,
    document_key,
    lookup_documents,
    prefilter_documents,
    unpack_rows,
    text_or_empty,
)
from cartload.llm.minhash import SKETCH_TYPE, MinHashConfig
from cartload.operators.joins import lookup
from cartload.session import materialize

# A passage shared by many different texts fills LSH buckets with dissimilar texts. Members of
# buckets above this size are therefore rebucketed by exact prefix filtering, which loses no matches.
SKEWED_BUCKET_THRESHOLD = 16


def mark_near_copies(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster similar texts into connected components and flag the smallest ID in each.

    Words are compared with A-Z lowercased, and a text shorter than the shingle size forms a single
    shingle. Adds the shingle set size as `n_shingles`, the smallest ID as `component_id`, and the
    `kept` flag. A null or blank text has no shingles, matches nothing and is retained. All rows of
    the retained document are flagged, and ties on the smallest ID are broken by text hash. Long
    texts are shingled in full, and empty input returns an empty result. Other columns are preserved
    unless their names collide with an output column.
    """
    return join_document_results(docs, _find_duplicate_groups(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per `mark_near_copies` component, with the columns of `docs`."""
    retained_keys = materialize(
        _find_duplicate_groups(docs, similarity).filter("kept").select("key")
    )
    return unpack_rows(lookup_documents(docs, retained_keys))


def _find_duplicate_groups(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketch = map_text_batches(similarity.sketch, SKETCH_TYPE, text_or_empty())
    sketches = materialize(
        docs.select(document_key().alias("key"), sketch.alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("key").alias("key"), F.first("halves").alias("halves"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_components = nodes.join(
        _find_components(docs, nodes, similarity), "node", "left"
    ).selectExpr("fingerprint", "key", "coalesce(component, node) AS component")
    min_keys = node_components.groupBy("component").agg(F.min("key").alias("first"))
    min_key_by_fingerprint = lookup(
        node_components.drop("key"), min_keys, ["component"]
    )
    return (
        sketches.drop("halves")
        .distinct()
        .join(min_key_by_fingerprint, "fingerprint", "left")
        .withColumn("first", F.coalesce("first", "key"))
        .selectExpr(
            "key",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "key = first AS kept",
        )
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    bucket_members = materialize(_build_lsh_buckets(nodes, similarity.halves))
    skew_flags = bucket_members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    candidates = materialize(nodes.select("node", "key").join(skew_flags, "node"))
    texts = lookup_documents(
        prefilter_documents(
            docs.select("doc_id", text_or_empty().alias("text")), candidates
        ),
        candidates,
    )
    shingles = map_text_batches(similarity.shingles, "array<long>", F.col("row.text"))
    shingle_sets = materialize(
        texts.select("node", "crowded", shingles.alias("shingles"))
    )
    # Skip LSH buckets whose members all go through prefix filtering, as they cannot add new edges.
    small_buckets = bucket_members.filter("NOT crowded").drop("crowded")
    required_buckets = (
        small_buckets.join(shingle_sets.filter("NOT crowded"), "node")
        .select("bucket")
        .distinct()
    )
    set_sizes = nodes.selectExpr("node", "size", "size AS room")
    lsh_buckets = lookup(small_buckets, required_buckets, ["bucket"]).join(
        set_sizes, "node"
    )
    prefix_buckets = build_prefix_filter_buckets(
        shingle_sets.filter("crowded"), similarity.percent
    )
    return find_similar_components(
        materialize(lsh_buckets.unionByName(prefix_buckets)),
        shingle_sets,
        similarity.percent,
    )


def _build_lsh_buckets(nodes: DataFrame, halves_per_side: int) -> DataFrame:
    """Return a row per `node` and shared LSH `bucket`, flagging skewed buckets as `crowded`.

    A half key unique to one node cannot be part of a shared table key, and half keys shared by the
    same nodes would only produce duplicate buckets. Half keys are therefore first replaced by a
    hash of their node set.
    """
    half_keys = nodes.select(
        "node", F.posexplode("halves").alias("place", "half")
    ).selectExpr("node", f"place < {halves_per_side} AS is_left", "half")
    shared_half_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("name"))
        .filter("nodes > 1")
    )
    node_buckets = materialize(
        lookup(half_keys, shared_half_keys, ["half"])
        .groupBy("node")
        .agg(
            F.expr("collect_set(name) FILTER (WHERE is_left) AS lefts"),
            F.expr("collect_set(name) FILTER (WHERE NOT is_left) AS rights"),
        )
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", F.xxhash64("left", "right").alias("bucket"))
    )
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    return lookup(node_buckets, bucket_sizes, ["bucket"]).select(
        "bucket", "node", (F.col("count") > SKEWED_BUCKET_THRESHOLD).alias("crowded")
    )
