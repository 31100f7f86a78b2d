"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Only linked documents take part in propagation. Unlinked documents then fill the remaining capacity.
"""

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartload.llm.documents import (
    document_key,
    lookup_documents,
    unpack_rows,
    text_or_empty,
)
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.session import materialize

# Moves are approved in hash buckets (`lot`). Each gain class has about this many buckets, or one
# per pair of shards if that is more, regardless of how many documents move.
NUM_MOVE_BUCKETS = 4096
NUM_GAIN_CLASSES = 8
_MOVE_BUCKET_KEYS = ["shard", "target", "gain_class", "lot"]


def build_duplicate_text_edges(docs: DataFrame) -> DataFrame:
    """Return an edge from each duplicate's `doc_id` to `first_id`, the lowest id with that text.

    Null text is treated as empty, and long texts are compared in full. Null ids produce no edges,
    duplicate rows produce duplicate edges, and empty input returns an empty DataFrame. Other
    columns are ignored.
    """
    digests = materialize(
        docs.select("doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"))
    )
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return (
        lookup(digests, first_ids, ["digest"])
        .filter("doc_id != first_id")
        .drop("digest")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int = 8, slack: float = 0.01
) -> DataFrame:
    """Assign rows to `shards` shards of roughly equal byte size, keeping the edge cut small.

    `links` is an edge list with two id columns. In each iteration, documents move to the shard
    holding most of their neighbours, provided it stays within `slack` of the average shard size.
    Every move reduces the edge cut, and iteration stops when no move is possible. A group too
    large for any shard is split. No shard exceeds its capacity by more than one document.

    Returns one row per row of `docs` with `key`, `doc_id`, `size` (the text's UTF-8 bytes plus 1),
    `shard` and `slot` (the 0-based position within the shard, in hash order). Rows that share a
    linked id move together. Duplicate edges, self-loops and edges with a null or unknown id are
    ignored. Null or empty text has size 1, a text larger than a shard is not split, and each
    duplicate row gets its own slot. Empty input returns an empty DataFrame, and other columns are
    ignored.
    """
    doc_sizes = materialize(
        docs.select(
            document_key().alias("key"),
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.monotonically_increasing_id().alias("copy"),
        ).withColumn("draw", F.xxhash64("key"))
    )
    edges = materialize(
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)")
        .distinct()
    )
    total_size = doc_sizes.agg(F.sum("size")).first()[0] or 0
    anchors = edges.groupBy("doc_id").agg(
        F.least("doc_id", F.min("neighbour")).alias("anchor")
    )
    nodes = materialize(
        doc_sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(anchors, "doc_id")
    )
    initial_labels = materialize(_assign_initial_labels(nodes, shards))
    labels = _propagate_labels(
        initial_labels, edges, shards, total_size / shards * (1 + slack)
    )

    sort_keys = ["draw", "key", "copy"]
    labelled_df = materialize(doc_sizes.join(labels.drop("size"), "doc_id", "left"))
    unlinked_df = _split_proportionally(
        labelled_df.filter("shard IS NULL"),
        sort_keys,
        _compute_fill_targets(_compute_shard_sizes(labels, shards), total_size),
    )
    assigned_df = labelled_df.dropna(subset="shard").unionByName(
        materialize(unlinked_df)
    )
    return with_positions(assigned_df, ["shard"], sort_keys).select(
        "key", "doc_id", "size", "shard", F.col("preceding").alias("slot")
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents as Parquet partitioned by shard, with a contiguous slot range per file.

    Duplicates of a document are each written to their own slot, and all take their other columns
    from the same one of those rows. Empty input writes a directory with no partitions. Existing
    `shard` and `slot` columns are overwritten.
    """
    assigned_df = unpack_rows(lookup_documents(docs, assignments), "shard", "slot")
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_initial_labels(nodes: DataFrame, shards: int) -> DataFrame:
    """Build balanced shards grouped by `anchor`, the lowest id of a document and its neighbours.

    Groups are hashed into one range per shard and sorted with the largest in the middle of each
    range. Shard boundaries therefore split small groups, which label propagation can merge again
    within the slack.
    """
    group_sizes = nodes.groupBy("anchor").agg(F.sum("size").alias("group_size"))
    anchor_hash = F.xxhash64("anchor")
    sort_keys = [
        F.pmod(anchor_hash, F.lit(shards)),
        F.signum(anchor_hash) / F.col("group_size"),
        "anchor",
        "doc_id",
    ]
    assigned_df = _split_proportionally(
        lookup(nodes, group_sizes, ["anchor"]), sort_keys, [1.0] * shards
    )
    return assigned_df.select("doc_id", "size", "shard")


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, shards: int, capacity: float
) -> DataFrame:
    spark = labels.sparkSession
    idle_iterations = 0
    for iteration in count():
        bucket = F.pmod(
            F.hash("doc_id", F.lit(iteration)),
            F.lit(max(1, NUM_MOVE_BUCKETS // shards**2)),
        )
        gain_class = F.least(F.log2("gain").cast("int"), F.lit(NUM_GAIN_CLASSES - 1))
        proposals = materialize(_propose_moves(labels, edges))
        if proposals.isEmpty():
            break
        moves = materialize(
            _drop_conflicting_moves(
                proposals, edges, hubs_first=iteration % 2 == 1
            ).withColumns({"gain_class": gain_class, "lot": bucket})
        )
        buckets = (
            moves.groupBy(*_MOVE_BUCKET_KEYS).agg(F.sum("size").alias("size")).collect()
        )
        approved_buckets = _approve_moves(
            buckets, _compute_shard_sizes(labels, shards), capacity
        )
        idle_iterations = 0 if approved_buckets else idle_iterations + 1
        if idle_iterations == 2:
            break
        if approved_buckets:
            approved_df = spark.createDataFrame(
                approved_buckets, moves.select(*_MOVE_BUCKET_KEYS, "size").schema
            )
            approved_moves = moves.join(
                F.broadcast(approved_df), _MOVE_BUCKET_KEYS, "semi"
            ).select("doc_id", "target")
            joined_df = labels.join(approved_moves, "doc_id", "left")
            labels = materialize(
                joined_df.selectExpr("doc_id", "size", "nvl(target, shard) AS shard")
            )
    return labels


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return documents that `gain` neighbours by moving to `target`, the shard with the most."""
    neighbour_labels = labels.selectExpr("doc_id AS neighbour", "shard AS target")
    neighbour_counts = (
        edges.join(neighbour_labels, "neighbour")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"))
        .groupBy("doc_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(target, votes))) AS by_shard"),
            F.expr(
                "max_by(target, struct(votes, hash(doc_id, target), target)) AS target"
            ),
            F.sum("votes").alias("degree"),
        )
    )
    return (
        labels.join(neighbour_counts, "doc_id")
        .withColumn("gain", F.expr("by_shard[target] - nvl(by_shard[shard], 0)"))
        .filter("gain > 0")
        .drop("by_shard")
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, hubs_first: bool
) -> DataFrame:
    """Allow at most one endpoint of each edge to move, so neighbours cannot swap indefinitely."""
    node_degrees = proposals.select("doc_id", "degree")
    neighbour_degrees = proposals.selectExpr(
        "doc_id AS neighbour", "degree AS their_degree"
    )
    is_lower_ranked = F.expr(
        "degree < their_degree OR degree = their_degree AND doc_id > neighbour"
    )
    deferred_df = (
        edges.join(node_degrees, "doc_id")
        .join(neighbour_degrees, "neighbour")
        .filter(is_lower_ranked == hubs_first)
    )
    return proposals.join(deferred_df.select("doc_id").distinct(), "doc_id", "anti")


def _approve_moves(
    buckets: list[Row], shard_sizes: list[int], capacity: float
) -> list[Row]:
    """Approve all buckets, then revoke the lowest-gain ones entering over-capacity shards.

    Outgoing moves free up capacity this way, so full shards can still exchange documents.
    """
    headroom = [max(capacity - size, 0) for size in shard_sizes]
    incoming: list[list[Row]] = [[] for _ in shard_sizes]
    for bucket in sorted(
        buckets, key=lambda row: (-row.gain_class, row.size, row.shard, row.lot)
    ):
        incoming[bucket.target].append(bucket)
        headroom[bucket.target] -= bucket.size
        headroom[bucket.shard] += bucket.size
    while overloaded := [
        shard
        for shard, free_bytes in enumerate(headroom)
        if free_bytes < 0 and incoming[shard]
    ]:
        for shard in overloaded:
            bucket = incoming[shard].pop()
            headroom[shard] += bucket.size
            headroom[bucket.shard] -= bucket.size
    return [bucket for approved in incoming for bucket in approved]


def _compute_shard_sizes(labels: DataFrame, shards: int) -> list[int]:
    sizes = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _compute_fill_targets(shard_sizes: list[int], total_size: int) -> list[float]:
    """Return the bytes to add to each shard to distribute `total_size` as evenly as possible."""
    unassigned_size = total_size - sum(shard_sizes)
    fill_level = min(
        (unassigned_size + cumulative_size) / n
        for n, cumulative_size in enumerate(accumulate(sorted(shard_sizes)), 1)
    )
    return [max(fill_level - size, 0.0) for size in shard_sizes]


def _split_proportionally(
    df: DataFrame, sort_keys: list[Column | str], weights: list[float]
) -> DataFrame:
    """Split sorted rows into one contiguous `shard` per weight, with proportional byte sizes."""
    upper_bounds = F.lit([bound / (sum(weights) or 1) for bound in accumulate(weights)])
    midpoint = F.expr("(preceding + size / 2) / total")
    shard = F.size(F.filter(upper_bounds, lambda bound: bound < midpoint))
    positioned_df = with_positions(df, [], sort_keys, "size")
    return positioned_df.withColumn("shard", shard).drop("preceding", "total")
