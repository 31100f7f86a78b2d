"""Find connected components of similar sets within buckets, without an all-pairs comparison.

Bucket members act as pivots in waves of geometrically increasing size. A pivot is compared only
with members it is not yet connected to, and a bucket is resolved once its pending members are all
connected. A cluster of near-duplicates therefore costs about one comparison per member, and every
edge that could merge two components is still tested.

Texts generated from one template produce buckets that the first pivot does not resolve. From then
on, each member carries a bitmap of its set, which prunes most pairs as they are generated. Of the
remaining pairs, only the closest ones that would merge components are verified first.

`sets` has the columns `node` and `shingles`. `members` has `bucket`, `node`, the set `size`, and
`room`: an upper bound on its shingle overlap with any set it must be compared to in this bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.batches import (
    to_list_array,
    split_balanced_ranges,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from cartload.operators.graphs import connected_components
from cartload.operators.joins import TILE_COLUMNS, replicate_into_tiles, lookup
from cartload.session import materialize, shuffle_partitions

WAVE_GROWTH = 16
EDGES_PER_TASK = 1_000_000
# Large buckets, and pivots with many candidates, are split across tasks in chunks of this size.
TILE_MEMBERS = 256
# Bitmap size per set, in 64-bit words. The filter prunes little above roughly 4,000 shingles.
BITMAP_WORDS = 32
_PAIRS_PER_BATCH = 1 << 14


def build_prefix_filter_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket sets by prefix filtering, so every similar pair is guaranteed to share a bucket.

    Similar sets overlap so much that their rarest shared shingle is among the rarest of each. Sets
    that only share a frequent passage have too many rarer shingles for it to reach their prefixes.
    """
    shingles = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS bucket"
    )
    shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    return (
        lookup(shingles, shared_shingles, ["bucket"])
        .select(
            "bucket",
            "node",
            "size",
            F.row_number().over(frequency_window).alias("room"),
        )
        .filter(f"100L * room >= {percent}L * size")
    )


def find_similar_components(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, the smallest node reachable from it."""
    labels = members.selectExpr("node", "node AS component").limit(0)
    waiting = materialize(_assign_pivot_waves(members, percent))
    pairs_to_verify = _pair_with_first_pivot(waiting, percent)
    deferred_pairs = pairs_to_verify.limit(0)
    for wave in count(1):
        edges = materialize(_confirmed(materialize(pairs_to_verify), sets, percent))
        if not edges.isEmpty():
            labels = connected_components(_contract_edges(labels.union(edges)))
        waiting = materialize(
            _filter_unresolved_buckets(waiting.filter(F.col("wave") >= wave), labels)
        )
        unresolved_pairs = materialize(
            _filter_cross_component_pairs(deferred_pairs, labels)
        )
        active_nodes = waiting.select("node").union(
            unresolved_pairs.selectExpr("explode(array(member, pivot))")
        )
        if active_nodes.isEmpty():
            return labels
        sets = sets.join(active_nodes.distinct(), "node")
        sets = materialize(
            sets.select(
                "node", "shingles", _build_shingle_bitmaps("shingles").alias("bitmap")
            )
        )
        candidates = _generate_candidate_pairs(
            waiting.join(sets.drop("shingles"), "node"), wave, percent
        )
        flagged_pairs = materialize(_with_spanning_forest_flag(candidates))
        pairs_to_verify = unresolved_pairs.union(
            flagged_pairs.filter("in_forest").drop("in_forest")
        )
        deferred_pairs = flagged_pairs.filter("NOT in_forest").drop("in_forest")


def _meets_similarity_threshold(overlap: str, total_size: str, percent: int) -> Column:
    """Check the Jaccard threshold for two sets, given their overlap and the sum of their sizes."""
    return F.expr(f"{100 + percent}L * {overlap} >= {percent}L * ({total_size})")


def _assign_pivot_waves(members: DataFrame, percent: int) -> DataFrame:
    """Assign each member the `wave` in which it is a pivot, starting with the most typical one."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.expr("max_by(struct(node, size, room), struct(room / size, node)) AS leader"),
    )
    # A node hashes to the same relative rank in all its buckets, so their candidates mostly overlap.
    pivot_rank = (
        F.col("members") * F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40)
    )
    wave = F.greatest(F.ceil(F.log(float(WAVE_GROWTH), pivot_rank)), F.lit(1))
    return (
        lookup(members, bucket_stats.filter("members > 1"), ["bucket"])
        .filter(_meets_similarity_threshold("room", "size + smallest", percent))
        .select(
            *members.columns,
            F.when(F.expr("node = leader.node"), 0).otherwise(wave).alias("wave"),
            "leader",
        )
    )


def _pair_with_first_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Pair each `member` with the first `pivot` of each of its buckets."""
    return (
        members.filter("node != leader.node")
        .filter(
            _meets_similarity_threshold(
                "least(room, leader.room)", "size + leader.size", percent
            )
        )
        .selectExpr("node AS member", "leader.node AS pivot")
        .distinct()
    )


def _filter_unresolved_buckets(waiting: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, flagging the largest component with `in_largest`.

    Buckets left with identical members are merged.
    """
    labelled_members = (
        waiting.select("bucket", "node", "size", "room", "wave")
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    unresolved_buckets = (
        labelled_members.groupBy("bucket", "component")
        .agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("name"))
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, struct(count, component)) AS largest"),
            F.count("*").alias("components"),
            F.bit_xor("name").alias("name"),
        )
        .filter("components > 1")
    )
    return (
        lookup(labelled_members, unresolved_buckets, ["bucket"])
        .withColumns(
            {"bucket": F.col("name"), "in_largest": F.expr("component = largest")}
        )
        .groupBy("bucket", "node", "size", "component", "in_largest")
        .agg(F.max("room").alias("room"), F.min("wave").alias("wave"))
    )


def _filter_cross_component_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        pairs.join(labels.toDF("member", "own"), "member", "left")
        .join(labels.toDF("pivot", "theirs"), "pivot", "left")
        .filter("coalesce(own, member) != coalesce(theirs, pivot)")
        .select("member", "pivot")
    )


def _build_shingle_bitmaps(shingles_col: str) -> Column:
    """XOR one bit per shingle, so Hamming distance is a lower bound on the symmetric difference.

    This is the bitmap filter of Sandes, Teodoro and Melo (2017). It has no false negatives.
    """

    @F.arrow_udf("array<long>")
    def to_bitmaps(sets: pa.Array) -> pa.Array:
        bit_positions = sets.flatten().to_numpy() % (64 * BITMAP_WORDS)
        set_indices = counts_to_parent_indices(sets.value_lengths().to_numpy())
        words = np.zeros(len(sets) * BITMAP_WORDS, np.int64)
        np.bitwise_xor.at(
            words,
            set_indices * BITMAP_WORDS + bit_positions // 64,
            1 << bit_positions % 64,
        )
        return to_list_array(words, np.full(len(sets), BITMAP_WORDS))

    return to_bitmaps(shingles_col)


def _generate_candidate_pairs(waiting: DataFrame, wave: int, percent: int) -> DataFrame:
    """Pair the wave's pivots with members that could connect them to another component.

    `flips` is the Hamming distance between their bitmaps. `own` is the member's component and
    `theirs` is the pivot's.
    """
    # Pair pivots in a bucket's largest component only with members outside it, to avoid a self-join.
    member = F.struct("node", "size", "room", "wave", "component", "bitmap")
    pivots = waiting.filter(F.col("wave") == wave).select(
        "bucket", F.col("in_largest").alias("outsiders_only"), member.alias("a")
    )
    join_flag = F.expr(
        "explode(if(in_largest, array(false), array(false, true))) AS outsiders_only"
    )
    members = waiting.select("bucket", join_flag, member.alias("b"))
    join_keys = ["bucket", "outsiders_only"]
    pivots, members = replicate_into_tiles(pivots, members, join_keys, TILE_MEMBERS)
    tiles = (
        pivots.unionByName(members, allowMissingColumns=True)
        .repartition(
            shuffle_partitions(waiting.sparkSession), *join_keys, *TILE_COLUMNS
        )
        .groupBy(*join_keys, *TILE_COLUMNS)
        .agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
        .filter("size(a) > 0 AND size(b) > 0")
        .select("a", "b")
    )
    schema = "member long, pivot long, own long, theirs long, flips long"
    return tiles.mapInArrow(partial(_apply_bitmap_filter, percent), schema).distinct()


def _apply_bitmap_filter(
    percent: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of pivots `a` and members `b` in each tile that could meet the threshold."""
    for batch in tiles:
        pivots, members = (_to_numpy_arrays(side.flatten()) for side in batch.columns)
        pivot_counts, member_counts = (
            side.value_lengths().to_numpy() for side in batch.columns
        )
        member_offsets = np.repeat(counts_to_offsets(member_counts)[:-1], pivot_counts)
        pair_counts = np.repeat(member_counts, pivot_counts)
        for start, stop in split_balanced_ranges(pair_counts, _PAIRS_PER_BATCH):
            i = start + counts_to_parent_indices(pair_counts[start:stop])
            j = concat_ranges(member_offsets[start:stop], pair_counts[start:stop])
            distances = np.bitwise_count(
                pivots["bitmap"][i] ^ members["bitmap"][j]
            ).sum(axis=1, dtype=np.int64)
            total_sizes = pivots["size"][i] + members["size"][j]
            max_overlap = np.minimum.reduce(
                [pivots["room"][i], members["room"][j], (total_sizes - distances) // 2]
            )
            is_pivot_first = (pivots["wave"][i] < members["wave"][j]) | (
                pivots["node"][i] < members["node"][j]
            )
            is_cross_component = pivots["component"][i] != members["component"][j]
            mask = (
                is_pivot_first
                & is_cross_component
                & ((100 + percent) * max_overlap >= percent * total_sizes)
            )
            i, j = i[mask], j[mask]
            endpoints = {"member": members["node"][j], "pivot": pivots["node"][i]}
            components = {
                "own": members["component"][j],
                "theirs": pivots["component"][i],
            }
            yield pa.record_batch({**endpoints, **components, "flips": distances[mask]})


def _to_numpy_arrays(members: pa.StructArray) -> dict[str, np.ndarray]:
    *numeric_fields, bitmaps = members.flatten()
    # View as unsigned, since NumPy counts the bits of a signed integer's absolute value.
    words = bitmaps.flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
    return dict(zip(members.type.names, [*map(np.asarray, numeric_fields), words]))


def _with_spanning_forest_flag(candidates: DataFrame) -> DataFrame:
    """Set `in_forest` on pairs whose endpoints no closer pairs in the partition would connect."""
    sorted_candidates = candidates.repartition("member").sortWithinPartitions(
        "flips", "member", "pivot"
    )
    return sorted_candidates.mapInArrow(
        _mark_spanning_forest_edges, "member long, pivot long, in_forest boolean"
    )


def _mark_spanning_forest_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def union(member_component: int, pivot_component: int) -> bool:
        member_root = find_root(member_component)
        pivot_root = find_root(pivot_component)
        parents[member_root] = pivot_root
        return member_root != pivot_root

    for batch in batches:
        in_forest = pa.array(
            map(union, batch["own"].tolist(), batch["theirs"].tolist()), pa.bool_()
        )
        yield batch.select(["member", "pivot"]).append_column("in_forest", in_forest)


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs whose full sets are similar. The join is salted, replicating each pivot's set."""
    salt_counts = candidates.groupBy("pivot").agg(
        F.ceil(F.count("*") / TILE_MEMBERS).alias("lots")
    )
    salted_pairs = lookup(candidates, salt_counts, ["pivot"]).withColumn(
        "lot", F.pmod(F.hash("member"), "lots")
    )
    # Both joins alias both columns, which makes their plans identical, so the shuffle is reused.
    members = salted_pairs.join(
        sets.selectExpr("node AS member", "shingles AS own"), "member"
    )
    pivots = salt_counts.join(
        sets.selectExpr("node AS pivot", "shingles AS theirs"), "pivot"
    )
    replicated_pivots = pivots.selectExpr(
        "pivot", "theirs", "explode(sequence(0, lots - 1)) AS lot"
    )
    overlap = "size(array_intersect(own, theirs))"
    return (
        members.join(replicated_pivots, ["pivot", "lot"])
        .filter(
            _meets_similarity_threshold(overlap, "size(own) + size(theirs)", percent)
        )
        .select("member", "pivot")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving the connected components."""
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    return edges.repartition(num_partitions).mapInArrow(
        _build_star_edges, "node long, root long"
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.hstack(edge_arrays).ravel(), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (
        (edge_roots := roots[endpoint_indices].reshape(2, -1))[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
