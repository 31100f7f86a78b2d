"""Tests that shards of synthetic documents are balanced, complete and have a small edge cut."""

import random
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
from pyspark.sql import Row

from cartload.llm.sharding import (
    _approve_moves,
    assign_shards,
    build_duplicate_text_edges,
    write_shards,
)
from tests.llm.corpus import create_corpus_df, generate_text, records
from tests.support import collect_sorted_rows


def assert_shards_balanced_and_contiguous(
    sharded_rows: list[dict], shards: int, slack: float
) -> None:
    sizes = [len((row["text"] or "").encode()) + 1 for row in sharded_rows]
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row, size in zip(sharded_rows, sizes):
        shard_sizes[row["shard"]] += size
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(shard_sizes) == set(range(shards))
    assert max(shard_sizes.values()) <= sum(sizes) / shards * (1 + slack) + max(sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    hot_text = generate_text(0, 20)
    small_groups = [
        generate_text(seed, 20) for seed in range(1, 41) for _ in range(2 + seed % 3)
    ]
    texts = [
        *300 * [hot_text],
        *small_groups,
        *(generate_text(seed, seed % 40) for seed in range(50, 500)),
    ]
    rows = [
        *enumerate([*texts, None]),
        (None, "no id"),
        (None, None),
        *2 * [(-1, "again")],
    ]
    docs_df = create_corpus_df(spark, rows)
    write_shards(
        docs_df,
        assign_shards(docs_df, build_duplicate_text_edges(docs_df), 4),
        str(tmp_path / "shards"),
    )

    sharded_rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    assert_shards_balanced_and_contiguous(sharded_rows, shards=4, slack=0.01)
    shard_counts_by_text = defaultdict(Counter)
    for row in sharded_rows:
        shard_counts_by_text[row["text"]][row["shard"]] += 1
    assert all(len(shard_counts_by_text[text]) == 1 for text in small_groups)
    assert 150 < max(shard_counts_by_text[hot_text].values()) < 300


def test_small_groups_are_not_split_when_every_document_has_a_duplicate(spark):
    rng = random.Random(6)
    groups = [
        rng.randint(2, 8) * [generate_text(seed, rng.randint(5, 60))]
        for seed in range(1_500)
    ]
    texts = [text for group in groups for text in group]
    rng.shuffle(texts)
    docs_df = create_corpus_df(spark, enumerate(texts))
    assignments = (
        assign_shards(docs_df, build_duplicate_text_edges(docs_df))
        .toArrow()
        .to_pylist()
    )
    sharded_rows = [{**row, "text": texts[row["doc_id"]]} for row in assignments]
    assert_shards_balanced_and_contiguous(sharded_rows, shards=8, slack=0.01)
    assert len({(row["text"], row["shard"]) for row in sharded_rows}) == len(groups)


def test_moves_reach_minimum_balanced_edge_cut(spark):
    # Two cliques, plus a bridge edge that initially places document 11 with the wrong clique.
    clique_edges = [
        (a, b) for a, b in product(range(12), repeat=2) if a < b and a // 6 == b // 6
    ]
    edges = [*clique_edges, (0, 11)]

    def count_cut_edges(shard_by_doc) -> int:
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    docs_df = create_corpus_df(spark, [(node, "text") for node in range(12)])
    assignments_df = assign_shards(
        docs_df, spark.createDataFrame(edges, "a long, b long"), 2, slack=0.2
    )
    balanced_assignments = [
        shards for shards in product((0, 1), repeat=12) if 5 <= sum(shards) <= 7
    ]
    assert count_cut_edges(
        dict(collect_sorted_rows(assignments_df, "doc_id", "shard"))
    ) == min(map(count_cut_edges, balanced_assignments))


def test_communities_are_colocated_when_all_shards_start_full(spark):
    rng = random.Random(4)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(400)
        for _ in range(4)
    ]
    degenerate_edges = [(0, 0), (0, None), (0, 9_999), edges[0]]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges, *degenerate_edges))), ["a", "b"])
    )
    docs_df = create_corpus_df(spark, [(node, "text") for node in range(400)])
    assignments = (
        assign_shards(docs_df, edges_df, shards=4, slack=0.05).toArrow().to_pylist()
    )

    assert_shards_balanced_and_contiguous(
        [{**row, "text": "text"} for row in assignments], shards=4, slack=0.05
    )
    shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
    expected_random_cut = 0.75 * sum(a != b for a, b in edges)
    assert (
        sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)
        < expected_random_cut / 2
    )


def test_full_shards_swap_documents_without_exceeding_capacity():
    def make_move(shard: int, target: int, gain_class: int, size: int) -> Row:
        return Row(shard=shard, target=target, gain_class=gain_class, lot=0, size=size)

    cycle = [make_move(0, 1, 2, 10), make_move(1, 2, 2, 10), make_move(2, 0, 2, 10)]
    assert set(
        _approve_moves([*cycle, make_move(0, 1, 1, 5)], [50, 50, 50], capacity=52)
    ) == set(cycle)
    assert _approve_moves(cycle[:2], [50, 50, 50], capacity=52) == []


def test_document_larger_than_shard_is_not_split(spark):
    docs_df = create_corpus_df(spark, [(1, "é" * 1_000_000)])
    assert collect_sorted_rows(
        assign_shards(docs_df, build_duplicate_text_edges(docs_df)), "size", "slot"
    ) == [(2_000_001, 0)]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_corpus_df(spark, [])
    assert (
        collect_sorted_rows(assign_shards(docs_df, build_duplicate_text_edges(docs_df)))
        == []
    )
