"""Test distributed operators against brute-force results on random data with one hot key."""

import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from cartload.operators.graphs import connected_components, find_roots
from cartload.operators.itemsets import find_frequent_itemsets
from cartload.operators.joins import lookup, tiled_join, unordered_pairs
from cartload.operators.ordering import gaps, exact_medians, with_positions
from cartload.operators.scoring import predict_labels
from cartload.operators.similarity import find_similar_pairs
from cartload.operators.timelines import as_of_join, carry, build_validity_periods
from cartload.operators.versions import latest, get_latest_updates
from cartload.operators.walks import TILE_STATES, visit_probabilities
from tests.support import get_executed_plan, plain, collect_sorted_rows

KEYS = ("hot", "hot", "hot", "a", "b", None)


@pytest.fixture
def dice():
    return random.Random(7)


def generate_time_series(rng, values, count=400) -> list[tuple]:
    """Generate (key, timestamp, value) rows over 40 days, unique and sorted by (key, timestamp)."""
    start = datetime(2024, 3, 1, tzinfo=UTC)
    key_steps = {(rng.choice(KEYS[:-1]), rng.randrange(40 * 8)) for _ in range(count)}
    return [
        (key, start + timedelta(hours=3 * step), rng.choice(values))
        for key, step in sorted(key_steps)
    ]


def test_latest_returns_whole_rows_and_sorts_nulls_lowest(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "old"),
        ("a", 1, 2, None),
        (None, None, 1, "x"),
    ]
    df = spark.createDataFrame(rows, "key STRING, at INT, seq INT, value STRING")
    latest_df = latest(df, ["key"], ["at", "seq"])
    assert collect_sorted_rows(latest_df) == [(None, None, 1, "x"), ("a", 1, 2, None)]


def test_get_latest_updates_keeps_only_new_keys_and_newer_versions(spark):
    schema = "key STRING, at INT"
    existing_df = spark.createDataFrame(
        [("a", 2), ("b", 2), ("c", 2), ("d", None)], schema
    )
    incoming_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3), ("d", 0), ("e", None)], schema
    )
    updates_df = get_latest_updates(incoming_df, existing_df, ["key"], ["at"])
    assert collect_sorted_rows(updates_df) == [("c", 3), ("d", 0), ("e", None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_allows_aqe_skew_join_optimization(scattered, how):
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    scattered.conf.set("spark.sql.shuffle.partitions", "32")
    df = scattered.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    aggregated_df = df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(lookup(df, aggregated_df, ["key"], how))


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark, dice):
    left = [(dice.choice(KEYS), number) for number in range(60)]
    right = [(dice.choice(KEYS), number % 40) for number in range(50)]
    joined_df = tiled_join(
        spark.createDataFrame(left, "key STRING, x INT"),
        spark.createDataFrame(right, "key STRING, y INT"),
        ["key"],
        tile_rows=8,
    )
    expected = [
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key and key == right_key
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)
    key_partitions = collect_sorted_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_unordered_pairs(spark):
    pairs_df = unordered_pairs(spark.range(23), "id", tile_rows=5)
    assert collect_sorted_rows(pairs_df, "a.id AS a", "b.id AS b") == list(
        combinations(range(23), 2)
    )


def test_build_validity_periods(scattered, dice):
    rows = generate_time_series(dice, ["x", "x", "x", "y", None])
    expected = []
    for key, key_rows in groupby(plain(rows), lambda row: row[0]):
        starts = [
            next(period_rows)[1:]
            for _, period_rows in groupby(key_rows, lambda row: row[2])
        ]
        ends = [start[0] for start in starts[1:]] + [None]
        expected += [
            (key, *start, *rest) for start, *rest in zip(starts, ends, [None, *starts])
        ]
    df = scattered.createDataFrame(rows, "key STRING, at TIMESTAMP, state STRING")
    assert (
        collect_sorted_rows(build_validity_periods(df, ["key"], "at", ["state"]))
        == expected
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_forward_and_backward_fill(scattered, dice, backwards):
    rows = generate_time_series(dice, [*range(5), *[None] * 40])
    expected, last_non_null = [], {}
    for key, ts, value in plain(rows[::-1] if backwards else rows):
        last_non_null[key] = last_non_null.get(key) if value is None else value
        expected.append((key, ts, last_non_null[key]))
    df = scattered.createDataFrame(rows, "key STRING, at TIMESTAMP, value INT")
    assert collect_sorted_rows(carry(df, ["key"], "at", "value", backwards)) == sorted(
        expected
    )


def test_as_of_join(scattered, dice):
    events = generate_time_series(dice, [1, 2, None], count=30)
    probes = [row[:2] for row in generate_time_series(dice, [0]) + events] * 2
    probes += [(None, events[0][1]), ("hot", None), ("unknown", events[0][1])]

    def get_event_as_of(key, ts) -> tuple:
        matches = [
            event[1:] for event in events if ts and event[0] == key and event[1] <= ts
        ]
        return matches[-1] if matches else (None, None)

    joined_df = as_of_join(
        scattered.createDataFrame(probes, "key STRING, at TIMESTAMP"),
        scattered.createDataFrame(events, "key STRING, since TIMESTAMP, value INT"),
        ["key"],
        "at",
        "since",
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        plain((*row, *get_event_as_of(*row))) for row in probes
    )


def test_positions_across_range_partitions(scattered, dice):
    rows = [(dice.choice(KEYS), number, dice.randint(1, 3)) for number in range(300)]
    df = scattered.createDataFrame(rows, "key STRING, number INT, copies INT")

    def sum_copies(key, min_number: int) -> int:
        return sum(row[2] for row in rows if row[0] == key and row[1] >= min_number)

    expected = [
        (*row, sum_copies(row[0], row[1] + 1), sum_copies(row[0], 0)) for row in rows
    ]
    positions_df = with_positions(df, ["key"], [F.desc("number")], "copies")
    assert Counter(collect_sorted_rows(positions_df)) == Counter(expected)


def test_positions_use_balanced_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    positions_df = with_positions(session.range(80_000), [], ["id"])
    sizes = [
        size
        for _, size in collect_sorted_rows(
            positions_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 15_000


def test_exact_medians(scattered, dice):
    groups = {
        "hot": [dice.randint(0, 40) / 4 for _ in range(200)],
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = scattered.createDataFrame([*rows, ("none", None)], "key STRING, value DOUBLE")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert collect_sorted_rows(exact_medians(df, ["key"], "value")) == expected


def test_gaps(scattered, dice):
    numbers = [dice.randint(-50, 200) for _ in range(200)] + [10**15]
    df = scattered.createDataFrame(
        [(number,) for number in [*numbers, None]], "n BIGINT"
    )
    expected = [(a + 1, b - 1) for a, b in pairwise(sorted(set(numbers))) if b > a + 1]
    assert collect_sorted_rows(gaps(df, "n")) == expected


def test_connected_components_on_path_star_and_random_graphs(spark, dice):
    edges = list(pairwise(dice.sample(range(200), 200)))
    edges += [(399, leaf) for leaf in range(300, 399)]
    edges += [
        (dice.randrange(500, 700), dice.randrange(500, 700)) for _ in range(120)
    ] + [(9, 9)]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    result_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(group)) for node, group in components.items()
    )


def test_find_roots_handles_deep_chains_orphans_and_cycles(spark, dice):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= {100: 999, 101: 100, 110: 110, 120: 122, 121: 120, 122: 121, 123: 122}
    for node in range(200, 250):
        parents[node] = dice.choice((None, 5, 101, dice.randrange(200, 260)))

    def find_root_and_depth(node: int) -> tuple:
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes_df = spark.createDataFrame(list(parents.items()), "id BIGINT, parent BIGINT")
    actual = collect_sorted_rows(
        find_roots(nodes_df, "id", "parent"), "id", "root.id AS root", "depth"
    )
    assert actual == [(node, *find_root_and_depth(node)) for node in sorted(parents)]


@pytest.mark.parametrize("min_baskets, long_tail", [(2, 256), (2, 3), (4, 5), (1, 4)])
def test_frequent_itemsets(spark, dice, min_baskets, long_tail):
    baskets = [
        dice.sample(range(30), dice.choice((1, 2, 3, 4, 4, 6, 12))) for _ in range(50)
    ]
    baskets += [list(range(30)), list(range(25)), [1, 2, 3], [1, 2, 3]]
    df = spark.createDataFrame(
        list(enumerate(baskets)), "basket BIGINT, items ARRAY<BIGINT>"
    )
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(df, min_baskets, 3, long_tail), 1
    ):
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        assert collect_sorted_rows(itemsets_df) == sorted(
            row for row in counts.items() if row[1] >= min_baskets
        )


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_df = spark.range(1).selectExpr(
        "-1L AS basket", "sequence(0L, 199999L) AS items"
    )
    small_df = spark.range(100_000).selectExpr("id", "array(2 * id, 2 * id + 1)")
    _, pairs_df = find_frequent_itemsets(
        large_df.union(small_df), min_baskets=2, max_size=2
    )
    assert collect_sorted_rows(pairs_df.groupBy("baskets").count()) == [(2, 100_000)]


@pytest.mark.parametrize("crowded_bucket", [64, 2])
def test_similar_pairs(spark, dice, crowded_bucket):
    def add_typo(text: str) -> str:
        index = dice.randrange(len(text))
        return text[:index] + dice.choice("aé😀") + text[index + 1 :]

    def jaccard(*texts: str) -> float:
        a, b = (
            {text[start : start + 3] for start in range(len(text) - 2)}
            for text in texts
        )
        return len(a & b) / max(len(a | b), 1)

    names = [
        "".join(dice.choices("abcdefgh", k=8)) + " 12 long meadow lane"
        for _ in range(25)
    ]
    texts = [
        *names,
        *map(add_typo, names * 3),
        *[names[0]] * 12,
        "aaaa",
        "aaaaa",
        "ab",
        "ab",
    ]
    scored = (
        (a, b, jaccard(texts[a], texts[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    expected = {plain(pair) for pair in scored if pair[2] >= 0.75}
    df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")
    actual = collect_sorted_rows(find_similar_pairs(df, 0.75, crowded_bucket))
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def build_step_counts(spark, walks):
    step_counts = Counter(
        step for walk in walks for step in zip((None, *walk), (*walk, None))
    )
    origins, targets = zip(*step_counts)
    table = pa.table(
        {"origin": origins, "target": targets, "walks": list(step_counts.values())}
    )
    return step_counts, spark.createDataFrame(table)


def test_visit_probabilities_match_manual_calculation(spark):
    _, steps_df = build_step_counts(spark, ["a", "ab", "ba", "bc", ""])
    # The transitions a -> b, b -> a and b -> c each have probability 1/3.
    prob_b = 2 / 5 + 2 / 5 / 3
    expected = {"a": 2 / 5 + 2 / 5 / 3, "b": prob_b, "c": prob_b / 3 / (1 - 1 / 9)}
    assert dict(collect_sorted_rows(visit_probabilities(steps_df))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "states, moves, tile_states",
    [
        (9, 18, TILE_STATES),
        (40, 55, 3),
        (1_001, 2_002, TILE_STATES),
        (5_000, 10_000, TILE_STATES),
    ],
)
def test_visit_probabilities_match_dense_solution(
    spark, dice, monkeypatch, states, moves, tile_states
):
    original_apply = GroupedData.applyInArrow

    def apply_with_size_checks(groups: GroupedData, func, schema):
        def wrapper(group: pa.Table) -> pa.Table:
            assert len(group) <= (
                4 if "cells" in group.column_names else 2 * tile_states**2
            )
            assert (result := func(group)).nbytes <= 8 * tile_states**2 + 100
            return result

        return original_apply(groups, wrapper, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_size_checks)
    walks = [(state,) for state in range(1, states + 1) for _ in range(4)]
    walks += [dice.sample(range(1, states + 1), 2) for _ in range(moves)]
    counts, steps_df = build_step_counts(spark, walks)
    moves = np.zeros((states + 1, states + 2))
    for (origin, target), count in counts.items():
        moves[origin or 0, target or -1] = count
    visits = np.linalg.inv(
        np.eye(states + 1) - moves[:, :-1] / moves.sum(axis=1, keepdims=True)
    )
    actual = [
        probability
        for _, probability in collect_sorted_rows(
            visit_probabilities(steps_df, tile_states)
        )
    ]
    assert actual == pytest.approx((visits[0] / visits.diagonal())[1:], rel=1e-8)


def test_predict_labels_matches_brute_force_max_score(scattered, dice):
    weights = {
        (word, label): dice.randrange(3 + word)
        for word in range(40)
        for label in dice.sample(range(60), 60 // (1 + word))
    }
    items = {item: dice.sample(range(41), dice.randint(2, 12)) for item in range(300)}
    item_words = [
        (item, word) for item, words in {**items, -1: [40]}.items() for word in words
    ]
    weight_rows = [(*key, weight) for key, weight in weights.items()]
    predictions_df = predict_labels(
        scattered.createDataFrame(item_words, "item INT, word INT"),
        scattered.createDataFrame(weight_rows, "word INT, label INT, weight BIGINT"),
    )
    assert predictions_df.count() == len(items)
    for item, label, score in collect_sorted_rows(predictions_df):
        scores = [
            sum(weights.get((word, candidate), 0) for word in items[item])
            for candidate in range(60)
        ]
        assert score == scores[label] == max(scores)
