"""Test source mixing on synthetic sources against hand-computed targets."""

from collections import Counter

import pyarrow as pa
import pytest

from cartload.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from tests.llm.corpus import create_corpus_df, generate_text, records, split_words
from tests.support import collect_sorted_rows

# 2,000 words in total. At 200 words per unit of weight, "tiny" exceeds its cap of 30. That raises
# the rate to 394, which puts "small" over its cap of 450 and leaves 1,520 for weights 2 and 1.
WEIGHTS = {
    "tiny": 5,
    "small": 2,
    "large": 1,
    None: 2,
    "blank": 4,
    "unwanted": 0,
    "absent": 9,
}
TARGETS = {"tiny": 30, "small": 450, "large": 1_520 / 3, None: 2 * 1_520 / 3}
SIZES = {
    "tiny": [10],
    "small": [50, 100, 0],
    "large": 130 * [10],
    None: 40 * [10],
    "blank": [0, 0],
    "unwanted": [50],
    "unnamed": [60],
}
ROWS = [
    *(
        (doc_id, generate_text(doc_id, size) or None, None, source)
        for doc_id, (source, size) in enumerate(
            (source, size) for source, sizes in SIZES.items() for size in sizes
        )
    ),
    *2 * [(-1, generate_text(-1, 10), None, "large")],
    (None, generate_text(-2, 10), None, None),
]


def create_weights_df(spark, weights: dict):
    return spark.createDataFrame(
        pa.table({"source": [*weights], "weight": [*weights.values()]})
    )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(create_corpus_df(spark, ROWS), create_weights_df(spark, WEIGHTS))


def test_each_source_meets_its_target_word_count(plan):
    rows = plan.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    for source in SIZES:
        source_rows, target = [
            row for row in rows if row["source"] == source
        ], TARGETS.get(source, 0)
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row["taken"] for row in source_rows) == round(target)
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert max(epochs) <= min(min(epochs) + 1, 3)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_documents_are_sampled_in_hash_order_within_each_source(plan):
    rows = collect_sorted_rows(
        plan, "xxhash64(0, key)", "-taken", "source", "size", "taken"
    )
    for source in SIZES:
        source_rows = [row[3:] for row in rows if row[2] == source]
        remaining = round(TARGETS.get(source, 0))
        expected = [0] * len(source_rows)
        for index, (size, _) in 3 * list(enumerate(source_rows)):
            expected[index] += min(size, remaining)
            remaining -= min(size, remaining)
        assert [taken for _, taken in source_rows] == expected


def test_mix_matches_planned_word_counts(spark, plan):
    mixed = records(apply_mix_plan(create_corpus_df(spark, ROWS), plan))
    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    for row in mixed:
        assert texts[row["doc_id"]].startswith(row["text"])
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == {source: round(target) for source, target in TARGETS.items()}
    assert sorted(row["epoch"] for row in mixed if row["source"] == "tiny") == [0, 1, 2]


def test_plan_is_independent_of_row_order(spark, plan):
    reordered_plan = plan_mix(
        create_corpus_df(spark, ROWS[::-1]).repartition(3),
        create_weights_df(spark, WEIGHTS),
    )
    assert collect_sorted_rows(
        reordered_plan, "doc_id", "taken"
    ) == collect_sorted_rows(plan, "doc_id", "taken")


def test_long_text_is_truncated_to_its_word_budget(spark):
    docs = create_corpus_df(spark, [(1, " a\n" * 400_000, None, "books")])
    plan = plan_mix(docs, create_weights_df(spark, {"books": 1}), share=0.75)
    assert [row["text"] for row in records(apply_mix_plan(docs, plan))] == [
        (" a\n" * 300_000)[:-1]
    ]


def test_weights_are_assigned_round_robin_in_code_point_order(spark):
    sources = ["B", "a", "a10", "a2", "\uffff", "😀", None]
    docs = create_corpus_df(
        spark, [(1, "", None, source) for source in 2 * sources[::-1]]
    )
    assert dict(
        collect_sorted_rows(assign_round_robin_weights(docs, (5, 2, 1)))
    ) == dict(zip(sources, 3 * [5, 2, 1]))


def test_empty_input(spark):
    docs = create_corpus_df(spark, [])
    assert (
        records(apply_mix_plan(docs, plan_mix(docs, create_weights_df(spark, WEIGHTS))))
        == []
    )
