"""Test near-duplicate detection against all-pairs comparison of synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartload.llm import buckets
from cartload.llm.minhash import MinHashConfig
from cartload.llm.near_dedup import mark_near_copies
from tests.llm.corpus import create_corpus_df, generate_text, records, split_words
from tests.support import get_executed_plan


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], threshold_percent: int) -> Counter:
    shingle_sets = [get_shingles(text) for _, text, *_ in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(30)}"
    return " ".join(words)


def make_numbered_words(prefix: str, stop: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def generate_templated_text(seed: int) -> str:
    """Generate a 400-word text in which every sixteenth word is one of two random variants."""
    rng = random.Random(seed)
    return " ".join(
        f"w{index}{rng.choice('ab') * (index % 16 == 8)}" for index in range(400)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs whose full shingle sets are compared in each round."""
    counts = []
    original_confirmed = buckets._confirmed

    def confirmed_spy(candidates, *args):
        counts.append(candidates.count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(buckets, "_confirmed", confirmed_spy)
    return counts


def assert_matches_brute_force(spark, rows: list[tuple]) -> None:
    actual = records(
        mark_near_copies(create_corpus_df(spark, rows), MinHashConfig(percent=85))
    )
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == brute_force_dedup(
        rows, 85
    )


def test_comparisons_scale_linearly_for_templated_texts(spark, compared):
    for count in (300, 600):
        compared.clear()
        assert_matches_brute_force(
            spark, [(seed, generate_templated_text(seed)) for seed in range(count)]
        )
        assert sum(compared) < 12 * count


def test_components_match_brute_force_with_few_comparisons(spark, compared):
    rng = random.Random(2)
    texts = [
        # Variants of a text that is not in the corpus, with similarities above and below 85%.
        *(edited(generate_text(0, 150), rng.randint(1, 4), rng) for _ in range(400)),
        *(
            f"{generate_text(1, 100)} {generate_text(seed, rng.randint(8, 60))}"
            for seed in range(2, 200)
        ),
        *(
            make_numbered_words("chain", start + 104, start)
            for start in range(0, 200, 5)
        ),
        *(make_numbered_words("at", count) for count in (104, 89)),
        *(make_numbered_words("below", count) for count in (104, 88)),
        *100 * [generate_text(300)],
        *("One two", "ONE\ttwo ", "two one", "É", "é", "a " * 5, "a " * 9, "a " * 4),
        *(None, None, "", " \n"),
        *(make_numbered_words("long", 100_000, start) for start in (0, 7)),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, generate_text(300)),
        (None, "alone"),
        *2 * [(-1, "again")],
    ]
    assert_matches_brute_force(spark, rows)
    assert sum(compared) < 25 * len(rows)


def test_shingle_shuffle_is_reused_for_both_sides_of_candidate_pairs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shingles_df = session.range(9).selectExpr(
        "id AS node", "array(id DIV 2) AS shingles"
    )
    shingles_df.write.parquet(str(tmp_path / "sets"))
    candidates_df = session.range(8).selectExpr("id AS member", "id + 1 AS pivot")
    edges_df = buckets._confirmed(
        candidates_df, session.read.parquet(str(tmp_path / "sets")), 80
    )
    assert sorted(map(tuple, edges_df.collect())) == [(0, 1), (2, 3), (4, 5), (6, 7)]
    assert "ReusedExchange" in get_executed_plan(edges_df)


def test_empty_input(spark):
    assert records(mark_near_copies(create_corpus_df(spark, []))) == []


def test_half_key_collision_rate_matches_independent_minhashes():
    config, n_pairs = MinHashConfig(percent=80), 2_000
    texts = [
        make_numbered_words(f"{pair}-", count)
        for pair in range(n_pairs)
        for count in (54, 44)
    ]
    half_keys = config.sketch(pa.array(texts)).field("halves").values.to_numpy()
    first, second = half_keys.reshape(n_pairs, 2, 2, config.halves).swapaxes(0, 1)
    collisions = (first == second).sum(axis=2)
    probability = 0.8**config.half_rows
    assert collisions.min() > 0
    assert np.mean(collisions) == pytest.approx(config.halves * probability, rel=0.02)
    assert np.var(collisions) == pytest.approx(
        config.halves * probability * (1 - probability), rel=0.1
    )


def test_batch_of_blank_texts_has_empty_shingle_sets():
    assert MinHashConfig().sketch(pa.array(["", " "])).field("size").to_pylist() == [
        0,
        0,
    ]
