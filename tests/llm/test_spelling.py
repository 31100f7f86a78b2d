"""Tests for spelling groups against a brute-force all-pairs comparison, using synthetic words."""

import random
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartload.llm import spelling
from cartload.llm.partenum import PartEnum
from cartload.llm.spelling import (
    generate_candidate_pairs,
    group_spellings,
    extract_word_occurrences,
)
from tests.llm.corpus import create_corpus_df, edit_distance, add_random_typo
from tests.support import collect_sorted_rows

SCHEMES = [PartEnum(), PartEnum(1, 3), PartEnum(2, 3), PartEnum(3, 1)]


def create_word_usage_df(spark, counts: dict):
    table = pa.table({"word": pa.array(Counter(counts).elements(), pa.string())})
    conflicting_columns = (
        F.lit(name).alias(name) for name in ("n", "form", "root", "core", "a.b")
    )
    return spark.createDataFrame(table).select("*", *conflicting_columns)


def generate_word_counts(seed: int, size: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = ["aabéc", "cab𝛂éab", "bbbbbb"]
    while len(set(words)) < size:
        words.append(add_random_typo(rng.choice(words), rng, "abcé𝛂"))
    return {word: rng.choice([1, 3, 3, 6, 6, 12, 24, 50]) for word in words}


def brute_force_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    eligible_counts = {
        word: n for word, n in counts.items() if len(word) >= 5 and n >= 3
    }
    neighbors = {word: [] for word in eligible_counts}
    for first, second in combinations(eligible_counts, 2):
        if abs(len(first) - len(second)) <= 1 and edit_distance(first, second) == 1:
            neighbors[first].append(second)
            neighbors[second].append(first)
    return build_spelling_groups(eligible_counts, neighbors)


def build_spelling_groups(counts: dict[str, int], neighbors: dict) -> list[tuple]:
    top_neighbors = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("scheme", SCHEMES)
def test_multisets_within_hamming_distance_two_share_a_signature(spark, scheme):
    words_df = create_word_usage_df(
        spark, dict.fromkeys([*generate_word_counts(1, 150), "", "a"], 1)
    )
    signature_rows = collect_sorted_rows(
        words_df.select("word", scheme.signatures(F.col("word")).alias("signatures"))
    )
    for (first, first_signatures), (second, second_signatures) in combinations(
        signature_rows, 2
    ):
        symmetric_diff = (Counter(first) - Counter(second)) + (
            Counter(second) - Counter(first)
        )
        assert symmetric_diff.total() > 2 or set(first_signatures) & set(
            second_signatures
        )


@pytest.mark.parametrize("crowded", [1, spelling.CROWDED_FRAME])
def test_groups_match_brute_force_regardless_of_split_threshold(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(spelling, "CROWDED_FRAME", crowded)
    counts = generate_word_counts(2, 400)
    expected = brute_force_spelling_groups(counts)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert (
        collect_sorted_rows(
            group_spellings(create_word_usage_df(spark, {**counts, None: 9}))
        )
        == expected
    )


def test_signatures_prune_most_candidate_pairs(spark):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)
    }
    words_df = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    assert generate_candidate_pairs(words_df).count() < len(words)


def test_anagrams_avoid_all_pairs_comparison(spark):
    words = ["same" + "".join(letters) for letters in permutations("bcdfghj")]
    words_df = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    max_pairs_per_word = len(PartEnum().spared_parts) * spelling.CROWDED_FRAME
    assert (
        generate_candidate_pairs(words_df).count()
        < len(words) * max_pairs_per_word / 10
    )


def test_very_long_words_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONG_CORE", 4_000)
    long_word = "abcé" * 2_500
    actual = collect_sorted_rows(
        group_spellings(
            create_word_usage_df(
                spark, {long_word: 6, long_word[:7_001] + long_word[7_002:]: 3}
            )
        )
    )
    assert sorted(row[1:] for row in actual if row[1]) == [
        (long_word, long_word, 3, 1, 6)
    ]


def test_extracts_words_from_edge_case_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        *2 * [(None, "ÉCOLE d'Été×2 straße\nĀb")],
        (3, "ab " * 50_000),
    ]
    assert Counter(
        collect_sorted_rows(
            extract_word_occurrences(create_corpus_df(spark, rows), min_length=2)
        )
    ) == {
        (None, "École"): 2,
        (None, "Été×"): 2,
        (None, "straße"): 2,
        (3, "ab"): 50_000,
    }


def test_empty_input_returns_no_rows(spark):
    groups_df = group_spellings(extract_word_occurrences(create_corpus_df(spark, [])))
    assert (
        groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and groups_df.isEmpty()
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        PartEnum(1, 2)
    with pytest.raises(ValueError):
        group_spellings(create_word_usage_df(spark, {}), dominance=1)
