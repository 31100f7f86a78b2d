"""Test the quality rules against a pure-Python reference, on synthetic prose and junk."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from cartload.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    judge_corpus,
    fit_language_profiles,
)
from tests.llm.corpus import create_corpus_df, junk, generate_text, records, split_words
from tests.support import get_executed_plan, collect_sorted_rows


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def jensen_shannon_distance(first: list[float], second: list[float]) -> float:
    def entropy(probabilities) -> float:
        return -sum(p * math.log2(p) for p in probabilities if p > 0)

    mean = [(p + q) / 2 for p, q in zip(first, second)]
    return math.sqrt(entropy(mean) - (entropy(first) + entropy(second)) / 2)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(30)
    ]
    rows += [(seed, junk(seed), "aa") for seed in range(6)] + 100 * [(0, junk(7), "bb")]
    return fit_language_profiles(
        create_corpus_df(spark, [*rows, (1, None, "aa"), (2, "rare", "cc"), (3, "x")])
    )


def make_text_without_stopwords(n_words: int) -> str:
    return " ".join(
        [word for word in split_words(generate_text(9, 400)) if len(word) > 5][:n_words]
    )


def test_profiles_are_robust_to_junk_and_duplicates(profiles):
    def get_frequent_words(profile) -> str:
        frequencies = dict(zip(profile.words, profile.shares))
        return " ".join(
            word for word in sorted(frequencies) if frequencies[word] > 0.01
        )

    assert {
        profile.lang: get_frequent_words(profile) for profile in profiles.collect()
    } == {
        "aa": "ka lo mi nu po ra si tu",
        "bb": "ou qi ve wo xi yu za é",
        None: "ka lo mi nu ou po qi ra si tu ve wo xi yu za é",
    }
    assert all(profile.characters[-1] == 0 for profile in profiles.collect())


@pytest.mark.parametrize("languages, texts", [(1, 3), (1, 9), (150, 10)])
def test_rejects_junk_for_any_corpus_size_and_language(spark, languages, texts):
    def add_language_suffix(text: str, lang_index: int) -> str:
        """Suffix the two-letter words so that each language has distinct stopwords."""
        suffix = chr(ord("a") + lang_index // 26) + chr(ord("a") + lang_index % 26)
        return re.sub(r"\b\w\w\b", rf"\g<0>{suffix}", text)

    last_lang = languages - 1
    clean = [
        (add_language_suffix(generate_text(n, 150), n // texts), str(n // texts))
        for n in range(languages * texts)
    ]
    clean.append((add_language_suffix(generate_text(-1, 150), last_lang), "mistyped"))
    low_quality = [
        (make_text_without_stopwords(150), lang) for lang in (str(last_lang), "unknown")
    ]
    low_quality += [(junk(1), str(last_lang)), (junk(2), "unheard of"), (junk(3), None)]
    result_df = judge_corpus(
        create_corpus_df(
            spark, [(n, *row) for n, row in enumerate(clean + low_quality)]
        )
    )
    kept_flags = [
        kept
        for _, kept in collect_sorted_rows(
            result_df.filter("NOT base_failed"), "doc_id", "kept"
        )
    ]
    assert kept_flags == len(clean) * [True] + len(low_quality) * [False]


def test_metrics_and_base_rules(spark, profiles):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "é😀",
        "\t",
        "\r\n",
        "\v\f",
        "\u00a0",
        "#",
        "<|>",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    phrase = " ".join(map(str, range(13)))
    texts += [
        f"{phrase} {phrase} " + " ".join(map(str, range(100, stop)))
        for stop in (125, 126)
    ]
    texts += [
        None,
        "",
        " \n",
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts += [generate_text(2, 30_000) * 2, "a " * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    actual = records(
        apply_quality_rules(create_corpus_df(spark, rows), profiles.limit(0))
    )
    assert len(actual) == len(rows)
    for row in actual:
        n_words, *_, n_repeat_words = expected = compute_quality_metrics(row["text"])
        assert tuple(map(row.get, METRIC_COLUMNS)) == expected
        assert (
            row["base_failed"]
            == (n_words < 50 or 2 * n_repeat_words > n_words)
            != row["kept"]
        )


def test_kept_flags_and_profile_distances(spark, profiles):
    cases = [
        *(
            (generate_text(seed, 60 + seed, "bb"), lang, True)
            for seed in (50, 90)
            for lang in ("aa", None)
        ),
        *((junk(seed), "aa", False) for seed in (60, 61, 62)),
        (make_text_without_stopwords(150), "aa", False),
        (make_text_without_stopwords(150), "unprofiled", False),
        (make_text_without_stopwords(99), "aa", True),
        (" ".join(map(str, range(60))), "aa", True),
        (" ".join(map(str, range(1_000, 1_060))), "aa", False),
        (None, None, False),
    ]
    docs = create_corpus_df(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    )
    actual = sorted(
        records(apply_quality_rules(docs, profiles)), key=lambda row: row["doc_id"]
    )
    assert [row["kept"] for row in actual] == [kept for *_, kept in cases]

    row = actual[0]
    profile = profiles.filter("lang = 'bb'").first()
    words = split_words(row["text"])
    categories = Counter(map(unicodedata.category, "".join(words)))
    counts = [categories["Ll"], len(words), categories["Lu"], 0, categories["Po"], 0]
    doc_freqs = [words.count(word) / len(words) for word in profile.words]
    profile_freqs = profile.shares
    assert (row["nearest_lang"], row["character_distance"], row["word_distance"]) == (
        "bb",
        pytest.approx(
            jensen_shannon_distance(
                [count / sum(counts) for count in counts], profile.characters
            )
        ),
        pytest.approx(
            jensen_shannon_distance(
                [*doc_freqs, 1 - sum(doc_freqs)],
                [*profile_freqs, 1 - sum(profile_freqs)],
            )
        ),
    )


def test_rules_avoid_shuffle_and_hash_each_trigram_once(spark, profiles):
    plan = get_executed_plan(
        apply_quality_rules(create_corpus_df(spark, [(1, generate_text(1))]), profiles)
    )
    assert not re.search(r"\bExchange|Python", plan) and plan.count("(hash(") == 1


def test_empty_input(spark):
    docs = create_corpus_df(spark, [])
    assert records(apply_quality_rules(docs, fit_language_profiles(docs))) == []
    assert records(judge_corpus(docs)) == []
