"""Test license scanning against brute-force edit distances of all word spans in synthetic texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cartload.llm.licenses import NOTICES, LicenseNotice, scan_licenses
from tests.llm.corpus import (
    create_corpus_df,
    edit_distance,
    add_random_typo,
    generate_text,
    records,
)
from tests.support import get_executed_plan


def brute_force_spans(text: str, notices) -> set[tuple]:
    tokens = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
    words = [token[0].encode().lower().decode() for token in tokens]
    spans = set()
    for label, phrase, max_edits in notices:
        candidates = sorted(
            (edit_distance(span_text, phrase), first, last)
            for last in range(len(words))
            for first in range(last + 1)
            if abs(len(span_text := " ".join(words[first : last + 1])) - len(phrase))
            <= max_edits
        )
        matches = []
        for edits, first, last in candidates:
            is_disjoint = all(last < start or end < first for _, start, end in matches)
            if edits == 0 or edits <= max_edits and is_disjoint:
                matches.append((edits, first, last))
        spans |= {
            (label, phrase, *match, tokens[match[1]].start(), tokens[match[2]].end())
            for match in matches
        }
    return spans


def generate_noisy_notices(seed: int, notices) -> str:
    """Generate notices among similar words, deliberately with up to `max_edits + 1` typos each."""
    rng, parts = random.Random(seed), []
    for _, phrase, max_edits in rng.choices(notices, k=4):
        for _ in range(rng.randint(0, max_edits + 1)):
            phrase = add_random_typo(phrase, rng, "abeil 1é𝛂")
        parts += [
            rng.choice([str.upper, str.title, str])(phrase),
            rng.choice(["", "sub", "a"]),
        ]
    return "".join(part + rng.choice([" ", ", ", "\n", "--", ""]) for part in parts)


@pytest.mark.parametrize(
    "notices",
    [
        NOTICES,
        [
            LicenseNotice("x", "a b a", 2),
            LicenseNotice("y", "ab ab", 1),
            LicenseNotice("z", "é𝛂a", 1),
        ],
    ],
)
def test_spans_match_brute_force(spark, notices):
    docs = create_corpus_df(
        spark, [(seed, generate_noisy_notices(seed, notices)) for seed in range(150)]
    )
    rows = records(scan_licenses(docs, notices))
    assert sum(span["edits"] > 1 for row in rows for span in row["notices"]) > 20
    for row in rows:
        spans = [tuple(span.values())[:-1] for span in row["notices"]]
        assert sorted(spans) == sorted(brute_force_spans(row["text"], notices))


def test_nested_notices_are_excluded_from_licenses(spark):
    text = "é GNU Lesser General Public Licence;\nsee CC BY-NC 4.0, submit license."
    (row,) = records(scan_licenses(create_corpus_df(spark, [(1, text)])))
    assert [
        (text[span["start"] : span["end"]], span["nested"]) for span in row["notices"]
    ] == [
        ("Lesser General Public Licence", False),
        ("General Public Licence", True),
        ("CC BY-NC", False),
        ("CC BY", True),
    ]
    assert (row["licenses"], row["score"], row["n_words"]) == (
        ["cc-by-nc", "lgpl"],
        1,
        14,
    )


def test_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)} {'MIT license ' * 5_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        *2 * [(None, "Apachy License")],
        (4, long_text),
    ]
    docs = create_corpus_df(spark, rows).withColumns(
        {"score": F.lit("old"), "Notices": F.lit(1)}
    )
    scanned_df = scan_licenses(docs)
    actual = [
        (row["n_words"], len(row["notices"]), row["score"])
        for row in records(scanned_df)
    ]
    assert sorted(actual) == [
        *3 * [(0, 0, 0)],
        *2 * [(2, 1, 1 - 1 / 14)],
        (110_000, 5_000, 1),
    ]
    assert "Exchange" not in get_executed_plan(scanned_df.select("licenses"))
    assert scan_licenses(docs.limit(0)).columns == scanned_df.columns
    assert records(scan_licenses(create_corpus_df(spark, []))) == []


@pytest.mark.parametrize(
    "notices", [[], [LicenseNotice("x", "!")], [LicenseNotice("x", "ab", 2)]]
)
def test_rejects_notices_without_a_seed(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(create_corpus_df(spark, []), notices)
