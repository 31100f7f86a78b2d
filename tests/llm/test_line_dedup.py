"""Test line deduplication on synthetic texts against hand-computed and pure-Python results."""

import random
from collections import Counter

from cartload.llm.line_dedup import drop_common_lines
from tests.llm.corpus import create_corpus_df, records


def test_drops_lines_that_reach_min_documents(spark):
    long_line = "x" * 3_000_000
    cases = [
        (1, "Menu\nown\n\n \t\nmenu\nÉté", "own\n\n \t\nÉté", 6, 2),
        (2, " MENU\r\ntwice\n\n \t\nété", "twice\n\n \t\nété", 5, 1),
        (3, "\vmenu\f", "", 1, 1),
        (
            4,
            "twice\ntwice\n\n \t\nété\nmenu\u00a0",
            "twice\ntwice\n\n \t\nété\nmenu\u00a0",
            6,
            0,
        ),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
        (7, f"{long_line}\nmenu\n", f"{long_line}\n", 3, 1),
        *3 * [(8, "delivered again\nmenu", "delivered again", 2, 1)],
        (8, "menu\nsame id\nÉ A", "same id", 3, 2),
        (None, "no id\nÉ a", "no id", 2, 1),
        (None, "É a\nnone either", "none either", 2, 1),
    ]
    actual = records(
        drop_common_lines(
            create_corpus_df(spark, [case[:2] for case in cases]), min_documents=3
        )
    )
    columns = ("doc_id", "text", "n_lines", "n_dropped")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_random_lines_match_reference(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aAbéÉ \t\r\n\n", k=rng.randrange(40))) for _ in range(300)
    ]

    def normalise(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_frequency = Counter(
        key for text in texts for key in set(map(normalise, text.split("\n"))) if key
    )
    actual = records(drop_common_lines(create_corpus_df(spark, enumerate(texts))))
    assert len(actual) == len(texts) and {9, 10} <= set(doc_frequency.values())
    for row in actual:
        lines = texts[row["doc_id"]].split("\n")
        kept_lines = [line for line in lines if doc_frequency[normalise(line)] < 10]
        expected = "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        assert (row["text"], row["n_lines"], row["n_dropped"]) == expected


def test_keeps_lines_shorter_than_min_length(spark):
    docs = create_corpus_df(spark, [(1, "éé\nabc"), (2, "abc\néé")])
    assert {
        row["text"] for row in records(drop_common_lines(docs, 2, min_length=3))
    } == {"éé"}


def test_empty_input(spark):
    assert records(drop_common_lines(create_corpus_df(spark, []))) == []
