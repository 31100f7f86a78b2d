"""Helpers for generating test documents in synthetic languages."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally, plus two that require quoting in SQL.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "name",
    "bucket",
    "words",
    "result",
    "copy",
    "a.b",
    "a b",
)

_LANGUAGES = {
    "aa": ("ka lo mi nu po ra si tu", "ban del fir gom hus jat kel mor nip sol"),
    "bb": ("é ou za ve xi wo yu qi", "çal bré dou fèr gui lon pra vaz tré mûr"),
}


def generate_text(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate ten-word sentences, three per line. About a third of the words are stop words."""
    rng = random.Random(seed)
    stop_words, syllables = map(str.split, _LANGUAGES[lang])

    def generate_word(index: int) -> str:
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(stop_words)
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )
        separator = ".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " "
        return (word if index % 10 else word.capitalize()) + separator

    return "".join(map(generate_word, range(words))).rstrip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text using one of three noise patterns, selected by `seed`."""
    text = generate_text(seed, words)
    return (text if seed % 3 else text.upper()).replace(
        " ", ("!! ", "### ", " || ")[seed % 3]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(spark: SparkSession, rows, clashing: bool = True) -> DataFrame:
    """Build a DataFrame of (id, text[, lang, source]) rows, plus `CONFLICTING_COLUMN_NAMES`."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = (
        F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing
    )
    return spark.createDataFrame(table).coalesce(2).select("*", *conflicting_columns)


def labels(spark: SparkSession, rows) -> DataFrame:
    schema = pa.schema({"doc_id": "int64", "label": "int32"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting unique column names and unchanged conflicting columns."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_random_typo(word: str, rng: random.Random, alphabet: str) -> str:
    """Return `word` with at most one code point inserted, deleted or replaced."""
    index = rng.randrange(len(word) + 1)
    return word[:index] + rng.choice(["", *alphabet]) + word[index + rng.randrange(2) :]
