"""Test the pipeline end to end on a synthetic corpus with injected defects and edge cases."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartload.session import materialize, get_shared_folder
from tests.llm.corpus import create_corpus_df, junk, generate_text, records, split_words

BANNER = "Ka lo banner mi nu."


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(n, generate_text(n), "aa", "abc"[n % 3]) for n in range(60)]
    with_banner = [(n, f"{BANNER}\n{text}", *rest) for n, text, *rest in clean[:20]]
    long_row = (60, generate_text(60, 20_000), None, None)
    null_id_row = (None, generate_text(61), "aa", "a")
    near_duplicates = [
        (70, generate_text(30) + " more", "aa", "a"),
        (71, generate_text(5), "aa", "b"),
        clean[40],
    ]
    low_quality = [
        (80, junk(0), "aa"),
        (81, junk(1), "aa"),
        (82, None),
        (83, ""),
        (84, generate_text(84, 9)),
    ]
    rows = [
        *with_banner,
        *clean[20:],
        long_row,
        null_id_row,
        *near_duplicates,
        *low_quality,
    ]
    conflicting_columns = dict.fromkeys(
        ("kept", "n_lines", "n_words", "epoch"), F.lit("own")
    )
    docs = create_corpus_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **conflicting_columns}
    )

    outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = records(docs)

    def count_documents(stage_name: str) -> Counter:
        assert all(row["n_chars"] == len(row["text"]) for row in outputs[stage_name])
        return Counter((row["doc_id"], row["text"]) for row in outputs[stage_name])

    assert count_documents("quality_rules") == Counter(
        row[:2] for row in rows if row not in low_quality
    )
    distinct = Counter(row[:2] for row in (*clean, long_row, null_id_row))
    assert count_documents("line_dedup") == distinct + Counter(
        row[:2] for row in near_duplicates
    )
    assert count_documents("near_dedup") == distinct

    # Of 27,320 words, "a" is capped at three epochs of its 2,520, and the rest is split 2 : 1 : 5.
    word_counts = Counter()
    for row in outputs["source_mixing"]:
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == {"a": 7_560, "b": 4_940, "c": 2_470, None: 12_350}
    encoded = outputs["bpe_encoding"]
    assert len(encoded) == count_documents("source_mixing").total()
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded)


@pytest.mark.parametrize(
    "stage, column, expected",
    [
        ("quality_rules", "text", []),
        ("line_dedup", "text", ["", "", " \n", "a", "a"]),
        ("near_dedup", "text", [None, "", " \n", "a"]),
        ("source_mixing", "text", ["a", "a"]),
        ("bpe_encoding", "n_tokens", [0, 0, 0, 1, 1]),
    ],
)
def test_each_stage_handles_null_blank_and_duplicate_texts(
    spark, stage, column, expected
):
    docs = create_corpus_df(
        spark, [(1, None), (2, ""), (None, " \n"), (3, "a"), (3, "a")]
    )
    actual = records(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""))
    assert Counter(row[column] for row in actual) == Counter(expected)


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_results(
    spark, tmp_path
):
    create_corpus_df(spark, [], clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    existing_paths = set(Path(get_shared_folder(spark)).glob("*/step-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert (
        len(set(Path(get_shared_folder(spark)).glob("*/step-*")) - existing_paths) == 1
    )
