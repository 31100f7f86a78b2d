"""Test that output columns overwrite input columns of the same name without affecting results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.llm import bpe
from cartload.llm.exact_dedup import mark_exact_copies
from cartload.llm.line_dedup import drop_common_lines
from cartload.llm.near_dedup import mark_near_copies
from cartload.llm.quality_crf import LineCrf, score_quality
from cartload.llm.quality_rules import judge_corpus
from cartload.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import create_corpus_df, generate_text, records

OPERATORS = {
    "quality": lambda docs: score_quality(docs, LineCrf(np.full((14, 3), 0.1), 1.0)),
    "toxicity": lambda docs: score_toxicity(
        docs, ToxicityModel(np.arange(9), np.ones(9), -1.0)
    ),
    "tokens": lambda docs: bpe.encode(docs, bpe.Vocabulary(), with_decoded=True),
    "lines": drop_common_lines,
    "exact": mark_exact_copies,
    "near": mark_near_copies,
    "rules": judge_corpus,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_columns_overwrite_conflicting_input_columns(spark, name):
    docs = create_corpus_df(
        spark, [(1, generate_text(1)), (2, generate_text(1)), (3, None)]
    )
    expected_df = OPERATORS[name](docs)
    stale_columns = {
        column.upper(): F.lit("stale")
        for column in {*expected_df.columns} - {*docs.columns}
    }
    actual_df = OPERATORS[name](docs.withColumns(stale_columns))
    expected, actual = (
        {row["doc_id"]: row for row in records(df)} for df in (expected_df, actual_df)
    )
    assert stale_columns and expected == actual
