"""Test document prefiltering and lookup by key on synthetic rows."""

from cartload.llm.documents import (
    BITMAP_BITS,
    document_key,
    lookup_documents,
    prefilter_documents,
)
from tests.llm.corpus import create_corpus_df, records


def test_prefilter_has_no_false_negatives(spark):
    rows = [
        (None, "unnamed"),
        (-1, None),
        (-1, None),
        *((n, "same") for n in range(5_000)),
    ]
    docs = create_corpus_df(spark, rows)
    keys_df = docs.filter("doc_id IS NULL OR doc_id < 500").select(
        document_key().alias("key")
    )
    candidate_ids = [
        row["doc_id"] for row in records(prefilter_documents(docs, keys_df))
    ]
    assert (
        set(candidate_ids) >= {None, *range(-1, 500)} and candidate_ids.count(-1) == 2
    )
    assert len(candidate_ids) < 510
    assert records(prefilter_documents(docs, keys_df.limit(0))) == []


def test_saturated_prefilter_does_not_affect_lookup(spark):
    docs = spark.range(2 * BITMAP_BITS).selectExpr("id AS doc_id", "'' AS text")
    keys_df = docs.filter("doc_id % 2 = 0").select(document_key().alias("key"))
    candidates_df = prefilter_documents(docs, keys_df, bitmaps=1)
    assert candidates_df.count() > 1.5 * BITMAP_BITS
    assert lookup_documents(candidates_df, keys_df).count() == BITMAP_BITS
