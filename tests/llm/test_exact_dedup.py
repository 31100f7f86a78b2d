"""Test block-based exact deduplication against direct comparison of synthetic texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartload.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from tests.llm.corpus import create_corpus_df, records


def assert_matches_brute_force(spark, rows, block_bytes: int) -> None:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        min_id = min(set(ids) - {None}, default=None)
        expected.update((doc_id, min_id, len(ids), doc_id == min_id) for doc_id in ids)
    actual = records(mark_exact_copies(create_corpus_df(spark, rows), block_bytes))
    columns = ("doc_id", "keep_id", "group_size", "kept")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == expected


def test_texts_with_few_distinct_blocks(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(9))) for _ in range(600)]
    texts += [
        "ab" * count + suffix
        for count in range(8)
        for suffix in ("", "a", "\0", "\u00a0")
    ]
    texts += [None, "", " ", "\t\v\f\r", *200 * ["hot\ttext"], *100 * ["hot  text"]]
    edge_case_rows = [
        (None, "ab"),
        (None, "only"),
        (-1, "again"),
        (-1, "again"),
        (-1, "other"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows], block_bytes=2
    )


def test_blocks_with_colliding_hashes_stay_distinct(spark):
    block = F.lpad(F.hex(F.xxhash64("id")), 16, "0")
    by_hash = spark.range(300_000).groupBy(F.hash(block.cast("binary")))
    rare, frequent = (
        by_hash.agg(F.collect_list(block).alias("all")).filter("size(all) > 1").take(2)
    )
    rows = enumerate([*rare.all, *100 * frequent.all])
    assert_matches_brute_force(spark, list(rows), block_bytes=16)


def test_keeps_one_row_per_group_including_long_texts(spark):
    long_text = "word " * 500_000
    rows = [
        (3, long_text),
        (2, long_text),
        (2, long_text),
        (1, long_text + "!"),
        (5, None),
        (4, ""),
    ]
    deduplicated = records(drop_exact_duplicates(create_corpus_df(spark, rows)))
    assert sorted(row["doc_id"] for row in deduplicated) == [1, 2, 4]


def test_empty_input(spark):
    assert records(mark_exact_copies(create_corpus_df(spark, []))) == []
