"""Test byte-pair encoding against the `tokenizers` library on synthetic and fuzzed text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartload.llm import bpe
from cartload.llm.pair_index import MergeTable
from tests.llm.corpus import create_corpus_df, junk, generate_text, records
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    *("", " \n\t", "it's WE'LL x'd 'tis !'s ''re", "12 3.5 ½ ²x Ⅷ ٣"),
    *("e\u0301 \u0301 \u212b", "ǅ ß ẞ"),
    *(
        "ΟΔΟΣ Σ İstanbul ı",
        "a\u00a0b\u2028c\x85d\x1ce\u200bf\0g",
        "\u3000",
        "漢字かな한글 👩‍👩‍👧",
    ),
    *(
        "a<|endoftext|>b <|startoftext|><|endoftext|>!",
        "<|ENDOFTEXT|> <|endoftext| </w> ?",
    ),
    *(char * count for char in "a!é" for count in range(1, 12)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def test_encode_matches_reference_on_fuzzed_unicode(vocabulary, library):
    rng = random.Random(6)
    code_points = [*range(0x600), *rng.sample(range(0xE000, 0x20000), 3_000)]
    texts = [f"a{chr(code_point)}B {chr(code_point)}" for code_point in code_points]
    alphabet = [*map(chr, range(0x140)), *20 * "  'stelh", "<|endoftext|>"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2_000)]
    actual = [
        ids for batch in vocabulary.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("text", ["", " ", "\u3000", "a", "<|endoftext|>"])
def test_encodes_batch_with_single_short_text(vocabulary, library, text):
    (ids,) = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_dataframe_encode_and_decode_match_reference(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        junk(0),
        generate_text(1, 150_000, "bb"),
        "ha" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    encoded = bpe.encode(create_corpus_df(spark, rows), vocabulary, with_decoded=True)
    actual = records(
        bpe.decode(encoded.withColumnRenamed("decoded", "at_once"), vocabulary)
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected_ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == expected_ids
        assert (
            row["decoded"]
            == row["at_once"]
            == library.decode(expected_ids, skip_special_tokens=False)
        )


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    ids = pa.array([None, [], [None, -1, 0, 10**6, 1]], pa.list_(pa.int32()))
    decoded = bpe.decode(
        spark.createDataFrame(pa.table({"token_ids": ids})), vocabulary
    )
    assert collect_sorted_rows(decoded.coalesce(1), "decoded") == [
        ("",),
        ("",),
        ('! "',),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert records(bpe.encode(create_corpus_df(spark, []), vocabulary)) == []


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        MergeTable(np.array([[3, 0, 4], [0, 1, 3]]))
