"""Byte-pair encoding (BPE) and decoding with a given vocabulary that uses end-of-word suffixes.

Results match the `tokenizers` library without added special tokens, truncation or padding.
Each task splits a block of texts into words and applies the merges to all distinct words in one
batch (see `pair_index`).
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from cartload.llm.batches import (
    to_list_array,
    blocks,
    split_balanced_ranges,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from cartload.llm.documents import pack_rows, unpack_rows, text_or_empty
from cartload.llm.pair_index import MergeTable

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Bytes of text per BPE merge batch. Larger batches deduplicate more words but use more memory.
MERGED_BYTES = 8 << 20
_TOKENS_PER_BATCH = 1 << 18

# The normalisation and pre-tokenisation that a supported tokenizer file must specify.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Outside these Latin ranges, Unicode versions and libraries disagree on case mapping,
# normalisation or character class.
_NEEDS_NORMALISATION_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{12F}]"


class Vocabulary:
    """Tokens and merges loaded from a `tokenizers` file, by default from `TOKENIZER_DIR`.

    The file must describe lower-casing, byte-level BPE with an end-of-word suffix.
    """

    def __init__(self, path: str | Path | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported_tokenizer(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends."
            )
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        merges = [
            (vocab[a], vocab[b], vocab[a + b]) for a, b in config["model"]["merges"]
        ]
        self._merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner_ids = np.array(
            [vocab[char] for char in _bytes_to_unicode()], np.int32
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()], np.int32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {id_: token for token, id_ in (vocab | self._special_ids).items()}
        self._tokens = pa.array(
            [id_to_token.get(id_) for id_ in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches of bounded size."""
        words, word_counts = split_words(texts)
        pretokens, pretoken_counts = split_words(self._spaced_pieces(words.dictionary))
        ids_by_pretoken = to_list_array(
            *self._merges.apply(*self._letters(pretokens.dictionary))
        )
        ids_by_word = _concat_lists(ids_by_pretoken, pretokens.indices, pretoken_counts)
        offsets = counts_to_offsets(word_counts)
        for start, stop in split_balanced_ranges(word_counts, _TOKENS_PER_BATCH // 2):
            word_indices = words.indices[offsets[start] : offsets[stop]]
            yield _concat_lists(ids_by_word, word_indices, word_counts[start:stop])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets -= np.searchsorted(
                pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
            )
        return pc.binary_join(to_list_array(tokens.drop_null(), np.diff(offsets)), " ")

    def _spaced_pieces(self, words: pa.Array) -> pa.Array:
        """Normalise each word and split it into space-separated pre-tokens."""
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_regex = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "$^") + ")"
        )
        normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(_PRETOKENIZER_PATTERN), "removed", invert=True
        )

        def pretokenize(word: str) -> Iterator[str]:
            for part in special_regex.split(word):
                if part in self._special_ids:
                    yield part
                else:
                    splits = splitter.pre_tokenize_str(normaliser.normalize_str(part))
                    yield from (pretoken for pretoken, _ in splits)

        needs_fallback = pc.match_substring_regex(
            words, f"{_NEEDS_NORMALISATION_PATTERN}|{special_regex.pattern}"
        )
        fallback = [
            " ".join(pretokenize(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        lowercased = pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        pretokenized = pc.replace_substring_regex(
            lowercased, _PRETOKENIZER_PATTERN, r"\0 "
        )
        return pc.replace_with_mask(
            pretokenized, needs_fallback, pa.array(fallback, pretokenized.type)
        )

    def _letters(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial byte-level ids and the count per pre-token (1 for a special token)."""
        special_indices = pc.index_in(
            pretokens, pa.array(list(self._special_ids), pretokens.type)
        )
        pretokens = pc.if_else(special_indices.is_valid(), "?", pretokens)
        counts = pc.binary_length(pretokens).to_numpy()
        joined = pc.binary_join(
            to_list_array(pretokens, [len(pretokens)]), pa.scalar("", pretokens.type)
        )
        utf8_bytes = np.frombuffer(joined[0].as_py().encode(), np.uint8)
        ids = self._inner_ids[utf8_bytes]
        last_indices = counts_to_offsets(counts)[1:] - 1
        ids[last_indices[counts > 0]] = self._final_ids[
            utf8_bytes[last_indices[counts > 0]]
        ]
        special_ids = np.array(list(self._special_ids.values()), np.int32)
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        ids[last_indices[is_special]] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return ids, counts


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Add a `token_ids` column for each row's full text and, optionally, a `decoded` column.

    No shuffle is needed. Null or blank text produces no ids. Special token strings are encoded as
    those tokens. Long texts are never truncated, duplicate rows are kept, and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in blocks(texts, MERGED_BYTES):
                for ids in vocabulary.encode(block):
                    decoded = (
                        vocabulary.decode(ids)
                        if with_decoded
                        else pa.nulls(len(ids), "utf8")
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, decoded], ["token_ids", "decoded"]
                    )

    encoded_df = pack_rows(
        docs, result=encode_udf(F.make_valid_utf8(text_or_empty()))
    ).select("row", "result.*")
    return unpack_rows(encoded_df, "token_ids", *(["decoded"] if with_decoded else []))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column: the space-separated tokens of `token_ids`, with end-of-word suffixes.

    A null list is treated as empty, and null or unknown ids are skipped. Lists may have any length,
    duplicate rows are kept, and empty input gives empty output. Other columns are preserved unless
    they are named `decoded`.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            counts = ids.value_lengths().fill_null(0).to_numpy()
            for start, stop in split_balanced_ranges(counts, _TOKENS_PER_BATCH):
                yield vocabulary.decode(ids[start:stop])

    return unpack_rows(pack_rows(df, decoded=decode_udf("token_ids")), "decoded")


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them in consecutive groups of `counts`."""
    positions = indices.to_numpy()
    sizes = lists.value_lengths().to_numpy()[positions]
    values = lists.values.to_numpy()[
        concat_ranges(lists.offsets.to_numpy()[positions], sizes)
    ]
    return to_list_array(
        values, np.diff(counts_to_offsets(sizes)[counts_to_offsets(counts)])
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next one from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _is_supported_tokenizer(config: dict) -> bool:
    model = config["model"]
    split, *rest = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and (split.get("pattern"), split.get("invert"))
        == ({"Regex": _PRETOKENIZER_PATTERN}, True)
        and [(step["type"], step["add_prefix_space"]) for step in rest]
        == [("ByteLevel", False)]
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        and config["decoder"] is None
    )
