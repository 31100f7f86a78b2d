"""Vectorised NumPy text processing inside Spark tasks, in blocks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of whole texts, none of which may be null."""

    @F.arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, blocks(texts))

    return map_blocks(F.make_valid_utf8(text))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield evenly sized slices of whole texts, each smaller than `max_bytes` plus one text."""
    for start, stop in split_balanced_ranges(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[start:stop]


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges of similar total size, as few as `limit` allows."""
    offsets = counts_to_offsets(sizes + 1)
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // limit + 2)
    boundaries = np.unique(np.searchsorted(offsets, target_offsets)).tolist()
    return zip(boundaries, boundaries[1:])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    is_word = (
        pc.binary_length(words.dictionary).to_numpy()[words.indices.to_numpy()] > 0
    )
    offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
    empty_counts = np.diff(np.searchsorted(np.flatnonzero(~is_word), offsets))
    return words.filter(is_word), np.diff(offsets) - empty_counts


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points and the character count of each text."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, strings), np.int64, len(strings))


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with the next value of its sequence."""
    mixed = (hashes + values) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
