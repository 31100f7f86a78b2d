"""Word shingling and half-key generation for tensored MinHash LSH.

Two collections of m half keys yield m * m hash tables, one per pair of left and right half keys,
following Christiani, "Fast Locality-Sensitive Hashing Frameworks" (2019). The number of minhashes
therefore grows only with the square root of the number of tables.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartload.llm.batches import (
    to_list_array,
    update_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

SKETCH_TYPE = "size long, fingerprint binary, halves array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent.
    Each shingle has `words` words. Enough tables are used that a pair exactly at the threshold is
    missed with probability at most `miss_rate`; more similar pairs are far less likely to be
    missed. Each half key combines `half_rows` minhashes.
    """

    percent: int = 80
    words: int = 5
    miss_rate: float = 1e-6
    half_rows: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    @property
    def halves(self) -> int:
        """Number of half keys per side. A pair is missed if all half keys on either side differ."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_rows
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad each text so that one shorter than the shingle size still yields one shingle.
        starts = counts_to_offsets(word_counts + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
            words.indices.to_numpy()
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.words):
            hashes = update_hashes(hashes, padded[shift : shift + len(hashes)])

        sizes = np.maximum(word_counts - self.words + 1, word_counts > 0)
        hashes = hashes[concat_ranges(starts[:-1], sizes)].view(np.int64)
        offsets = counts_to_offsets(sizes)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        is_first_occurrence = np.diff(hashes, prepend=0) != 0
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return to_list_array(
            hashes[is_first_occurrence],
            np.diff(counts_to_offsets(is_first_occurrence)[offsets]),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's `size`, 128-bit `fingerprint`, and left and right `halves`."""
        shingle_sets = self.shingles(texts)
        hashes = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        # The hashes are already random, so an odd multiplier is a sufficient permutation.
        shape = (2 * self.halves, self.half_rows)
        multipliers = np.random.RandomState(0).randint(0, 1 << 32, shape, np.uint32) | 1
        hashes32 = hashes.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        minhashes = np.zeros((len(texts), *shape), np.uint64)
        for half, row in np.ndindex(shape):
            permuted = hashes32 * multipliers[half, row]
            minhashes[sizes > 0, half, row] = np.minimum.reduceat(permuted, starts)
        half_keys = np.arange(shape[0], dtype=np.uint64) << np.uint64(32)
        for row in range(self.half_rows):
            half_keys = update_hashes(half_keys, minhashes[:, :, row])
        half_keys = to_list_array(
            half_keys.view(np.int64).ravel(), np.full(len(texts), shape[0])
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(fingerprints), half_keys],
            ["size", "fingerprint", "halves"],
        )
