"""PartEnum signatures over the characters of a word.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). A multiset of
characters is encoded as a binary vector with one dimension for the first `a`, one for the second
`a`, and so on. An insertion or deletion flips one bit, and a substitution flips two.

The dimensions are *partitioned* at two levels, and the subsets of each partition's parts that two
bit flips could leave unchanged are *enumerated*. Each subset is hashed into a signature, so vectors
within a Hamming distance of two are guaranteed to share a signature.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.llm.documents import bind_once

MAX_HAMMING_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme with `partitions` partitions, each split into `parts` parts.

    More parts produce more signatures and fewer false positives.
    """

    partitions: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.parts <= MAX_HAMMING_DISTANCE // self.partitions:
            raise ValueError(
                "A partition needs more parts than its share of the flips can spoil."
            )

    @property
    def spared_parts(self) -> list[tuple[int, ...]]:
        """The part indices hashed into each signature.

        By the pigeonhole principle, some partition has at most
        `MAX_HAMMING_DISTANCE // partitions` flipped bits.
        """
        subset_size = self.parts - MAX_HAMMING_DISTANCE // self.partitions
        partition_starts = range(0, self.partitions * self.parts, self.parts)
        return [
            subset
            for start in partition_starts
            for subset in combinations(range(start, start + self.parts), subset_size)
        ]

    def signatures(self, word: Column) -> Column:
        """Return an array of the word's signatures, computed in time linear in its length."""

        def hash_subsets(digests: Column) -> Column:
            subsets = enumerate(self.spared_parts)
            return F.array(
                *(
                    F.hash(F.lit(i), *(digests[part] for part in subset))
                    for i, subset in subsets
                )
            )

        return bind_once(
            bind_once(_hash_dimensions(word), self._part_digests), hash_subsets
        )

    def _part_digests(self, dimensions: Column) -> Column:
        total_parts = self.partitions * self.parts

        def compute_digest(part: Column) -> Column:
            part_dimensions = F.filter(
                dimensions,
                lambda dimension: F.pmod(dimension, F.lit(total_parts)) == part,
            )
            return F.aggregate(
                part_dimensions, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            )

        return F.transform(F.sequence(F.lit(0), F.lit(total_parts - 1)), compute_digest)


def _hash_dimensions(word: Column) -> Column:
    """Return a hash of (character, occurrence index) for each set bit in the word's vector."""

    def hash_occurrences(char: Column) -> Column:
        count = F.length(word) - F.length(F.replace(word, char))
        return F.transform(
            F.array_repeat(char, count), lambda _, i: F.xxhash64(char, i)
        )

    return F.flatten(F.transform(F.array_distinct(F.split(word, "")), hash_occurrences))
