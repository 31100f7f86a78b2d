"""Vectorised application of byte-pair encoding (BPE) merges, using an index of pair positions."""

import heapq

import numpy as np

from cartload.llm.batches import counts_to_offsets, concat_ranges

# Sentinel that separates words and replaces a symbol that was merged into its left neighbour.
_GAP = -1


class MergeTable:
    """BPE merges ordered by rank. Each row holds the left, right and merged token IDs."""

    def __init__(self, table: np.ndarray):
        ranks = np.arange(len(table))
        rank_by_token = np.full(table.max(initial=0) + 1, -1)
        rank_by_token[table[:, 2]] = ranks
        is_ordered = (rank_by_token[table[:, :2]] < ranks[:, None]).all()
        if not is_ordered or (rank_by_token[table[:, 2]] != ranks).any():
            raise ValueError("Each merge must make a new token out of earlier ones.")
        self._table = table
        pair_codes = _encode_pairs(table[:, 0], table[:, 1])
        self._ranks = np.argsort(pair_codes).astype(np.int32)
        self._codes = np.append(pair_codes[self._ranks], np.iinfo(np.int64).max)

    def apply(
        self, symbol_ids: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to a batch of words and return the tokens and per-word token counts.

        The index maps each rank to all positions of its pair. Each step merges every occurrence of
        the lowest pending rank and reindexes only the adjacent pairs. Entries invalidated by a
        merge are discarded lazily when their rank is popped from the heap.
        """
        starts = counts_to_offsets(word_lengths + 1) + 1
        symbols = np.full(starts[-1], _GAP, np.int32)
        symbols[concat_ranges(starts[:-1], word_lengths)] = symbol_ids
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        index: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            pair_codes = _encode_pairs(symbols[positions], symbols[next_pos[positions]])
            for rank, group in self._by_rank(pair_codes, positions):
                if rank not in index:
                    heapq.heappush(rank_heap, rank)
                index.setdefault(rank, []).append(group)

        index_pairs(np.flatnonzero(symbols != _GAP))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._table[rank].tolist()
            left_pos = np.concatenate(index.pop(rank))
            left_pos = left_pos[
                (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
            ]
            if not len(left_pos):
                continue
            if left == right:
                left_pos = _drop_overlapping_pairs(np.sort(left_pos), next_pos)
            right_pos = next_pos[left_pos]
            symbols[left_pos], symbols[right_pos] = merged, _GAP
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            predecessors = prev_pos[left_pos]
            index_pairs(
                np.concatenate(
                    [predecessors[symbols[predecessors] != merged], left_pos]
                )
            )
        remaining = np.flatnonzero(symbols != _GAP)
        return symbols[remaining], np.diff(np.searchsorted(remaining, starts))

    def _by_rank(
        self, pair_codes: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Group pair positions by merge rank, skipping pairs that are not in the merge table."""
        code_indices = self._codes.searchsorted(pair_codes)
        (matched,) = (self._codes[code_indices] == pair_codes).nonzero()
        if not len(matched):
            return []
        ranks = self._ranks[code_indices[matched]]
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[matched[order]]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        groups = zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(ranks)]
        )
        return [(rank, positions[start:stop]) for rank, start, stop in groups]


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair from the left in each run of a repeated symbol, where pairs overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
