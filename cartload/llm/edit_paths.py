"""Find minimum-cost paths through a small automaton, breaking ties lexicographically by label.

The dynamic program never copies candidate paths. Each path is a single node that points to the
prefix it extends, so common prefixes are shared. Ties are broken at the first label where two
paths differ, found in logarithmic time by binary search over their ancestors' rolling hashes.
"""

from collections.abc import Iterable
from typing import NamedTuple

MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Transition(NamedTuple):
    """A state transition. Within a step, those with the same `origin` must differ in `label`."""

    origin: int
    target: int
    cost: int
    label: int


class Path:
    """A linked list of transitions, ending in `move`. `ancestors[k]` is 2**k transitions shorter."""

    __slots__ = ("move", "cost", "digest", "ancestors")

    def __init__(
        self, prefix: "Path | None" = None, transition: Transition | None = None
    ):
        self.move = transition
        self.cost = 0
        self.digest = 0
        self.ancestors = []
        if prefix:
            self.cost = prefix.cost + transition.cost
            self.digest = (prefix.digest * _HASH_BASE + transition.label + 1) % MODULUS
            self.ancestors.append(prefix)
            while (level := len(self.ancestors) - 1) < len(
                self.ancestors[-1].ancestors
            ):
                self.ancestors.append(self.ancestors[-1].ancestors[level])

    def moves(self) -> list[Transition]:
        path, transitions = self, []
        while path.move:
            transitions.append(path.move)
            path = path.ancestors[0]
        return transitions[::-1]

    def precedes(self, other: "Path") -> bool:
        """Return whether this path sorts by label before another with the same length and start."""
        left, right = self, other
        for level in reversed(range(len(self.ancestors))):
            if level < len(left.ancestors):
                prefixes = left.ancestors[level], right.ancestors[level]
                if not _have_same_labels(*prefixes):
                    left, right = prefixes
        return left.move.label < right.move.label


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, Path]:
    """Return the best path to each state reachable from `start`, taking one transition per step."""
    best_paths = {start: Path()}
    for transitions in steps:
        next_paths: dict[int, Path] = {}
        for transition in transitions:
            prefix = best_paths.get(transition.origin)
            current_best = next_paths.get(transition.target)
            if prefix and not (
                current_best and current_best.cost < prefix.cost + transition.cost
            ):
                path = Path(prefix, transition)
                if (
                    not current_best
                    or path.cost < current_best.cost
                    or path.precedes(current_best)
                ):
                    next_paths[transition.target] = path
        best_paths = next_paths
    return best_paths


def _have_same_labels(first: Path, second: Path) -> bool:
    """Compare hashes, then rule out a collision by checking labels back to the common ancestor."""
    if first.digest != second.digest:
        return False
    while first is not second:
        if first.move.label != second.move.label:
            return False
        first = first.ancestors[0]
        second = second.ancestors[0]
    return True
