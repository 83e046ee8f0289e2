"""Links between sets of one group, found by walking a signature tree against itself.

Every hash of a set turns on one bit of its bitmap. A bit that ``x`` has and ``y``
lacks proves a member of ``x`` outside ``y``, so the overlap is at most the size of
``x`` less the number of such bits. Nodes keep the OR and the AND of the bitmaps
below them and the range of sizes, which carries this bound over to pairs of nodes.

Only components matter, so pairs that known links connect already are dropped, whole
nodes at a time. The walk goes depth first in steps of bounded size: links found early
spare later pairs, and memory doesn't grow with the number of similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PERCENT = 75
_WORDS = 16
_FANOUT = 8
_STEP_PAIRS = 8192
_FIRST_SETS = 64


@dataclass(frozen=True)
class _Level:
    any_bits: np.ndarray
    all_bits: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def above(self) -> _Level:
        at = np.arange(0, len(self.least), _FANOUT)
        return _Level(np.bitwise_or.reduceat(self.any_bits, at), np.bitwise_and.reduceat(self.all_bits, at), np.minimum.reduceat(self.least, at), np.maximum.reduceat(self.most, at))

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some pair below nodes ``a`` and ``b`` can reach the threshold."""
        miss_a = np.bitwise_count(self.all_bits[a] & ~self.any_bits[b]).sum(1, dtype=np.int64)
        miss_b = np.bitwise_count(self.all_bits[b] & ~self.any_bits[a]).sum(1, dtype=np.int64)
        overlap = np.minimum(np.minimum(self.most[a] - miss_a, self.most[b] - miss_b), np.minimum(self.most[a], self.most[b]))
        return (100 + PERCENT) * overlap >= PERCENT * (self.least[a] + self.least[b])


def _bitmaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    bits = np.zeros((n, _WORDS * 64), bool)
    bits[owner, (values >> np.uint64(20)) % np.uint64(_WORDS * 64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class _Components:
    """Sets end to end, the links found between them, and the components these make."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        _, self.ids = np.unique(values, return_inverse=True)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.marked = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self.label = np.arange(len(sizes))
        self.links: list[tuple[int, int]] = []

    def compare(self, x: int, near: np.ndarray) -> None:
        """Link ``x`` with each component that has a similar set in ``near``."""
        own, count = self.ids[self.starts[x] : self.starts[x] + self.sizes[x]], _FIRST_SETS
        self.marked[own] = 1
        while len(near := near[self.label[near] != self.label[x]]):
            part, near = near[:count], near[count:]
            length = self.sizes[part]
            at = np.cumsum(length) - length
            members = self.ids[np.arange(length.sum()) - np.repeat(at - self.starts[part], length)]
            overlap = np.add.reduceat(self.marked[members], at)
            self._link(x, part[100 * overlap >= PERCENT * (self.sizes[x] + length - overlap)])
            count *= _FANOUT
        self.marked[own] = 0

    def _link(self, x: int, similar: np.ndarray) -> None:
        if len(similar):
            labels, first = np.unique(self.label[similar], return_index=True)
            self.links += [(x, y) for y in similar[first].tolist()]
            joined = np.arange(len(self.label))
            joined[labels] = joined[self.label[x]] = min(labels[0], self.label[x])
            self.label = joined[self.label]


def _common(values: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each level the value that all leaves below a node have, or -1."""
    out = [values]
    while len(out) < depth:
        at = np.arange(0, len(out[-1]), _FANOUT)
        low = np.minimum.reduceat(out[-1], at)
        out.append(np.where(low == np.maximum.reduceat(out[-1], at), low, -1))
    return out


def _candidates(levels: list[_Level], known: _Components, side: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``a < b`` of leaves that neither a bound nor links known by then exclude."""
    sides = _common(side, len(levels)) if side is not None else None
    label, labels = known.label, _common(known.label, len(levels))
    root, steps = np.zeros(1, np.int64), np.arange(_FANOUT)
    waiting = [(len(levels) - 1, root, root)]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > _STEP_PAIRS:
            waiting.append((depth, a[_STEP_PAIRS:], b[_STEP_PAIRS:]))
            a, b = a[:_STEP_PAIRS], b[:_STEP_PAIRS]
        if label is not known.label:
            label, labels = known.label, _common(known.label, len(levels))
        for common in (labels, sides) if sides else (labels,):
            apart = (common[depth][a] != common[depth][b]) | (common[depth][a] < 0)
            a, b = a[apart], b[apart]
        kept = levels[depth].may_link(a, b)
        a, b = a[kept], b[kept]
        if not len(a):
            continue
        if not depth:
            yield a, b
            continue
        a = np.repeat(a[:, None] * _FANOUT + steps, _FANOUT, axis=1).ravel()
        b = np.tile(b[:, None] * _FANOUT + steps, (1, _FANOUT)).ravel()
        real = (a <= b if depth > 1 else a < b) & (b < len(levels[depth - 1].least))
        waiting.append((depth - 1, a[real], b[real]))


def link_sets(sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of positions whose links connect all sets that any chain of links connects.

    With ``side`` only pairs of sets on different sides are compared. The first set is
    compared with all others at once, and then one that is similar to it: in a group of
    near copies this leaves little to search.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], sizes, np.zeros(len(sets)) if side is None else side))
    sizes = sizes[order]
    side = None if side is None else side[order]
    values = np.concatenate([sets[i] for i in order])
    known, hub = _Components(values, sizes), int(np.argmin(order))
    for _ in range(2):
        known.compare(hub, np.arange(len(sizes)) if side is None else np.flatnonzero(side != side[hub]))
        hub = known.links[0][1] if known.links else hub
    if len(sizes) > 2 and known.label.any():
        bits = _bitmaps(values, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        levels = [_Level(bits, bits, sizes, sizes)]
        while len(levels[-1].least) > 1:
            levels.append(levels[-1].above())
        for a, b in _candidates(levels, known, side):
            by_first = np.argsort(a, kind="stable")
            a, b = a[by_first], b[by_first]
            first, at = np.unique(a, return_index=True)
            for x, near in zip(first.tolist(), np.split(b, at[1:]), strict=True):
                known.compare(x, near)
    return [(int(order[x]), int(order[y])) for x, y in known.links]
