"""Bin packing of many pieces from the counts of their lengths alone.

Lengths are whole numbers up to the capacity, so the plan's size doesn't depend on
how many pieces there are. Large pieces are sorted and cut into groups of equal
count, and each group is rounded up to its largest length (linear grouping).
Sequences are then filled with the few rounded lengths: the largest one left is
completed by the fullest combination of the others, as often as counts allow. Real
lengths replace the rounded ones, and small pieces go, largest first, where they
fit best.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _fullest(room: int, left: dict[int, int]) -> list[int]:
    """Lengths, by their counts in ``left``, that fill ``room`` as far as possible."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for size in sorted(left, reverse=True):
        if size > room:
            continue
        count, part = min(left[size], room // size), 1
        while count:
            take = min(part, count)
            grown = reach | (reach << (take * size)) & mask
            if grown != reach:
                steps.append((size, take, reach))
                reach = grown
            count, part = count - take, part * 2
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, []
    for size, take, before in reversed(steps):
        if not before >> at & 1:
            at -= take * size
            chosen += [size] * take
    return chosen


class _Lengths:
    """Real lengths of one rounded group, largest first, handed out in runs."""

    def __init__(self) -> None:
        self.runs: list[list[int]] = []

    def take(self, most: int) -> tuple[int, int]:
        size, count = self.runs[-1]
        used = min(most, count)
        self.runs[-1][1] -= used
        if used == count:
            self.runs.pop()
        return size, used


def _group(counts: dict[int, int], groups: int) -> tuple[dict[int, int], dict[int, _Lengths]]:
    """Round lengths up within groups of equal count."""
    per_group = -(-sum(counts.values()) // groups)
    rounded: dict[int, int] = Counter()
    real: dict[int, _Lengths] = {}
    top, room = 0, 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if not room:
                top, room = size, per_group
            used = min(left, room)
            rounded[top] += used
            real.setdefault(top, _Lengths()).runs.insert(0, [size, used])
            left, room = left - used, room - used
    return dict(rounded), real


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 256, small: int | None = None) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which lengths, as pairs ``(times, lengths)``."""
    small = capacity // 8 if small is None else small
    left, real = _group({s: c for s, c in counts.items() if s > small and c}, groups)
    open_at: list[list[list]] = [[] for _ in range(capacity + 1)]
    while left:
        top = max(left)
        rest = left | {top: left[top] - 1}
        chosen = Counter([top, *_fullest(capacity - top, {s: c for s, c in rest.items() if c})])
        times = min(left[s] // n for s, n in chosen.items())
        left = {s: c - times * chosen[s] for s, c in left.items() if c > times * chosen[s]}
        slots = [[s, 0, 0] for s in chosen.elements()]
        while times:
            for slot in slots:
                if not slot[2]:
                    slot[1], slot[2] = real[slot[0]].take(times)
            run = min(slot[2] for slot in slots)
            lengths = [slot[1] for slot in slots]
            open_at[capacity - sum(lengths)].append([run, lengths])
            for slot in slots:
                slot[2] -= run
            times -= run
    for size in sorted((s for s, c in counts.items() if s <= small and c), reverse=True):
        count = counts[size]
        while count:
            room = next((r for r in range(size, capacity + 1) if open_at[r]), None)
            times, lengths = open_at[room].pop() if room is not None else (-(-count // (capacity // size)), [])
            room = capacity if room is None else room
            each = min(room // size, count)
            filled = min(times, count // each)
            open_at[room - each * size].append([filled, lengths + [size] * each])
            if times > filled:
                open_at[room].append([times - filled, lengths])
            count -= filled * each
    return [(times, lengths) for level in open_at for times, lengths in level if lengths]


def placements(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Where the pieces of each length go, by their rank among pieces of that length.

    Columns: length, first rank, number of ranks, first sequence, offset. Rows are
    sorted by length and first rank.
    """
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for size in lengths:
            rows.append((size, ranks[size], times, sequence, offset))
            ranks[size] += times
            offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)
