"""FM-index over word sequences, searched backwards for many patterns at once.

The Burrows-Wheeler transform of all sequences is held in a wavelet matrix: one bit
vector for each bit of a symbol, with counts for each 64 bits. One step of backward
search narrows the suffix interval of every pattern by one word to the left.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in lexicographic order, and ranks by their first ``depth`` symbols.

    ``depth`` is a power of two. Ranks double the compared length in each round.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    rank, n, length = rank.astype(np.int64), len(symbols), 1
    kept = rank if depth == 1 else None
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        changed = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(changed)))
        length *= 2
        if length == depth:
            kept = rank
        if length >= n or (changed.all() and (depth is None or length >= depth)):
            return order, rank if kept is None else kept


class WaveletMatrix:
    """Counts of a symbol before a position, for arrays of symbols and positions."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(int(symbols.max(initial=0)).bit_length(), 1)
        self.bits, self.counts, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            one = symbols >> level & 1 > 0
            padded = np.zeros(-(-(len(one) + 1) // 64) * 64, bool)
            padded[: len(one)] = one
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.bits.append(words)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))
            self.zeros.append(int(len(one) - one.sum()))
            symbols = np.concatenate((symbols[~one], symbols[one]))
        self.first = self._follow(np.arange(1 << self.levels), np.zeros(1 << self.levels, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, words, counts, zeros in zip(range(self.levels - 1, -1, -1), self.bits, self.counts, self.zeros, strict=True):
            block, low = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(words[block] & ((np.uint64(1) << low) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbols, at) - self.first[symbols]


class WindowIndex:
    """FM-index that tells the smallest owner of each window of ``size`` words."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, size: int):
        self.size, self.lengths = size, np.array([len(s) for s in sequences])
        total, m = int(self.lengths.sum()), len(sequences)
        ends = np.cumsum(self.lengths + 1) - 1
        self.starts = ends - self.lengths
        is_word = np.ones(total + m, bool)
        is_word[ends] = False
        _, words = np.unique(np.concatenate(sequences), return_inverse=True)
        self.text = np.zeros(total + m, np.int64)
        self.text[is_word] = words + 1
        unique = self.text + m - 1
        unique[ends] = np.arange(m)
        depth = 1 << (size.bit_length() - 1)
        order, rank = suffix_order(unique, depth)
        self.wavelet = WaveletMatrix(self.text[order - 1])
        self.before = np.concatenate(([0], np.cumsum(np.bincount(self.text))))
        owner = np.repeat(owners, self.lengths + 1)[order]
        self.narrow = self._equal_prefixes(order, rank, size, depth)
        self.wide = self._equal_prefixes(order, rank, size - 1, depth)
        self.least = np.minimum.reduceat(owner, self.narrow[0])

    @staticmethod
    def _equal_prefixes(order: np.ndarray, rank: np.ndarray, length: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Borders of the suffix intervals with equal first ``length`` words, and each suffix's interval."""
        tail = np.minimum(order + length - depth, len(order) - 1)
        changed = (rank[order[1:]] != rank[order[:-1]]) | (rank[tail[1:]] != rank[tail[:-1]])
        begin = np.concatenate(([0], np.flatnonzero(changed) + 1))
        return np.append(begin, len(order))[:-1], np.concatenate(([0], np.cumsum(changed)))

    def first_owners(self) -> list[np.ndarray]:
        """For each sequence, the smallest owner of each of its windows.

        All sequences are read from right to left together. When a match is as long
        as a window, its last word is dropped before the next one is added.
        """
        n = len(self.text)
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), n)
        order = np.argsort(-self.lengths, kind="stable")
        starts, lengths = self.starts[order], self.lengths[order]
        out = np.zeros(n, np.int64)
        borders = np.append(self.wide[0], n)
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -step, "left"))
            at = starts[:live] + lengths[:live] - 1 - step
            symbol = self.text[at]
            if step >= self.size:
                group = self.wide[1][low[:live]]
                low[:live], high[:live] = borders[group], borders[group + 1]
            low[:live] = self.before[symbol] + self.wavelet.rank(symbol, low[:live])
            high[:live] = self.before[symbol] + self.wavelet.rank(symbol, high[:live])
            if step >= self.size - 1:
                out[at] = self.least[self.narrow[1][low[:live]]]
        return [out[s : s + n - self.size + 1] for s, n in zip(self.starts, self.lengths, strict=True)]
