"""Words of whole Arrow text columns as NumPy arrays, without a Python loop per word.

A text column is one byte buffer plus offsets. Words are found from the bytes'
classes and hashed to 64 bits by a wrapping polynomial, so all later steps
(shingles, windows, fingerprints) are array operations on those hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

SPACE_BYTES = (0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, 2 * _SLICE), _powers(_ODD_INVERSE, 2 * _SLICE)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the byte that each one counts as."""

    in_word: np.ndarray
    folded: np.ndarray

    @classmethod
    def spaced(cls, lower: bool) -> WordRule:
        """Words between ASCII white space; ``lower`` folds A-Z."""
        in_word = np.ones(256, bool)
        in_word[list(SPACE_BYTES)] = False
        return cls(in_word, _fold(lower))

    @classmethod
    def alphanumeric(cls) -> WordRule:
        """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
        in_word = np.zeros(256, bool)
        in_word[0x30:0x3A] = in_word[0x41:0x5B] = in_word[0x61:0x7B] = in_word[0x80:] = True
        return cls(in_word, _fold(True))


def _fold(lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    if lower:
        table[65:91] += np.uint64(32)
    return mix((table + np.uint64(1)) * _STEP)


@dataclass(frozen=True)
class Words:
    """All words of some texts in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4 * _SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``max_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    _, at = text_buffers(batch.column(text))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find and hash every word; a word never crosses the border of two texts."""
    inside = rule.in_word[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        border = offsets[(offsets > 0) & (offsets < len(data))]
        after = inside[:-1].copy()
        after[border - 1] = False
        first[1:] &= ~after
        before = inside[1:].copy()
        before[border - 1] = False
        last[:-1] &= ~before
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    word = 0
    while word < len(start):
        base = start[word]
        stop = max(word + 1, int(np.searchsorted(end, base + _SLICE, "right")))
        size = int(end[stop - 1] - base)
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_ODD, size), _powers(_ODD_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(rule.folded[data[base : base + size]] * up[:size], out=sums[1:])
        a, b = start[word:stop] - base, end[word:stop] - base
        hashes[word:stop] = mix((sums[b] - sums[a]) * down[a])
        word = stop
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values; one result for each start that has room."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if size <= 12:
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out = (out + hashes[i : i + n]) * _ODD
        return mix(out)
    out = np.empty(n, np.uint64)
    for at in range(0, n, _SLICE):
        part = hashes[at : min(at + _SLICE, n) + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_ODD, len(part)), out=sums[1:])
        m = len(part) - size + 1
        out[at : at + m] = mix((sums[size:] - sums[:m]) * _powers(_ODD_INVERSE, m))
    return out


def window_rows(words: Words, size: int) -> np.ndarray:
    """Which window starts lie, with their whole window, inside one text."""
    owner = words.owners()
    return np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :]) if len(owner) >= size else np.empty(0, np.int64)


def covered(n: int, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Mark the positions below ``n`` that lie in any run ``[start, start + size)``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + sizes, n), -1)
    return np.cumsum(change[:-1]) > 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Leftmost position of the smallest value in each window of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best[:n]


def text_keys(words: Words) -> np.ndarray:
    """One hash for each text's sequence of words."""
    position = np.arange(len(words.hashes)) - words.bounds[words.owners()]
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mix(words.hashes + position.astype(np.uint64)), out=sums[1:])
    return mix(np.diff(sums[words.bounds]) + words.counts().astype(np.uint64))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a column of longs."""
    return pa.array(values.view(np.int64))
