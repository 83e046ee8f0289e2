"""Token ids of whole texts, encoding each distinct word of a batch only once.

Neither kind of tokenizer below lets a token cross the border between a character
and a following single space or newline, so a text's ids are its words' ids in a
row. Ids of words come from a bounded memo that lasts as long as the worker. Texts
with any other white space are encoded whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from contactml.llm.word_arrays import WordRule, split_words, text_buffers

_MEMO_WORDS, _KNOWN_UNITS = 50_000, 2_000_000
_MARKS = ".,;:!?"
_BREAKS = np.ones(256, bool)
_BREAKS[[10, 32]] = False


def _byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


class _Memo(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of ``prefix + word``."""

    def __init__(self, encoder: TextEncoder, prefix: str):
        super().__init__()
        self.encoder, self.prefix = encoder, prefix

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if len(core) < len(word) and core and core[-1].lower()[-1].isalnum():
            return self[core] + self.encoder.bare[word[len(core) :]]
        if len(self) >= _MEMO_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoder.ids(self.prefix, word), "<u4").tobytes()
        return ids


class _Units:
    """Ids of known units, found by the units' sorted hashes without a Python loop."""

    def __init__(self) -> None:
        self.keys, self.slot = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.begin, self.size, self.odd = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        self.pool = np.empty(0, np.uint32)

    def look_up(self, units: np.ndarray, encode: Callable) -> tuple[np.ndarray, ...]:
        """Begin and size in the pool, edge flag, and the pool, for sorted distinct hashes."""
        if len(self.keys) > _KNOWN_UNITS:
            self.__init__()
        at = np.searchsorted(self.keys, units)
        new = np.ones(len(units), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != units[inside]
        if new.any():
            found, odd = encode(np.flatnonzero(new))
            size = np.array([len(x) // 4 for x in found], np.int64)
            slots = len(self.size) + np.arange(len(size))
            self.begin = np.concatenate((self.begin, len(self.pool) + np.cumsum(size) - size))
            self.size, self.odd = np.concatenate((self.size, size)), np.concatenate((self.odd, odd))
            self.pool = np.concatenate((self.pool, np.frombuffer(b"".join(found), "<u4")))
            self.keys, self.slot = np.insert(self.keys, at[new], units[new]), np.insert(self.slot, at[new], slots)
            at = np.searchsorted(self.keys, units)
        slot = self.slot[at]
        return self.begin[slot], self.size[slot], self.odd[slot], self.pool


class TextEncoder:
    """Ids of texts by the ``tokenizers`` library, equal to those of its ``encode``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Texts that hold one of these are encoded whole, as it may swallow or split what stands beside it.
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.drops_spaces = self.whole("a b\nc") == self.whole("a  b c")
        self.folds_case = self.whole("A") == self.whole("a")
        self.by_model = False
        self.by_model = all(self._letters(p + w) == self.whole(p + w) for p in (("",) if self.drops_spaces else ("", " ")) for w in ("a", "word", "é", "straße", "слово", "漢字"))
        self.bare = _Memo(self, "")
        self.spaced = self.bare if self.drops_spaces else _Memo(self, " ")
        self.newline = np.array(self.whole("\n"), "<u4").tobytes()
        self.known = _Units()
        self.rule = WordRule(_BREAKS, WordRule.spaced(lower=self.folds_case).folded)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_ALPHABET))]

    def ids(self, prefix: str, word: str) -> list[int]:
        """Ids of one word; letters alone are one unit, which needs only the model."""
        if self.by_model and word.isalpha() and (not self.folds_case or word.islower() and unicodedata.is_normalized("NFC", word)):
            return self._letters(prefix + word)
        return self.whole(prefix + word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the bounds of each text; null is empty."""
        data, at = text_buffers(texts)
        words = split_words(data, at, self.rule)
        owner, counts = words.owners(), words.counts()
        before = np.where(words.start > at[owner], data[words.start - 1], 0) if len(owner) else np.empty(0, np.uint8)
        keys = words.hashes if self.drops_spaces else words.hashes ^ before.astype(np.uint64)
        units, first, unit = np.unique(keys, return_index=True, return_inverse=True)
        begin, size, odd, pool = self.known.look_up(units, lambda new: self._encode_units(data, words.start[first[new]], words.end[first[new]], before[first[new]]))
        sizes = size[unit]
        ends = np.cumsum(sizes)
        ids = pool[np.arange(int(sizes.sum())) + np.repeat(begin[unit] - (ends - sizes), sizes)]
        bounds = np.concatenate(([0], ends))[words.bounds]
        uneven = np.diff(at) != np.bincount(owner, weights=words.end - words.start, minlength=len(counts)) + np.maximum(counts - 1, 0)
        uneven |= np.bincount(owner, weights=odd[unit], minlength=len(counts)) > 0
        edge = counts > 0
        uneven[edge] |= (words.start[words.bounds[:-1][edge]] != at[:-1][edge]) | (words.end[words.bounds[1:][edge] - 1] != at[1:][edge])
        return self._replace(texts, ids, bounds, np.flatnonzero(uneven)) if uneven.any() else (ids, bounds)

    def _encode_units(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> tuple[list[bytes], list[bool]]:
        """Ids of words with the space or newline before them, and which words have white space at an edge or a special token."""
        raw, found, odd = data.tobytes(), [], []
        for a, b, kind in zip(start.tolist(), end.tolist(), before.tolist(), strict=True):
            word = (raw[a:b].lower() if self.folds_case else raw[a:b]).decode()
            odd.append(word[0].isspace() or word[-1].isspace() or any(t in word.lower() for t in self.specials))
            found.append(self.spaced[word] if kind == 32 else self.newline + self.bare[word] if kind == 10 else self.bare[word])
        return found, odd

    def _replace(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of texts that had to be encoded whole in their places."""
        parts, sizes, done = [], np.diff(bounds), 0
        for row in rows.tolist():
            own = np.array(self.whole(texts[row].as_py()), np.uint32)
            parts += [ids[bounds[done] : bounds[row]], own]
            sizes[row], done = len(own), row + 1
        parts.append(ids[bounds[done] :])
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Close each text with ``end_id``."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
