"""Language identification by cross-parsing against labelled text.

A suffix automaton holds every substring of a language's labelled sample. Parsing
a text greedily into the longest phrases that the sample contains takes few
phrases in the text's own language and many in others. The count, multiplied by
the logarithm of the sample's length and divided by the text's, estimates the
cross-entropy; the language with the smallest estimate wins.

Texts are parsed whole, in pieces that all advance together through one flat
transition table. Null texts and texts without a letter give ``und`` and score 0,
as does every text when nothing is labelled. Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.word_arrays import slices, text_buffers

UNKNOWN_LANGUAGE = "und"
_BREAK, _UNSEEN, _PAD = 0, 1, 2
_PIECE = 512
# Entries of the transition table, 4 bytes each, that every Python worker holds.
MAX_TABLE = 1 << 28


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of a sequence."""
    steps: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                link[target] = link[new] = copy
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
        last = new
    return steps


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 bytes with each run of other ASCII characters as one zero byte."""
    data, at = text_buffers(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    codes = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    keep[at[:-1][at[:-1] < len(codes)]] = True
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[at]


@dataclass(frozen=True)
class LanguageParser:
    """Transition table of all languages' automata, with a phrase flag in the lowest bit."""

    languages: list[str]
    symbol_of: np.ndarray
    width: int
    table: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageParser:
        names = sorted(samples)
        texts = [_letters(pa.array([samples[n]]))[0] for n in names]
        used = np.unique(np.concatenate([np.empty(0, np.uint8), *texts]))
        symbol_of = np.full(256, _UNSEEN, np.uint8)
        used = used[used > 0]
        symbol_of[used] = np.arange(3, 3 + len(used), dtype=np.uint8)
        symbol_of[0] = _BREAK
        width, tables, roots, base = 3 + len(used), [], [], 0
        for text in texts:
            steps = suffix_automaton(symbol_of[text].tolist())
            start = np.full(width, base * 2 + 1, np.int64)
            for symbol, state in steps[0].items():
                start[symbol] = (base + state * width) * 2 + 1
            start[_PAD] = base * 2
            table = np.tile(start, (len(steps), 1))
            for row, moves in enumerate(steps[1:], 1):
                table[row, list(moves)] = [(base + state * width) * 2 for state in moves.values()]
            roots.append(base)
            base += table.size
            if base > MAX_TABLE:
                raise ValueError(f"the samples of {len(names)} languages need more than {MAX_TABLE} table entries: take fewer characters of each")
            tables.append(table.astype(np.int32).ravel())
        weights = np.array([np.log2(len(t) + 2) for t in texts])
        return cls(names, symbol_of, width, np.concatenate([np.empty(0, np.int32), *tables]), np.array(roots, np.int32), weights)

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases that each text needs in each language."""
        codes, at = _letters(texts)
        sizes = np.diff(at)
        pieces = -(-sizes // _PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = at[owner] + nth * _PIECE
        room = np.minimum(at[owner + 1] - begin, _PIECE)
        order = np.argsort(-room, kind="stable")
        begin, room, owner = begin[order], room[order], owner[order]
        symbols = np.concatenate((self.symbol_of[codes], np.full(_PIECE, _PAD, np.uint8)))
        counts = np.zeros((len(self.roots), len(sizes)), np.int64)
        for language, root in enumerate(self.roots):
            state = np.full(len(begin), root, np.int32)
            found = np.zeros(len(begin), np.int32)
            for step in range(int(room.max(initial=0))):
                live = int(np.searchsorted(-room, -step, "left"))
                move = self.table[state[:live] + symbols[begin[:live] + step]]
                found[:live] += move & 1
                state[:live] = move >> 1
            counts[language] = np.bincount(owner, weights=found, minlength=len(sizes))
        return counts

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and a margin from 0 to 1 over the next one."""
        cost = self.phrases(texts) * self.weights[:, None]
        best = np.argmin(cost, axis=0)
        ranked = np.sort(cost, axis=0)
        after = ranked[1] if len(ranked) > 1 else np.full(len(best), np.inf)
        return best, 1.0 - ranked[0] / np.maximum(after, 1e-9)


def labelled_samples(labelled: DataFrame, chars_per_language: int, chars_per_text: int = 2000) -> dict[str, str]:
    """Pieces of labelled texts, at most ``chars_per_language`` characters of each language.

    A long text gives one piece of ``chars_per_text`` characters, from a place that a hash of
    the text chooses, so openings that many texts share don't stand for their language.
    Rows are taken in the order of another such hash. A first pass estimates each
    language's characters in distinct texts, so that the second one only has to sort
    rows that are likely to be needed, however many copies there are.
    """
    starts = F.greatest(F.length("text") - chars_per_text, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("text", F.lit("place")), starts) + 1).cast("int"), F.lit(chars_per_text))
    rows = labelled.where("lang is not null and text is not null").select("lang", piece.alias("piece"), F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("draw"))
    totals = rows.groupBy("lang").agg((F.approx_count_distinct("draw") * F.avg(F.length("piece"))).alias("chars"))
    # One row for each language, as the model itself has.
    near = rows.join(F.broadcast(totals), "lang").where(F.col("draw").cast("double") * F.col("chars") < F.lit(float(1 << 40)) * 4 * (chars_per_language + chars_per_text))
    out: dict[str, list[str]] = {}
    for row in near.select("lang", "piece", "draw").distinct().orderBy("lang", "draw", "piece").toLocalIterator():
        taken = out.setdefault(row["lang"], [])
        if sum(map(len, taken)) < chars_per_language:
            taken.append(row["piece"])
    return {name: "\n".join(taken)[:chars_per_language] for name, taken in out.items()}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` for each row, from its text alone."""
    fitted = docs.sparkSession.sparkContext.broadcast(LanguageParser.fit(samples))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = fitted.value
        names = [*parser.languages, UNKNOWN_LANGUAGE]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                worded = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if parser.languages and worded.any():
                    best[worded], score[worded] = parser.predict(texts.filter(pa.array(worded)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names).take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str, chars_per_language: int = 20_000) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, labelled_samples(docs.where(~held_out), chars_per_language))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
