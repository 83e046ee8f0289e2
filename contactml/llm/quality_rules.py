"""Quality rules as a short-circuit cascade, ordered by what each rule saves.

Each rule is timed on a bounded sample, where its rejections are counted too.
Rules then run in falling order of rejections per second, each only on the texts
that all earlier ones kept. A text is kept if no rule rejects it, so the order
changes the cost and never the verdict.

Null and empty texts have no words; the rules of ``STANDARD_RULES`` reject them
as too short. Repeated rows are judged one by one. An empty table gives an empty
result. Other columns are left alone, whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.word_arrays import WordRule, covered, mix, slices, split_words, text_buffers, window_rows, windows

_WORDS = WordRule.spaced(lower=False)
_NEWLINE = np.ones(256, bool)
_NEWLINE[10] = False
_LINES = WordRule(_NEWLINE, _WORDS.folded)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _tagged(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def word_count(texts: pa.Array) -> np.ndarray:
    data, at = text_buffers(texts)
    return split_words(data, at, _WORDS).counts()


def word_characters(texts: pa.Array) -> np.ndarray:
    """Characters that belong to words."""
    data, at = text_buffers(texts)
    return _per_text((_WORDS.in_word & _STARTS_CHARACTER)[data], at)


def symbol_count(texts: pa.Array) -> np.ndarray:
    """Characters that mark-up, tables and noise are rich in."""
    data, at = text_buffers(texts)
    return _per_text(_SYMBOLS[data], at)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that equal an earlier line."""
    data, at = text_buffers(texts)
    lines = split_words(data, at, _LINES)
    words = np.concatenate(([0], np.cumsum(_WORDS.in_word[data])))
    real = words[lines.end] > words[lines.start]
    owner = lines.owners()[real]
    _, first = np.unique(_tagged(lines.hashes[real], owner), return_index=True)
    n = len(texts)
    total = np.bincount(owner, minlength=n)
    return total, total - np.bincount(owner[first], minlength=n)


def repeated_words(texts: pa.Array, size: int = 3) -> np.ndarray:
    """Words inside runs of ``size`` words that the text has twice or more."""
    data, at = text_buffers(texts)
    words = split_words(data, at, _WORDS)
    rows = window_rows(words, size)
    if not len(rows):
        return np.zeros(len(texts), np.int64)
    keys = _tagged(windows(words.hashes, size)[rows], words.owners()[rows])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return _per_text(covered(len(words.hashes), rows[again], size), words.bounds)


@dataclass(frozen=True)
class Rule:
    """A named test: given an Arrow column of texts, which of them to reject."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _shouts(texts: pa.Array) -> np.ndarray:
    data, at = text_buffers(texts)
    return 2 * _per_text(_UPPER[data], at) > _per_text(_LETTER[data], at)


def _repeats_lines(texts: pa.Array) -> np.ndarray:
    lines, repeats = line_counts(texts)
    return 2 * repeats > lines


LENGTH_AND_REPETITION = (
    Rule("fewer than 50 words", lambda t: word_count(t) < 50),
    Rule("over half of the words in repeated runs", lambda t: 100 * repeated_words(t) > 50 * word_count(t)),
)
FORM = (
    Rule("over one symbol for ten words", lambda t: 10 * symbol_count(t) > word_count(t)),
    Rule("over half of the letters in capitals", _shouts),
    Rule("over half of the lines repeated", _repeats_lines),
)
STANDARD_RULES = LENGTH_AND_REPETITION + FORM


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 2000) -> tuple[Rule, ...]:
    """Sort rules by rejections per second, measured on at most ``sample_rows`` rows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rejected, seconds = [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(np.sum(rule.rejects(part.column("text")))))
                    seconds.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "rejected": rejected, "seconds": seconds})

    sample = docs.select(F.col(text).alias("text")).limit(sample_rows)
    found = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s"))
    gain = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in found.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def passes(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Run the cascade: each rule sees only the texts that earlier rules kept."""
    alive = np.arange(len(texts))
    for rule in rules:
        if not len(alive):
            break
        alive = alive[~np.asarray(rule.rejects(texts.take(pa.array(alive))), bool)]
    out = np.zeros(len(texts), bool)
    out[alive] = True
    return out


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Rows whose text passes every rule, with all their columns."""
    ordered = order_rules(docs, rules, text, sample_rows)
    position = docs.columns.index(text)

    def cascade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.RecordBatch.from_arrays([batch.column(position)], ["text"])
            row = 0
            for part in slices(flat, "text"):
                kept = passes(part.column("text"), ordered)
                yield batch.slice(row, part.num_rows).filter(pa.array(kept))
                row += part.num_rows

    return docs.mapInArrow(cascade, docs.schema)


def text_quality(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Counts behind the length and repetition rules for each text, and the verdict of all rules.

    The form rules run, as a cascade, only on texts that pass the length and
    repetition rules.
    """
    form = order_rules(docs, FORM, "text", sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                n, repeats = word_count(texts), repeated_words(texts)
                failed = (n < 50) | (100 * repeats > 50 * n)
                kept = np.zeros(len(n), bool)
                kept[~failed] = passes(texts.filter(pa.array(~failed)), form)
                columns = [part.column("doc_id"), n, word_characters(texts), symbol_count(texts), line_counts(texts)[1], repeats, failed, kept]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document of a folder of tables."""
    return text_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
