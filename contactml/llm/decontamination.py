"""Benchmark decontamination by winnowing.

An item and a document share a span when ten consecutive words are equal. Of the
five-word runs in each ten-word window the one with the smallest hash is the
window's fingerprint, so equal windows always have equal fingerprints. Windows of
documents whose fingerprint no item has are dropped at once by a fixed-size
bitmap; a join extends the remaining hits to the whole window. Items of fewer than
ten words are one window of their own length.

Null and empty texts have no words and no hits. Repeated rows (equal ``doc_id``
and words) give one row. Items with null or no words match nothing; with an empty
item table no document has hits. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.bitmaps import build_bitmap, in_bitmap
from contactml.llm.word_arrays import WordRule, Words, mix, signed, slices, sliding_minimum, split_words, text_buffers, text_keys, window_rows, windows

SPAN = 10
RUN = 5
_RULE = WordRule.alphanumeric()
_WINDOW = ["size", "key", "check"]


def _fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest run hash of every window; a short window is its own run."""
    if size < SPAN:
        return windows(hashes, size)
    runs = windows(hashes, RUN)
    return runs[sliding_minimum(runs, SPAN - RUN + 1)]


def _window_keys(hashes: np.ndarray, rows: np.ndarray, size: int) -> list[pa.Array]:
    """Size and 128 bits for the words of each window that starts at ``rows``."""
    check = np.zeros(len(rows), np.uint64)
    for i in range(size):
        check = mix(check + hashes[rows + i])
    return [pa.array(np.full(len(rows), size, np.int32)), signed(windows(hashes, size)[rows]), signed(check)]


def item_windows(items: DataFrame) -> DataFrame:
    """One row for each window of each item: its fingerprint and key."""
    names = ["item_id", "fingerprint", *_WINDOW]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(*text_buffers(part.column("text")), _RULE)
                owner, counts = words.owners(), words.counts()
                for size in range(1, SPAN + 1):
                    rows = window_rows(words, size)
                    rows = rows[(counts[owner[rows]] == size) | (size == SPAN)]
                    if len(rows):
                        prints = signed(_fingerprints(words.hashes, size)[rows])
                        yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(owner[rows])), prints, *_window_keys(words.hashes, rows, size)], names)

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(scan, "item_id string, fingerprint long, size int, key long, check long")


def _hits(words: Words, bitmap: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Windows whose fingerprint an item may have, by size."""
    for size in sizes:
        rows = window_rows(words, size)
        rows = rows[in_bitmap(bitmap, _fingerprints(words.hashes, size)[rows])] if len(rows) else rows
        if len(rows):
            yield rows, _window_keys(words.hashes, rows, size)


def contamination(docs: DataFrame, items: DataFrame, bitmap_bits: int = 24) -> DataFrame:
    """For each document its words, how many lie in item windows, and those items.

    ``items`` in the result holds the items' ids as strings in string order.
    """
    known = item_windows(items)
    bitmap = docs.sparkSession.sparkContext.broadcast(build_bitmap(known, "fingerprint", bitmap_bits))
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())
    names = ["doc_id", "text_key", "n_words", "start", *_WINDOW]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(*text_buffers(part.column("text")), _RULE)
                ids, texts, n, owner = part.column("doc_id"), text_keys(words), words.counts(), words.owners()
                # The document's own row has a window of no words, which no item has; its key spreads such rows over tasks.
                spread = ids.fill_null(0)
                none = [pa.nulls(len(n), pa.int64()), pa.array(np.zeros(len(n), np.int32)), spread, spread]
                yield pa.RecordBatch.from_arrays([ids, signed(texts), pa.array(n), *none], names)
                for rows, keys in _hits(words, bitmap.value, sizes):
                    who = owner[rows]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(who)), signed(texts[who]), pa.array(n[who]), pa.array(rows - words.bounds[who]), *keys], names)

    schema = "doc_id long, text_key long, n_words long, start long, size int, key long, check long"
    candidates = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
    by_window = known.groupBy(_WINDOW).agg(F.collect_set("item_id").alias("items"))
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    found = (
        candidates.join(by_window, _WINDOW, "left")
        .groupBy("doc_id", "text_key", "n_words")
        .agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return found.select("doc_id", "n_words", _union_length(F.col("spans")).alias("n_hit"), "items")


def _union_length(spans: Column) -> Column:
    """Positions covered by sorted spans, each position once."""
    add = lambda seen, s: F.struct(F.greatest(seen["end"], s["end"]).alias("end"), (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), add, lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, bitmap_bits: int = 24) -> DataFrame:
    """Documents that share no window with any item, with all their columns.

    Each row is judged by its own text, whatever its ``doc_id`` and with or without one.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    bad = contamination(texts, items, bitmap_bits).where("n_hit > 0").select(F.col("doc_id").alias("contaminated_text")).distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["contaminated_text"], "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items; ``items_sha256`` digests the sorted ids."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
