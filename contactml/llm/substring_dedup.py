"""Remove passages of 50 or more words that an earlier document has, with FM-indexes.

All equal windows of 50 words pick the same eight-word run inside them, the one with
the smallest hash, as their anchor. So the corpus splits into shards by anchor, and a
window only has to be searched in its anchor's shard. Two fixed-size bitmaps, of
anchors and then of windows that several documents may have, keep all other text
out. In each shard an FM-index over the distinct stretches of repeated windows is
searched backwards, and reports for each window the smallest document that has it.

Null and empty texts have no words and lose none. Equal rows (``doc_id`` and text)
are treated alike, since only a smaller ``doc_id`` removes words. Rows without a
``doc_id`` neither lose words nor remove any. An empty table gives no rows. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.bitmaps import build_bitmap, in_bitmap
from contactml.llm.fm_index import WindowIndex
from contactml.llm.word_arrays import WordRule, Words, covered, mix, signed, slices, sliding_minimum, split_words, text_buffers, window_rows, windows
from contactml.session import stored

WINDOW = 50
RUN = 8
_RULE = WordRule.spaced(lower=False)
_SHARD_WORDS = 1_000_000


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows inside one text: their starts, the places of their anchors, and the anchors."""
    rows = window_rows(words, WINDOW)
    if not len(rows):
        return rows, rows, np.empty(0, np.uint64)
    runs = windows(words.hashes, RUN)
    place = sliding_minimum(runs, WINDOW - RUN + 1)[rows]
    return rows, place, mix(runs[place])


def _shared(keys: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the keys that more than one document has."""
    return build_bitmap(keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b"), "key", bits)


def _each_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, split_words(*text_buffers(part.column("text")), _RULE)


def _stretches(docs: DataFrame, anchor_bits: int, window_bits: int) -> DataFrame:
    """Stretches of windows that other documents may have too, one anchor each.

    ``content`` is null on rows whose stretch another row of the same batch holds
    under a doc_id that is no larger.
    """
    context = docs.sparkSession.sparkContext
    keys = "key long, doc_id long"

    def all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _each_part(batches):
            rows, place, anchor = _anchors(words)
            new = np.ones(len(rows), bool)
            new[1:] = place[1:] != place[:-1]
            yield pa.RecordBatch.from_arrays([signed(anchor[new]), part.column("doc_id").take(pa.array(words.owners()[rows[new]]))], ["key", "doc_id"])

    anchors = context.broadcast(_shared(docs.select("doc_id", "text").mapInArrow(all_anchors, keys), anchor_bits))

    def near_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows, place, anchor = _anchors(words)
        known = in_bitmap(anchors.value, anchor)
        rows = rows[known]
        return rows, place[known], anchor[known], mix(windows(words.hashes, WINDOW)[rows]) if len(rows) else anchor[known]

    def some_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _each_part(batches):
            rows, _, _, key = near_anchors(words)
            yield pa.RecordBatch.from_arrays([signed(key), part.column("doc_id").take(pa.array(words.owners()[rows]))], ["key", "doc_id"])

    repeated = context.broadcast(_shared(docs.select("doc_id", "text").mapInArrow(some_windows, keys), window_bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _each_part(batches):
            rows, place, anchor, key = near_anchors(words)
            known = in_bitmap(repeated.value, key)
            rows, place, anchor, key = rows[known], place[known], anchor[known], key[known]
            if not len(rows):
                continue
            begin = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1] + 1) | (place[1:] != place[:-1]))))
            size = np.diff(np.append(begin, len(rows)))
            content = np.add.reduceat(mix(key + (np.arange(len(rows)) - np.repeat(begin, size)).astype(np.uint64)), begin) + size.astype(np.uint64)
            owner = words.owners()[rows[begin]]
            ids = part.column("doc_id").to_numpy()[owner]
            order = np.lexsort((ids, content))
            holder = np.zeros(len(begin), bool)
            holder[order[np.concatenate(([True], content[order[1:]] != content[order[:-1]]))]] = True
            short = (words.hashes & np.uint64(0xFFFFFFFF)).astype("<u4")
            texts = [short[a : a + n + WINDOW - 1].tobytes() if h else None for a, n, h in zip(rows[begin].tolist(), size.tolist(), holder.tolist(), strict=True)]
            row_keys = part.column("row_key").take(pa.array(owner))
            columns = [signed(anchor[begin]), signed(content), pa.array(ids), row_keys, pa.array(rows[begin] - words.bounds[owner]), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "doc_id", "row_key", "start", "content"])

    schema = "anchor long, stretch long, doc_id long, row_key long, start long, content binary"
    return stored(docs.mapInArrow(cut, schema), "repeated-stretches")


def _search(stretches: DataFrame) -> DataFrame:
    """For each distinct stretch the smallest document of each of its windows."""
    held = stretches.where("content is not null").select("anchor", "stretch", "doc_id", "content")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[int, np.ndarray] = {}
        owners: dict[int, int] = {}
        words, last = 0, None

        def report() -> pa.RecordBatch:
            index = WindowIndex(list(texts.values()), np.array([owners[k] for k in texts]), WINDOW)
            found = index.first_owners()
            ends = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(list(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["stretch", "first_ids"])

        for batch in batches:
            for anchor, stretch, doc_id, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != last and words >= _SHARD_WORDS:
                    yield report()
                    texts, owners, words = {}, {}, 0
                last = anchor
                if stretch not in texts:
                    texts[stretch] = np.frombuffer(content, "<u4")
                    words += len(texts[stretch])
                owners[stretch] = min(doc_id, owners.get(stretch, doc_id))
        if texts:
            yield report()

    return held.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "stretch long, first_ids array<long>")


def repeated_spans(docs: DataFrame, anchor_bits: int = 26, window_bits: int = 27) -> DataFrame:
    """Starts and ends of words to remove, by ``row_key``: a hash of ``doc_id`` and ``text``."""
    rows = docs.select("doc_id", "text", "row_key").where("doc_id is not null")
    stretches = _stretches(rows, anchor_bits, window_bits)
    found = stretches.select("stretch", "doc_id", "row_key", "start").join(_search(stretches), "stretch")
    earlier = F.expr("filter(sequence(0L, size(first_ids) - 1L), i -> first_ids[int(i)] < doc_id)")
    return found.select("row_key", "start", earlier.alias("at")).where("size(at) > 0").groupBy("row_key").agg(F.collect_set(F.struct("start", "at")).alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, word counts and the kept words of each document, joined by single spaces."""
    keyed = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    work = keyed.join(repeated_spans(keyed), "row_key", "left").select("doc_id", "text", F.transform("removed", lambda r: F.transform(r["at"], lambda i: i + r["start"])).alias("removed"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _each_part(batches):
            data, _ = text_buffers(part.column("text"))
            raw = data.tobytes()
            n, lost, texts = words.counts(), np.zeros(part.num_rows, np.int64), []
            for row, removed in enumerate(part.column("removed")):
                a, b = words.bounds[row], words.bounds[row + 1]
                start, end = words.start[a:b], words.end[a:b]
                if removed.is_valid:
                    gone = covered(b - a, removed.values.flatten().to_numpy(), WINDOW)
                    lost[row], start, end = gone.sum(), start[~gone], end[~gone]
                texts.append(b" ".join([raw[i:j] for i, j in zip(start.tolist(), end.tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(lost), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return work.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document of a folder of tables, as a digest of its words."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
