"""Pack tokenized documents into few sequences of bounded length.

A first pass encodes each text, cuts documents longer than the capacity, and ranks
the pieces of each length within its task. Only the counts of the lengths, one row
for each length, reach the driver, where a plan is made from them. Every piece then
finds its place from its length and rank alone.

Null and empty texts are the end id alone. Repeated rows are packed one by one. An
empty table gives no pieces. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.llm.packing_plan import placements, plan_sequences
from contactml.llm.token_ids import encoder, with_end
from contactml.llm.word_arrays import slices
from contactml.session import stored

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, rank long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids; only a document's first piece may be shorter than that."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = with_end(*encoder(vocabulary).encode(part.column("text")), end_id)
                data, at = ids.astype("<u4").tobytes(), bounds.tolist()
                rows = []
                for doc_id, first, last in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:], strict=True):
                    n = last - first
                    begin, stop, piece = 0, (n - 1) % capacity + 1, 0
                    while begin < n:
                        size = stop - begin
                        rows.append((doc_id, piece, begin, size, zlib.crc32(data[4 * (first + begin) : 4 * (first + stop)]), shard, seen[size]))
                        seen[size] += 1
                        begin, stop, piece = stop, stop + capacity, piece + 1
                names = [f.split()[0] for f in _PIECE.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset`` there."""
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id), "token-pieces")
    counts = pieces.groupBy("shard", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(placements(plan_sequences(totals, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = table.value
        bounds = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.zeros(len(rank), np.int64)
            for size in np.unique(length):
                own = length == size
                row[own] = bounds[size] + np.searchsorted(plan[bounds[size] : bounds[size + 1], 1], rank[own], "right") - 1
            sequence = plan[row, 3] + rank - plan[row, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(plan[row, 4])], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(before, ["shard", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents of a folder of tables, packed into sequences of 1024 ids."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
