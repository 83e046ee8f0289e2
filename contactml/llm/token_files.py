"""Token ids of a corpus as compressed files in document order.

Ids are stored in patched frame-of-reference blocks: the block's minimum is
subtracted, the rest is packed at a width that nine tenths of the block need, and
larger values go to the block's exception list. A segment holds whole documents
and starts with an index of its blocks. Each row also tells how many ids of its file
come before it, so a reader only adds the sizes of earlier files: one row for each
file, which every task can hold. Segments are rows of Parquet files, whose writer
commits each file once, whatever happens to executors.

Documents lie in ascending ``doc_id`` order over all files, null ids first and ties
in text order. Null and empty texts are the end id alone. An empty table gives no
segments. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.llm.token_ids import encoder, with_end
from contactml.llm.word_arrays import slices
from contactml.session import new_work_dir

BLOCK = 512
_INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
_EXCEPTION = np.dtype([("at", "<u2"), ("value", "<u4")])


def pack_ids(ids: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode unsigned 32-bit ids: their count, the block index, then the blocks."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.uint32(0).tobytes()
    values = np.full(blocks * BLOCK, ids[-1], np.uint32)
    values[:n] = ids
    values = values.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    index["least"] = values.min(1)
    values = values - index["least"][:, None]
    common = np.partition(values, int((BLOCK - 1) * percentile / 100), axis=1)[:, int((BLOCK - 1) * percentile / 100)]
    index["width"] = np.frexp(common.astype(np.float64))[1]
    over = values >= (np.uint64(1) << index["width"].astype(np.uint64))[:, None]
    index["exceptions"] = over.sum(1)
    sizes = index["width"].astype(np.int64) * (BLOCK // 8) + index["exceptions"] * _EXCEPTION.itemsize
    index["start"] = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        bits = (values[rows][:, None, :] >> np.arange(width, dtype=np.uint32)[None, :, None]) & 1
        packed = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1)
        body[index["start"][rows][:, None].astype(np.int64) + np.arange(packed.shape[1])] = packed
    for row in np.flatnonzero(index["exceptions"]):
        at = np.flatnonzero(over[row])
        listed = np.zeros(len(at), _EXCEPTION)
        listed["at"], listed["value"] = at, values[row, at]
        begin = int(index["start"][row]) + int(index["width"][row]) * (BLOCK // 8)
        body[begin : begin + listed.nbytes] = listed.view(np.uint8)
    return np.uint32(n).tobytes() + index.tobytes() + body.tobytes()


def unpack_ids(data: bytes) -> np.ndarray:
    """Decode what ``pack_ids`` wrote."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    blocks = -(-n // BLOCK)
    index = np.frombuffer(data, _INDEX, blocks, 4)
    body = np.frombuffer(data, np.uint8, offset=4 + index.nbytes)
    values = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        packed = body[index["start"][rows][:, None].astype(np.int64) + np.arange(int(width) * (BLOCK // 8))]
        bits = np.unpackbits(packed, axis=1).reshape(len(rows), int(width), BLOCK)
        part = np.zeros((len(rows), BLOCK), np.uint32)
        for bit in range(int(width)):
            part |= bits[:, bit].astype(np.uint32) << np.uint32(bit)
        values[rows] = part
    for row in np.flatnonzero(index["exceptions"]):
        begin = int(index["start"][row]) + int(index["width"][row]) * (BLOCK // 8)
        listed = np.frombuffer(body[begin : begin + int(index["exceptions"][row]) * _EXCEPTION.itemsize].tobytes(), _EXCEPTION)
        values[row, listed["at"]] = listed["value"]
    return (values + index["least"][:, None]).ravel()[:n]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, segment_ids: int = 1 << 19) -> None:
    """Encode all texts and write them to ``path``, each document closed by ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held, total = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            doc_ids, sizes, ids = ([x for part in column for x in part] if i < 2 else np.concatenate(column) for i, column in enumerate(zip(*held, strict=True)))
            return pa.RecordBatch.from_pylist([{"shard": shard, "start": start, "doc_ids": doc_ids, "sizes": sizes, "ids": pack_ids(ids)}], _SEGMENT)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = with_end(*encoder(vocabulary).encode(part.column("text")), end_id)
                held.append((part.column("doc_id").to_pylist(), np.diff(bounds).tolist(), ids))
                total += len(ids)
                if total >= segment_ids:
                    yield close()
                    start, held, total = start + total, [], 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "shard int, start long, doc_ids array<long>, sizes array<long>, ids binary").write.parquet(path)


_SEGMENT = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, the ``start`` of its ids among all ids, and ``ids`` as bytes."""
    files = spark.read.parquet(path)
    counts = files.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in ("doc_ids", "sizes", "start", "ids")}
                ids = unpack_ids(one["ids"].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(one["sizes"].values.to_numpy())
                begins = ends - one["sizes"].values.to_numpy()
                texts = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([one["doc_ids"].values, pa.array(begins + one["start"].as_py()), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    return placed.select("doc_ids", "sizes", "start", "ids").mapInArrow(decode, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token files of all documents and summarise what they hold for each one."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
