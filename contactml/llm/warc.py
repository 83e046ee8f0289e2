"""WARC archives written by Spark and read back in parallel splits.

A reader that starts in the middle of an archive can't tell a record from a payload
that quotes one. So each task lists candidates wherever the version line appears, with
the offset where each one's declared length says that its successor begins. Only
candidates on the chain from the start of the file are records. Tasks follow the
chain to the end of their own split; across splits it is followed by pointer jumping,
which doubles the distance in every round.

Pages with equal payloads are stored once: the one with the largest ``page_id`` is
the response and the others revisit it. Null html is an empty payload. Pages without
a ``page_id`` are always responses. Repeated rows are written one by one, and rows
that repeat the response's ``page_id`` are responses too. An empty table gives no
records. Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.llm.bitmaps import build_bitmap, in_bitmap
from contactml.session import new_work_dir, stored

VERSION = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column; five hex digits are four base32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX, _BASE32)


def _with_latest(rows: DataFrame, bits: int) -> DataFrame:
    """Add ``latest``, the largest ``page_id`` with the same payload, where a payload repeats.

    A fixed-size bitmap of repeated digests keeps other pages, and their payloads, out
    of the join's shuffle. Pages that it lets through by chance find no partner there.
    """
    repeated = stored(rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), "archive-repeats")
    bitmap = rows.sparkSession.sparkContext.broadcast(build_bitmap(repeated.select(F.xxhash64("digest").alias("key")), "key", bits))

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(bitmap.value, keys.to_numpy().view(np.uint64)))

    marked = rows.withColumn("may_repeat", may_repeat(F.xxhash64("digest")))
    once = marked.where("not may_repeat").withColumn("latest", F.lit(None).cast("long"))
    return once.unionByName(marked.where("may_repeat").join(repeated, "digest", "left"))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, bitmap_bits: int = 27) -> None:
    """Write one record for each page, below ``path``; smaller payloads are never revisits.

    Every task holds a bitmap of ``2 ** bitmap_bits`` bits.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), html.alias("html"))
    rows = _with_latest(rows.withColumn("digest", payload_digest(F.encode("html", "UTF-8"))), bitmap_bits)
    revisits = (F.col("page_id") < F.col("latest")) & (F.octet_length("html") >= least_revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(_END))
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(VERSION + "WARC-Type: "),
        F.when(revisits, F.concat(F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name("latest"))).otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name("page_id"),
        F.lit("\r\nWARC-Target-URI: "),
        "url",
        F.date_format(F.current_timestamp(), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(_END),
    )
    rows.withColumn("block", block).select(F.concat(head, "block")).write.option("lineSep", _END).text(path)


_FIELD = re.compile(rb"^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def _page(value: bytes) -> int | None:
    found = _PAGE.fullmatch(value)
    return int(found[1]) if found else None


def _candidate(chunk: bytes) -> tuple | None:
    """Size after the version line, kind, page, target page, payload size and digest of a record.

    Size and digest are null when the payload goes on behind the next version line.
    """
    end = chunk.find(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in _FIELD.findall(chunk[:end])} if end >= 0 else {}
    if not fields.get(b"content-length", b"").isdigit():
        return None
    size = end + 4 + int(fields[b"content-length"])
    kind = fields.get(b"warc-type", b"").decode("latin-1")
    body = chunk.find(b"\r\n\r\n", end + 4) + 4
    payload, digest = None, None
    if kind == "revisit":
        http = {k.lower(): v for k, v in _FIELD.findall(chunk[end + 4 : body])}
        payload, digest = int(http.get(b"content-length", b"0")), fields.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha1:")
    elif size <= len(chunk):
        payload, digest = size - body, base64.b32encode(hashlib.sha1(chunk[body:size]).digest()).decode()
    return size + 4, kind, _page(fields.get(b"warc-record-id", b"")), _page(fields.get(b"warc-refers-to", b"")), payload, digest


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What lies between version lines, with the file and the split it was read from."""
    text = spark.read.option("lineSep", VERSION).text(path)
    return text.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


_RECORD = ["at", "next", "exit", "kind", "page_id", "refers_to", "payload_bytes", "payload_digest"]
_RECORDS = pa.list_(pa.struct([(n, pa.string() if n in ("kind", "payload_digest") else pa.int64()) for n in _RECORD]))
_SPLIT = "file string, block long, size long, records array<struct<" + ", ".join(f"{n}: {'string' if n in ('kind', 'payload_digest') else 'long'}" for n in _RECORD) + ">>"


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, split, offset after the version line (from the split's first byte) and bytes of each chunk."""
    split, at = None, 0
    for batch in batches:
        for value, file, block in zip(*batch.columns, strict=True):
            if (file.as_py(), block.as_py()) != split:
                split, at = (file.as_py(), block.as_py()), 0
            chunk = value.as_py()
            yield *split, at, chunk
            at += len(chunk) + len(VERSION)


def _candidates(chunks: DataFrame) -> DataFrame:
    """One row for each split: its size and its candidates, with offsets from its first byte.

    ``exit`` is where the chain from a candidate leaves the split.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), group in groupby(_by_split(batches), key=lambda c: c[:2]):
            size, found = 0, []
            for _, _, at, chunk in group:
                size = at + len(chunk) + len(VERSION)
                record = _candidate(chunk) if at or block else None
                if record:
                    found.append((at - len(VERSION), at + record[0], *record[1:]))
            exits: dict[int, int] = {}
            for at, following, *_ in reversed(found):
                exits[at] = exits.get(following, following)
            records = [dict(zip(_RECORD, (at, following, exits[at], *rest), strict=True)) for at, following, *rest in found]
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([size]), pa.array([records], _RECORDS)], ["file", "block", "size", "records"])

    return chunks.mapInArrow(scan, _SPLIT)


def _reached(moves: DataFrame) -> DataFrame:
    """Candidates ``file, at`` where the chain from each file's start enters a split.

    ``moves`` has the columns ``file, at, exit``. Each round adds what is one jump away
    and then makes every jump twice as long.
    """
    reached = stored(moves.where("at = 0").select("file", "at"), "archive-chain")
    while True:
        ahead = reached.join(moves, ["file", "at"]).select("file", F.col("exit").alias("at"))
        more = stored(reached.union(ahead.join(moves, ["file", "at"], "left_semi")).distinct(), "archive-chain")
        if more.count() == reached.count():
            return more
        further = moves.select("file", F.col("at").alias("exit"), F.col("exit").alias("last"))
        moves = stored(moves.join(further, ["file", "exit"], "left").select("file", "at", F.coalesce("last", "exit").alias("exit")), "archive-chain")
        reached = more


def _quoting(chunks: DataFrame, bases: DataFrame, records: DataFrame) -> DataFrame:
    """Payload size and digest of records whose payload contains version lines."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, at, chunk in _by_split(batches):
            yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "offset": [at], "chunk": [chunk]})

    pieces = chunks.mapInArrow(locate, "file string, block long, offset long, chunk binary").join(bases, ["file", "block"])
    pieces = pieces.select("file", (F.col("offset") + F.col("base")).alias("offset"), "chunk")
    inside = pieces.join(records.select("file", "at", "next"), "file").where("offset > at and offset < next")
    whole = inside.groupBy("file", "at", "next").agg(F.array_sort(F.collect_list(F.struct("offset", "chunk"))).alias("parts"))
    record = F.array_join(F.transform("parts", lambda p: p["chunk"].cast("string")), VERSION).cast("binary")
    size = F.col("next") - F.col("at") - len(VERSION) - len(_END)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _candidate(row["record"][: row["size"]])
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "at": [row["at"]], "whole_bytes": [found[4]], "whole_digest": [found[5]]})

    return whole.select("file", "at", size.alias("size"), record.alias("record")).mapInArrow(digest, "file string, at long, whole_bytes long, whole_digest string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, payload size and digest, ``record_type`` and ``refers_to`` of every record."""
    chunks = _chunks(spark, path)
    splits = stored(_candidates(chunks), "archive-candidates")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    moves = splits.join(bases, ["file", "block"]).select("file", "block", "base", F.explode("records").alias("r"))
    moves = moves.select("file", "block", (F.col("r.at") + F.col("base")).alias("at"), (F.col("r.exit") + F.col("base")).alias("exit"))
    entries = _reached(moves.select("file", "at", "exit")).join(moves, ["file", "at"]).groupBy("file", "block").agg(F.min("at").alias("entry"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, base, expected, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kept = []
                for r in records:
                    if r["at"] + base == expected:
                        expected = r["next"] + base
                        kept.append((file, r["at"] + base, expected, *list(r.values())[3:]))
                if kept:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), types, strict=True)], names)

    names = ["file", "at", "next", *_RECORD[3:]]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    begun = splits.join(bases, ["file", "block"]).join(entries, ["file", "block"]).select("file", "base", "entry", "records")
    records = stored(begun.mapInArrow(walk, "file string, at long, next long, kind string, page_id long, refers_to long, payload_bytes long, payload_digest string"), "archive-records")
    quoting = records.where("payload_bytes is null")
    if not quoting.isEmpty():
        records = records.join(_quoting(chunks, bases, quoting), ["file", "at"], "left")
        records = records.withColumn("payload_bytes", F.coalesce("payload_bytes", "whole_bytes")).withColumn("payload_digest", F.coalesce("payload_digest", "whole_digest"))
    return records.select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page of a folder of tables to archives and return what they hold."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path)
