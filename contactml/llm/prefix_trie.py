"""The trie of conversation prefixes, from range-partitioned shards and a skeleton of splitters.

Conversations that begin with the same turns share a path from the root. A turn is a
16-byte digest of its role and text, and a conversation's path is its turns' digests end
to end, so that sorting paths as bytes puts each subtree in one stretch. Splitters taken
from a sample cut the sorted paths into shards. Only a node on a splitter's own path can
have members on both sides of it: those nodes, the skeleton, are broadcast. A shard reads
its paths in order and finishes every other node by itself. For skeleton nodes shards give
partial counts, which are added up and then rolled up from the deepest to the root.

A node is named by its smallest member and its depth. Turns are ordered by number, those
without one first, and turns with equal numbers by role, the start of the text and the
digest; repeated rows are turns of their own. Null roles and texts are empty. Rows without
a ``conv_id`` are left out, and an empty table gives no nodes. Columns other than
``conv_id``, ``turn``, ``role`` and ``text`` are not read.

Memory: a task holds the nodes of one conversation's path (some 250 bytes a turn) and the
finished children of open nodes in its shard. A splitter has at most ``SPLITTER_TURNS``
turns, which bounds the skeleton as well. Members that end at a skeleton node are hashed
in order by one task, which reads them as a stream.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.session import stored

DIGEST = 16
SPLITTER_TURNS = 1000
# Sampled conversations for each splitter.
_SAMPLE = 30
FAMILY, _HEAD_CHOICES = 5, 9
_PATHS = "conv_id long, path binary, sizes binary"


def _turns(conversations: DataFrame) -> DataFrame:
    """Digest and size of each turn, with what orders turns of equal number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        F.substring(text, 1, 32).alias("start"),
        F.unhex(F.substring(F.sha2(whole, 256), 1, 2 * DIGEST)).alias("digest"),
        F.octet_length(text).alias("size"),
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, bytes]]:
    """Each conversation's path and text sizes from turns in order; long ones span batches."""
    current, path, sizes = None, [], []
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        digests = b"".join(batch.column("digest").to_pylist())
        lengths = batch.column("size").to_numpy().astype("<i4").tobytes()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if ids[a] != current:
                if current is not None:
                    yield current, b"".join(path), b"".join(sizes)
                current, path, sizes = int(ids[a]), [], []
            path.append(digests[DIGEST * a : DIGEST * b])
            sizes.append(lengths[4 * a : 4 * b])
    if current is not None:
        yield current, b"".join(path), b"".join(sizes)


def _path_batches(rows: Iterator[tuple[int, bytes, bytes]], size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += len(row[1])
        if len(held) == size or held_bytes > 1 << 25:
            yield _paths(held)
            held, held_bytes = [], 0
    if held:
        yield _paths(held)


def _paths(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    ids, paths, sizes = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths, pa.binary()), pa.array(sizes, pa.binary())], ["conv_id", "path", "sizes"])


_ORDER = ("conv_id", "turn", "role", "start", "digest")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``sizes`` of each conversation as it stands."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _path_batches(_runs(batches))

    turns = _turns(conversations).repartition("conv_id").sortWithinPartitions(*_ORDER)
    return turns.select("conv_id", "digest", "size").mapInArrow(build, _PATHS)


def branched_paths(conversations: DataFrame) -> DataFrame:
    """Paths of conversations that take their first turns from the first one of their family of five.

    A conversation ``c`` starts with the first ``crc32(c) % 9`` turns of ``c - c % 5``, or
    all if it has fewer, and goes on with its own turns after as many.
    """

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, bytes, bytes]]:
            first, head, head_sizes = None, b"", b""
            for conv_id, path, sizes in _runs(batches):
                if conv_id % FAMILY == 0:
                    most = _HEAD_CHOICES - 1
                    first, head, head_sizes = conv_id, path[: DIGEST * most], sizes[: 4 * most]
                elif first != conv_id - conv_id % FAMILY:
                    first, head, head_sizes = None, b"", b""
                n = zlib.crc32(str(conv_id).encode()) % _HEAD_CHOICES
                yield conv_id, head[: DIGEST * n] + path[DIGEST * n :], head_sizes[: 4 * n] + sizes[4 * n :]

        yield from _path_batches(rows())

    family = F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))
    turns = _turns(conversations).withColumn("family", family).repartition("family").sortWithinPartitions(*_ORDER)
    return turns.select("conv_id", "digest", "size").mapInArrow(branch, _PATHS)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Cut points of the sorted paths, evenly spaced in a sample of fixed size."""
    drawn = paths.select(F.substring("path", 1, DIGEST * SPLITTER_TURNS).alias("path"), "conv_id")
    drawn = drawn.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * _SAMPLE)
    # Only the cut points reach the driver, not the sample.
    spread = F.ntile(shards).over(Window.orderBy("path", "conv_id"))
    cuts = drawn.withColumn("part", spread).groupBy("part").agg(F.min(F.struct("path", "conv_id")).alias("cut"))
    return sorted((bytes(r["cut"]["path"]), r["cut"]["conv_id"]) for r in cuts.where("part > 1").collect())


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b)) // DIGEST
    if a[: n * DIGEST] == b[: n * DIGEST]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle
    return low


def _node_key(path: bytes, depth: int) -> bytes:
    return hashlib.sha256(path[: depth * DIGEST]).digest()


class _Node:
    """An open node of a shard: what its members so far add up to, and its finished children."""

    __slots__ = ("children", "digest", "finished", "leaves", "members", "saved", "size", "smallest")

    def __init__(self, size: int) -> None:
        self.size, self.smallest, self.members, self.children, self.leaves, self.saved = size, None, 0, 0, 0, 0
        self.digest, self.finished = None, []

    def add_end(self, conv_id: int) -> None:
        text = str(conv_id).encode()
        if self.digest is None:
            self.digest = hashlib.sha256(text)
        else:
            self.digest.update(b"," + text)


_NOTHING = hashlib.sha256(b"").hexdigest()
# Three kinds of rows come from a shard: finished nodes, whose parent is given by number or, in the
# skeleton, by key; partial counts of skeleton nodes; and conversations that end at skeleton nodes.
_DONE, _PARTIAL, _END = 0, 1, 2
_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_FOUND = f"kind int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, size long, {_COUNTS}, ends_sha256 string"
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class _Shard:
    """Walks one shard's paths in order. Nodes on the paths of the splitters around it belong to the skeleton."""

    def __init__(self, around: list[bytes]) -> None:
        self.around = around
        self.nodes: list[_Node] = []  # open ones, from the root down to the end of ``path``
        self.path = b""
        self.in_skeleton = 0  # how many of them are in the skeleton
        self.end_key = b""

    def add(self, conv_id: int, path: bytes, sizes: bytes) -> Iterator[tuple]:
        if not self.nodes or path != self.path:
            keep = _shared(self.path, path) + 1 if self.nodes else 0
            yield from self.close(keep)
            new = np.frombuffer(sizes, "<i4")[max(keep - 1, 0) :].tolist()
            self.nodes += [_Node(size) for size in (new if keep else [0, *new])]
            self.path = path
            self.in_skeleton = 1 + max((_shared(path, s) for s in self.around), default=0)
            self.end_key = _node_key(path, len(path) // DIGEST) if len(self.nodes) <= self.in_skeleton else b""
        end = self.nodes[-1]
        end.members += 1
        end.smallest = conv_id if end.smallest is None else min(end.smallest, conv_id)
        if self.end_key:
            yield (_END, self.end_key, None, conv_id, *[None] * 8)
        else:
            end.add_end(conv_id)

    def close(self, keep: int = 0) -> Iterator[tuple]:
        """Finish all open nodes but the first ``keep``."""
        while len(self.nodes) > keep:
            node = self.nodes.pop()
            depth = len(self.nodes)
            parent = self.nodes[-1] if depth else None
            for child in node.finished:
                yield (*child[:5], node.smallest, *child[6:])
            if parent:
                parent.members += node.members
                parent.smallest = node.smallest if parent.smallest is None else min(parent.smallest, node.smallest)
            above = _node_key(self.path, depth - 1) if 0 < depth <= self.in_skeleton else None
            if depth < self.in_skeleton:
                counts = (node.members, node.children, node.leaves, node.saved)
                yield (_PARTIAL, _node_key(self.path, depth), above, node.smallest, depth, None, node.size, *counts, None)
                continue
            leaves = node.leaves or 1
            saved = node.saved + (node.members - 1) * node.size
            ends = node.digest.hexdigest() if node.digest else _NOTHING
            row = (_DONE, None, above, node.smallest, depth, None, node.size, node.members, node.children, leaves, saved, ends)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved
            if above:
                yield row
            else:
                parent.finished.append(row)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        columns = [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _scan(paths: DataFrame, shards: int) -> DataFrame:
    """Rows of ``_FOUND`` from every shard of the sorted paths."""
    splitters = _splitters(paths, shards)
    found_schema = _arrow(_FOUND)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            shard = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, shard = None, None
            for batch in batches:
                for number, *conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if number != current:
                        if shard:
                            yield from shard.close()
                        current, shard = number, _Shard([s for s, _ in splitters[max(number - 1, 0) : number + 1]])
                    yield from shard.add(*conversation)
            if shard:
                yield from shard.close()

        yield from _batches(rows(), found_schema)

    placed = paths.mapInArrow(place, f"shard int, {_PATHS}").repartition(len(splitters) + 1, "shard")
    return placed.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(scan, _FOUND)


def _ends(found: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of skeleton nodes at which conversations end."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([node.digest.hexdigest()])], ["key", "ends_sha256"])
        for batch in batches:
            for key, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    if node:
                        yield done()
                    current, node = key, _Node(0)
                node.add_end(conv_id)
        if node:
            yield done()

    ends = found.where(F.col("kind") == _END).select("key", "conv_id")
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def _skeleton(found: DataFrame) -> DataFrame:
    """Skeleton nodes with whole counts: partial ones are added up, then each node's are added to its parent's."""
    total = lambda c: F.sum(c).alias(c)
    partial = found.where(F.col("kind") == _PARTIAL).groupBy("key", "parent_key", "depth", "size")
    nodes = partial.agg(F.min("conv_id").alias("conv_id"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    nodes = nodes.join(_ends(found), "key", "left")

    def roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        known = {row["key"]: row for row in rows}
        for row in sorted(rows, key=lambda r: -r["depth"]):
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
            row["ends_sha256"] = row["ends_sha256"] or _NOTHING
            parent = known.get(row["parent_key"])
            row["parent_conv_id"] = parent and parent["conv_id"]
            if parent:
                parent["n_children"] += 1
                parent["n_leaves"] += row["n_leaves"]
                parent["saved_tokens"] += row["saved_tokens"]
        yield from _batches((tuple(row[f.name] for f in schema) for row in rows), schema)

    columns = "key binary, conv_id long, depth long, parent_conv_id long, " + _COUNTS + ", ends_sha256 string"
    schema = _arrow(columns)
    return nodes.repartition(1).mapInArrow(roll_up, columns)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every node of the trie of ``paths`` (``conv_id``, ``path``, ``sizes``), with the columns ``NODE``.

    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes, and
    ``saved_tokens`` adds up over the subtree the bytes of text that members repeat.
    ``ends_sha256`` is a digest of the members that end at the node.
    """
    spark = paths.sparkSession
    found = stored(_scan(stored(paths, "conversation-paths"), int(spark.conf.get("spark.sql.shuffle.partitions"))), "trie-shards")
    skeleton = stored(_skeleton(found), "trie-skeleton")
    done = found.where(F.col("kind") == _DONE)
    above = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    below_skeleton = done.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return below_skeleton.select(*NODE).union(skeleton.select(*NODE))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of a folder's conversations, each branched off the first of its family."""
    return prefix_nodes(branched_paths(spark.read.parquet(f"{sf_dir}/conversations.parquet")))
