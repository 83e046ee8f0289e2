"""Exact Jaccard join of documents on word shingles, with signature trees.

Documents link when their sets of five-word shingles have a similarity of at
least 0.75. Three steps find the links without comparing all documents:

1. Routing. Forty keys of three minimum hashes each are taken from every set. Two
   sets that reach the threshold share no key with a probability below 1e-9.
   Each set goes to the group of the smallest document it shares a key with.
2. Signature trees. A group's sets get bitmaps; tree nodes hold their OR and AND
   and a range of sizes. Pairs of nodes are followed downwards together and
   dropped when no pair below them can overlap enough. Remaining pairs are
   decided on the full sets. Pairs that links already connect are left out.
   Large groups are cut into blocks, and each pair of blocks is a task's work.
3. Components. Links are contracted to the smallest reachable ``doc_id``.

Equal sets count as one class throughout. Null texts and texts without words have
an empty set and link with nothing. Rows that share a ``doc_id`` count as linked;
rows without one link by their text but never name a component. An empty table
gives an empty result, and only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.llm.components import smallest_reachable
from contactml.llm.signature_tree import link_sets
from contactml.llm.word_arrays import WordRule, mix, signed, slices, split_words, text_buffers, window_rows, windows
from contactml.session import stored

SHINGLE = 5
BANDS, ROWS = 40, 3
_RULE = WordRule.spaced(lower=True)
_SALTS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds."""
    words = split_words(*text_buffers(texts), _RULE)
    counts, owner = words.counts(), words.owners()
    rows, hashes = [], []
    for size in range(1, SHINGLE + 1):
        at = window_rows(words, size)
        at = at[(counts[owner[at]] == size) | (size == SHINGLE)]
        rows.append(owner[at])
        hashes.append(mix(windows(words.hashes, size)[at] + np.uint64(size)) if len(at) else np.empty(0, np.uint64))
    who, values = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((values, who))
    who, values = who[order], values[order]
    new = np.ones(len(who), bool)
    new[1:] = (who[1:] != who[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(who[new], np.arange(len(counts) + 1))


def _signatures(docs: DataFrame) -> DataFrame:
    """Size, 128-bit content key and routing keys of each document's set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, at = shingle_sets(part.column("text"))
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                begin = at[:-1][full]
                totals = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    totals[0, full] = np.add.reduceat(mix(values), begin)
                    totals[1, full] = np.add.reduceat(mix(values ^ _SALTS[0]), begin)
                    for i, salt in enumerate(_SALTS):
                        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + np.minimum.reduceat(values * salt, begin) + np.uint64(i))
                ends = np.zeros(len(sizes) + 1, np.int32)
                ends[1:] = np.cumsum(np.where(sizes > 0, BANDS, 0))
                routes = pa.ListArray.from_arrays(pa.array(ends), signed(keys.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), signed(totals[0]), signed(totals[1]), routes], ["doc_id", "n_shingles", "key", "check", "routes"])

    schema = "doc_id long, n_shingles long, key long, check long, routes array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def _groups(members: DataFrame) -> DataFrame:
    """Rows ``hub, node``: the smallest document of each shared key and all that share it."""
    keys = members.select(F.explode("routes").alias("route"), "node")
    shared = keys.groupBy("route").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    return keys.join(shared.select("route", "hub"), "route").select("hub", "node").distinct()


def _compare(groups: DataFrame, docs: DataFrame, sizes: DataFrame, block_shingles: int) -> DataFrame:
    """Links found in each group, cut into blocks of about ``block_shingles`` set members."""
    weights = groups.join(sizes, "node").groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = groups.join(weights, "hub").select("hub", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("node", "hub", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    work = placed.join(texts, "node").repartition("hub", "a", "b").sortWithinPartitions("hub", "a", "b", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []

        def links() -> Iterator[pa.RecordBatch]:
            node, own, sets = zip(*parts, strict=True)
            pairs = link_sets(list(sets), np.array(own) if current[1] != current[2] else None)
            if pairs:
                ids = np.array(node)[np.array(pairs)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["a", "b"])

        for batch in batches:
            for part in slices(batch, "text"):
                values, at = shingle_sets(part.column("text"))
                rows = zip(*(part.column(c).to_pylist() for c in ("hub", "a", "b", "node", "own")), strict=True)
                for i, (hub, a, b, node, own) in enumerate(rows):
                    if (hub, a, b) != current:
                        if len(parts) > 1:
                            yield from links()
                        current, parts = (hub, a, b), []
                    parts.append((node, own, values[at[i] : at[i + 1]].copy()))
        if len(parts) > 1:
            yield from links()

    return work.select("hub", "a", "b", "node", "own", "text").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    signatures = stored(_signatures(docs), "shingle-signatures")
    # Written first, so that the join reads shuffled rows directly: Spark splits a hot class of copies only then.
    classes = stored(signatures.where("n_shingles > 0").groupBy("key", "check").agg(F.min("doc_id").alias("node")), "shingle-classes")
    named = signatures.join(classes, ["key", "check"], "left")
    members = named.where("doc_id = node")
    links = _compare(_groups(members), docs, members.select("node", "n_shingles").distinct(), block_shingles)
    versions = (
        named.where("doc_id is not null and node is not null")
        .groupBy("doc_id")
        .agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select("a", F.explode("nodes").alias("b"))
    )
    component = smallest_reachable(links.union(versions))
    found = named.join(component, named["node"] == component["member"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("smallest", "node", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of rows with similar texts: the one with the smallest ``doc_id``.

    Rows are told apart by their texts alone: a ``doc_id`` that several texts share keeps
    them all, and copies go with or without one. Texts without words all stay.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    known = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    first = known.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*[f"`{c}`" for c in docs.columns])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The similarity join over every document of a folder of tables."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
