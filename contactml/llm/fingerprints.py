"""Document fingerprints by one-permutation MinHash, in DataFrame functions alone.

A text's five-word shingles are hashed once. The top bits of a hash name its bin, and
each bin keeps its smallest hash. An empty bin borrows from another one, whose number a
hash of the bin chooses, again and again until it isn't empty (optimal densification).
Four low-order bits of each bin's value are stored, 16 bins in a long. Two fingerprints
agree in a bin by chance once in 16 times; ``likeness`` takes that share off and gives
an estimate of the Jaccard similarity of the shingle sets, with a standard error of at
most 0.034.

Words stand between ASCII white space and are taken unchanged. A text of fewer than five
words is one shingle. Null texts and texts without words have an empty fingerprint,
which is like another empty one and like nothing else.

``compare_edits`` shows how fingerprints follow an edit: it replaces each text's last
quarter by the start of the next document's. Rows are ordered by ``doc_id``, equal ids by
text, rows without an id first. Repeated rows are neighbours of each other, a single row
is its own, and an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
# The bits of a hash below those that name its bin.
_REST = (1 << (64 - BIN_BITS)) - 1
_LOW_BITS = 4
_LANES = 64 // _LOW_BITS
# Bins that an empty bin tries by hash before it ranks all filled ones.
_TRIES = 20
_FIRST_ID = -(1 << 63)


def _bin(value: Column) -> Column:
    """The bin of a hash, from 0. Hashes in rising order have bins in rising order."""
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def with_fingerprint(df: DataFrame, text: Column, output: str) -> DataFrame:
    """Add ``output``: the fingerprint of ``text`` as an array of longs."""
    step = f"_{output}"
    at = lambda array, place: F.get(array, place.cast("int"))
    spaced = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    df = df.withColumn(step, F.transform(F.array_remove(spaced, ""), lambda w: F.xxhash64(w)))
    words = F.col(step)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[at(words, i + k) for k in range(SHINGLE)]))
    # A last value closes each bin, so that every bin has a first one after sorting.
    ends = F.array(*[F.lit((b << (64 - BIN_BITS)) | _REST).cast("long") for b in range(-BINS // 2, BINS // 2)])
    df = df.withColumn(step, F.when(F.size(words) > 0, F.sort_array(F.concat(shingles, ends))))
    hashes = F.col(step)
    is_first = lambda h, i: (i == 0) | (_bin(h) != _bin(at(hashes, i - 1)))
    is_end = lambda h: h.bitwiseAND(_REST) == _REST
    df = df.withColumn(step, F.transform(F.filter(hashes, is_first), lambda h: F.when(~is_end(h), h)))
    bins = F.col(step)
    df = df.withColumn(f"{step}_full", F.filter(bins, lambda h: h.isNotNull()))
    full = F.col(f"{step}_full")

    def filled(value: Column, i: Column) -> Column:
        tries = [at(bins, F.pmod(F.hash(i, F.lit(k)), BINS)) for k in range(_TRIES)]
        ranked = F.array_min(F.transform(full, lambda h: F.struct(F.xxhash64(i, _bin(h)).alias("rank"), h.alias("h"))))
        return F.coalesce(value, *tries, ranked["h"])

    low = F.transform(bins, lambda h, i: F.xxhash64(filled(h, i), i).bitwiseAND((1 << _LOW_BITS) - 1))
    df = df.withColumn(step, low)
    pack = lambda g: reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(at(F.col(step), g * _LANES + k), _LOW_BITS * k) for k in range(_LANES)])
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS // _LANES - 1)), pack)
    df = df.withColumn(output, F.when(F.col(step).isNotNull(), packed).otherwise(F.array().cast("array<long>")))
    return df.drop(step, f"{step}_full")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    ones = sum(1 << (_LOW_BITS * k) for k in range(_LANES))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(reduce(lambda u, v: u.bitwiseOR(v), [F.shiftrightunsigned(bits, k) for k in range(_LOW_BITS)]).bitwiseAND(ones))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d)
    chance = 2.0**-_LOW_BITS
    found = F.greatest((1 - differ / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), found).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Deal rows out by ranges of ``place``, each range followed by a copy of the row that comes next.

    Only the bounds of the ranges, some for each shuffle partition, reach the driver.
    """
    ranges = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.5 / ranges)
    splits = [-float("inf"), *(sorted(set(found)) or [0.0]), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(docs)
    firsts = docs.groupBy("range").agg(F.min("place").alias("place"))
    around = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    before = firsts.select("place", F.coalesce(F.lag("range").over(around), last).alias("before"))
    own = F.struct("range", F.lit(False).alias("is_copy"))
    copy = F.struct(F.col("before").alias("range"), F.lit(True).alias("is_copy"))
    joined = docs.join(F.broadcast(before), "place", "left")
    to = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    return joined.withColumn("to", to).drop("range", "before").select("*", "to.*").drop("to")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited text, and what they say about their likeness.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(_FIRST_ID)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_fingerprint(_in_ranges(rows), F.col("text"), "own")
    order = Window.partitionBy("range").orderBy("is_copy", "place", "text")
    after = lambda c: F.lead(c).over(order).alias(f"next_{c}")
    rows = rows.select("*", after("text"), after("own")).where("not is_copy")
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    return with_fingerprint(rows, F.col("edited"), "other").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document of a folder of tables and of its edited text."""
    return compare_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
