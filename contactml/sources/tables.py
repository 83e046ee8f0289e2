"""Access to the project's Parquet tables in a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("header_lines", "pair_lines", "train_rows", "model_scores", "score_requests")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column selection at the scan (predicate
    pushdown and column pruning), so callers can project freely.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A name for the present state of some tables: it changes when a file is added, removed or rewritten.

    Only paths, sizes and times of the files are read, not what they hold.
    """
    found = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{base_dir.rstrip('/')}/{name}.parquet")
        state = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        found.append(tuple(files.agg(F.bit_xor(state), F.count("*")).collect()[0]))
    return hashlib.md5(repr((names, found)).encode()).hexdigest()[:16]
