"""Session-level helpers: shared work folders and row layout for model fits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one partition of a model fit holds at least, unless there are only a few partitions.
ROWS_PER_PARTITION = 20_000
LEAST_PARTITIONS = 12


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, models, exports and checkpoints.

    This is ``spark.checkpoint.dir`` or the folder given to
    ``SparkContext.setCheckpointDir``. Where neither is set, a folder below
    ``spark.sql.warehouse.dir`` takes its place, which executors share as well.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/work"
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the work root for one job's output."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame once to the shared folder and return it read from there."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fixed_layout(df: DataFrame) -> DataFrame:
    """Deal rows out by their values, in as many partitions as the session shuffles to.

    Model fits and their random draws depend on how rows are laid out. After this
    step the layout follows from the rows and ``spark.sql.shuffle.partitions`` alone,
    whatever the number of cores or the layout of the input. Few rows get fewer
    partitions, because a fit starts a task for each of them dozens or hundreds of times.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partitions > LEAST_PARTITIONS:
        partitions = min(partitions, max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION)))
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)
