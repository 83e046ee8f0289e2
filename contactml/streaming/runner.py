"""Running streaming aggregates to completion and reading their snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_snapshots(
    aggregate: DataFrame,
    checkpoint: str,
    output: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode over everything available now.

    After each micro-batch the whole current result (passed through
    ``finish`` when given) is written to ``<output>/batch_id=<n>``. The
    checkpoint lets a later call resume where this one stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = finish(batch) if finish is not None else batch
            result.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot written by :func:`run_snapshots`."""
    snaps = spark.read.parquet(output)
    newest = snaps.agg(F.max("batch_id")).collect()[0][0]
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def append_rows(rows: DataFrame, checkpoint: str, output: str, wait: bool = True) -> StreamingQuery:
    """Append a stream's rows to ``output`` over everything available now."""
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
