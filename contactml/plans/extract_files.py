"""Extract a named, narrow table from a header file and raw headerless CSV files.

This is the file-based form of the extract: the header file names the
columns of the data files; lines are validated against it, damaged lines
are quarantined, and the requested columns of the valid lines are kept and
optionally written as CSV with a header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.sources import headers, raw_lines
from contactml.sources.csv_io import read_table, write_table


def extract_files(
    spark: SparkSession,
    header_path: str,
    data_path: str,
    columns: Sequence[str],
    label: str = "class",
    out: str | None = None,
    quarantine_out: str | None = None,
) -> DataFrame:
    """The named columns, in the order asked, of the valid lines of ``data_path``.

    Fails when the header has no ``@inputs`` line, when its name count does
    not match the data's usual field count, or when it lacks a requested
    column. With ``out`` the extract is written there (replacing earlier
    output) and read back with the types that its values have; otherwise
    features are doubles. With ``quarantine_out`` rejected lines are written
    as Parquet with their reasons.
    """
    header_lines = headers.header_lines_from_files(spark, header_path)
    datasets = [r["dataset"] for r in header_lines.select("dataset").distinct().limit(2).collect()]
    if len(datasets) != 1:
        raise ValueError(f"expected one header file at {header_path}, found {"none" if not datasets else "several"}")
    dataset = datasets[0]
    lines = raw_lines.lines_from_files(spark, data_path).select(
        F.lit(dataset).alias("dataset"),
        "data_path",
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        "text",
    )
    layouts = raw_lines.dataset_layouts(header_lines, lines, label)
    classified = raw_lines.classify_lines(lines, layouts)
    features = [c for c in columns if c != label]
    result = raw_lines.extract_named_columns(classified, layouts, dataset, features, label, as_text=out is not None)
    result = result.select(*[f"`{c}`" for c in columns])
    if quarantine_out is not None:
        raw_lines.quarantine(classified).write.mode("overwrite").parquet(quarantine_out)
    if out is None:
        return result
    write_table(result, out)
    return read_table(spark, out)
