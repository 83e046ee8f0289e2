"""ARFF-style header files turned into ordered column catalogs.

A header file lists a dataset's feature names on its ``@inputs`` line; the
data lines carry those features in that order and then the label. Header
lines are handled as a DataFrame ``(dataset, header_path, line_no, text)`` so
that any number of header files is parsed in one Spark job and nothing is
parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.functions.fields import field_count, split_fields

INPUTS_MARKER = "@inputs"


def header_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read header files (a file, folder or glob) as one row per text line.

    ``dataset`` is the file name without its extension and ``line_no`` is
    1-based. Each file is read whole, since header files are small.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("header_path"), F.col("value")
    )
    lines = files.select(
        "header_path",
        F.posexplode(F.split("value", "\n", -1)).alias("pos", "text"),
        F.size(F.split("value", "\n", -1)).alias("n_lines"),
    )
    # A final newline leaves one empty piece that is not a line of the file.
    lines = lines.where(~((F.col("pos") == F.col("n_lines") - 1) & (F.col("text") == "")))
    return lines.select(
        F.regexp_extract("header_path", r"([^/]+?)(\.[^./]*)?$", 1).alias("dataset"),
        "header_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "text",
    )


def header_columns(header_lines: DataFrame, label: str = "class") -> DataFrame:
    """Ordered column names of each dataset's data lines: features, then the label.

    Per dataset the first line (by ``line_no``) containing ``@inputs`` counts;
    matching is case-sensitive and later ``@inputs`` lines are ignored. One
    trailing carriage return is dropped, every ``@inputs`` and every space is
    removed, and the rest is split on commas. A dataset without such a line
    gets no rows.

    Returns ``(dataset, header_path, position, name)``.
    """
    first = (
        header_lines.where(F.col("text").contains(INPUTS_MARKER))
        .groupBy("dataset", "header_path")
        .agg(F.min_by("text", "line_no").alias("text"))
    )
    cleaned = F.regexp_replace(
        F.regexp_replace(F.regexp_replace("text", r"\r\z", ""), INPUTS_MARKER, ""), " ", ""
    )
    names = F.array_append(split_fields(cleaned), F.lit(label))
    return first.select(
        "dataset", "header_path", F.posexplode(names).alias("position", "name")
    ).select("dataset", "header_path", F.col("position").cast("int"), "name")


def header_check(header_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each header's name count with the field count of its data lines.

    ``n_names`` counts feature names (label excluded; null without an
    ``@inputs`` line). ``n_fields`` is the most common comma-separated field
    count among the dataset's non-blank lines, the smaller on a tie. Both are
    aggregates, so the data lines are reduced map-side before any shuffle.

    Returns ``(dataset, header_path, n_names, n_fields, status)`` with status
    ``ok``, ``no_inputs``, ``no_lines``, ``too_few_names`` or ``too_many_names``.
    """
    datasets = header_lines.select("dataset", "header_path").distinct()
    names = (
        header_columns(header_lines)
        .groupBy("dataset")
        .agg((F.count("*") - 1).cast("int").alias("n_names"))
    )
    field_counts = (
        lines.where(F.col("text") != "")
        .groupBy("dataset", field_count(F.col("text")).alias("n_fields"))
        .agg(F.count("*").alias("n"))
    )
    modes = field_counts.groupBy("dataset").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("n_fields"))).alias("mode")
    ).select("dataset", F.col("mode.n_fields").cast("int").alias("n_fields"))
    out = datasets.join(names, "dataset", "left").join(modes, "dataset", "left")
    n_names, n_fields = F.col("n_names"), F.col("n_fields")
    status = (
        F.when(n_names.isNull(), "no_inputs")
        .when(n_fields.isNull(), "no_lines")
        .when(n_names + 1 < n_fields, "too_few_names")
        .when(n_names + 1 > n_fields, "too_many_names")
        .otherwise("ok")
    )
    return out.select("dataset", "header_path", "n_names", "n_fields", status.alias("status"))
