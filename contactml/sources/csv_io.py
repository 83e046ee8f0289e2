"""CSV tables with a header row, headerless raw CSV, and flat feature exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.sources.raw_lines import infer_positional_types, lines_from_files, parse_positional

TYPE_NAMES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def read_table(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | None = None,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read a CSV folder with a header row.

    Without ``schema`` the types are inferred, which costs one extra pass over
    the files (``sampling_ratio`` below 1 limits it on very large inputs).
    A missing path fails at once with Spark's ``PATH_NOT_FOUND`` error.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    return reader.csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header row; by default replace what ``path`` held."""
    df.write.mode(mode).option("header", True).csv(path)


def read_raw(spark: SparkSession, path: str, schema: T.StructType | None = None, width: int | None = None) -> DataFrame:
    """Read headerless CSV data files into positional columns ``_c0``, ``_c1``, ….

    With ``schema`` fields are parsed into it (damaged fields become null).
    Without it, :func:`infer_positional_types` first types ``width`` positions, or
    those of the longest line, in an extra pass like Spark's own inference.
    """
    lines = lines_from_files(spark, path)
    if schema is None:
        kinds = infer_positional_types(lines, width).orderBy("position").collect()
        schema = T.StructType(
            [T.StructField(f"_c{r['position']}", TYPE_NAMES[r["type"]]) for r in kinds]
        )
    return parse_positional(lines, schema)


def flatten_vector(
    df: DataFrame,
    vector_col: str,
    names: Sequence[str],
    keep: Sequence[str] = (),
    tail: Sequence[str] = (),
) -> DataFrame:
    """One double column per vector element, named ``names``, between ``keep`` and ``tail``."""
    arr = vector_to_array(F.col(vector_col))
    return df.select(*keep, *[arr[i].alias(n) for i, n in enumerate(names)], *tail)


def write_features(
    df: DataFrame,
    path: str,
    vector_col: str,
    names: Sequence[str],
    keep: Sequence[str] = (),
    tail: Sequence[str] = (),
) -> None:
    """Write a vector column as a flat CSV table with a header row (CSV cannot hold vectors)."""
    write_table(flatten_vector(df, vector_col, names, keep=keep, tail=tail), path)
