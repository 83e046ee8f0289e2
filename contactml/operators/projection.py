"""Renaming, column selection, the examples convention, class filters and previews.

Column names may hold characters that SQL text would misread (such as ``-``),
so columns are always referenced as column objects, never spliced into SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A reference to a top-level column whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position in one projection."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the order given."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[col(n) for n in names])


def as_examples(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keep: Sequence[str] = (),
    output: str = "features",
) -> DataFrame:
    """``keep`` columns, the features as an array of doubles, and the label as a double.

    Nulls stay null elements; this is a presentation, not a validation (see
    :func:`contactml.operators.features.assemble` for the strict form).
    """
    return df.select(
        *[col(k) for k in keep],
        F.array(*[col(c).cast("double") for c in features]).alias(output),
        col(label).cast("double").alias("label"),
    )


def rows_of_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows whose label equals ``value``; a null label matches no value."""
    return df.where(col(label) == F.lit(value))


def preview(df: DataFrame, columns: Sequence[str], n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k)."""
    ordered = df.orderBy(*[col(c) for c in order_by]) if order_by else df
    return ordered.limit(n).select(*[col(c) for c in columns])
