"""Class counts, imbalance ratio and per-feature ranges.

All are single aggregations, so Spark combines partial results map-side and
shuffles at most one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators.projection import col


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value; null and unexpected values are groups of their own."""
    return df.groupBy(col(label).alias(label)).agg(F.count("*").alias("n"))


def class_ratio(df: DataFrame, label: str, positive=1, negative=0) -> DataFrame:
    """``(n_pos, n_neg, ratio)``: positives ÷ negatives, null without negatives."""
    counts = df.agg(
        F.count_if(col(label) == F.lit(positive)).alias("n_pos"),
        F.count_if(col(label) == F.lit(negative)).alias("n_neg"),
    )
    return counts.select(
        "n_pos", "n_neg", F.try_divide(F.col("n_pos").cast("double"), F.col("n_neg")).alias("ratio")
    )


def feature_ranges(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(position, feature, lo, hi)``: each feature's minimum and maximum as doubles."""
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.min(col(n)).cast("double").alias(f"lo{i}"), F.max(col(n)).cast("double").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(n).alias("feature"),
            F.col(f"lo{i}").alias("lo"),
            F.col(f"hi{i}").alias("hi"),
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def feature_ranges_by_class(df: DataFrame, names: Sequence[str], label: str) -> DataFrame:
    """``(label, feature, n, lo, hi, mean)`` per label value and feature."""
    aggs = [F.count("*").alias("n")]
    for i, n in enumerate(names):
        aggs += [
            F.min(col(n)).cast("double").alias(f"lo{i}"),
            F.max(col(n)).cast("double").alias(f"hi{i}"),
            F.avg(col(n)).cast("double").alias(f"mean{i}"),
        ]
    wide = df.groupBy(col(label).alias(label)).agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("feature"),
            F.col(f"lo{i}").alias("lo"),
            F.col(f"hi{i}").alias("hi"),
            F.col(f"mean{i}").alias("mean"),
        )
        for i, n in enumerate(names)
    ]
    return wide.select(col(label), "n", F.inline(F.array(*rows))).select(
        col(label), "feature", "n", "lo", "hi", "mean"
    )
