"""Running counts and feature ranges over raw data lines as they land.

Lines are judged exactly as in batch (:func:`contactml.sources.raw_lines.classify_lines`)
against per-dataset layouts computed once from the header files; the small
layout table is joined to the stream by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.sources import raw_lines


def outcome_counts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Streaming ``(dataset, outcome, n)``: lines per dataset and outcome."""
    classified = raw_lines.classify_lines(lines, layouts)
    return classified.groupBy("dataset", "outcome").agg(F.count("*").alias("n"))


def valid_class_counts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Streaming ``(dataset, class, n)``: valid lines per dataset and class."""
    classified = raw_lines.classify_lines(lines, layouts)
    return raw_lines.valid_lines(classified).groupBy("dataset", "class").agg(F.count("*").alias("n"))


def feature_range_state(lines: DataFrame, layouts: DataFrame, dataset: str, names: Sequence[str]) -> DataFrame:
    """Streaming one-row state: minimum and maximum of each named feature of one dataset's valid lines."""
    classified = raw_lines.classify_lines(lines, layouts)
    rows = raw_lines.extract_named_columns(classified, layouts, dataset, names)
    aggs = []
    for i, n in enumerate(names):
        c = F.col("`" + n + "`")
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    return rows.agg(*aggs)


def ranges_table(state: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn the one-row range state into ``(position, feature, lo, hi)``."""
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(n).alias("feature"),
            F.col(f"lo{i}").cast("double").alias("lo"),
            F.col(f"hi{i}").cast("double").alias("hi"),
        )
        for i, n in enumerate(names)
    ]
    return state.select(F.inline(F.array(*rows)))


def delivered_examples(lines: DataFrame, layouts: DataFrame, dataset: str, names: Sequence[str], aliases: Sequence[str]) -> DataFrame:
    """Streaming valid lines of one dataset with its named features, to be appended to a table.

    The stream keeps no state. :func:`contactml.sources.raw_lines.latest_deliveries`
    over the table gives each file line once, whatever the batches and restarts were.
    """
    classified = raw_lines.classify_lines(lines, layouts)
    keep = ["data_path", "line_no", "line_id", "landed_at"]
    rows = raw_lines.extract_named_columns(classified, layouts, dataset, names, keep=keep)
    return rows.withColumnsRenamed(dict(zip(names, aliases, strict=True)))
