"""Shuffling one column's values among all rows, and what a model loses by it.

Every row draws a number from its key, once for its place and once for its value. Rows in
the order of the first draw receive the values in the order of the second, so any row can
receive any row's value and each value stays as frequent as it was. Order and partitioning
of the input don't matter. Places are counted in ranges of the draw, so no task sorts all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactml.functions.draws import uniform_draw
from contactml.operators import classifiers, metrics
from contactml.operators.projection import col
from contactml.session import stored

_RANGES = 1024


def _placed(df: DataFrame, purpose: str, key: str, seed: int) -> DataFrame:
    """Add ``place``: each row's position from 0 in the order of its draw; equal keys must be copies of a row."""
    drawn = df.withColumn("_draw", uniform_draw(purpose, col(key), seed)).withColumn("_range", F.floor(F.col("_draw") * _RANGES))
    sizes = drawn.groupBy("_range").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_draw", col(key)))
    placed = drawn.join(F.broadcast(sizes), "_range").withColumn("place", F.col("_earlier") + within - 1)
    return placed.drop("_draw", "_range", "_earlier")


def shuffled_column(df: DataFrame, name: str, key: str, seed: int = 31) -> DataFrame:
    """The same rows with the values of ``name`` dealt out anew."""
    others = _placed(df.drop(name), "place", key, seed)
    values = _placed(df.select(col(key), col(name)), f"shuffle {name}", key, seed).drop(key)
    return others.join(values, "place").select(*[col(c) for c in df.columns])


def permutation_importance(model: PipelineModel, df: DataFrame, names: Sequence[str], label: str, key: str, seed: int = 31) -> DataFrame:
    """ROC AUC that a fitted model loses when one feature's values are shuffled among ``df``'s rows.

    ``(feature, base_auc, permuted_auc, importance, rank)``, the most important first in
    rank and equal ones in the order of ``names``. Without one of the classes all but
    ``feature`` and ``rank`` are null.
    """
    rows = stored(df.select(*dict.fromkeys([key, *names, label])), "importance-rows")
    scored = lambda d, at: classifiers.score(model, d, keep=[label]).select(F.lit(at).alias("at"), col(label).alias("label"), "score")
    parts = scored(rows, -1)
    for i, name in enumerate(names):
        parts = parts.union(scored(shuffled_column(rows, name, key, seed), i))
    found = {r["at"]: r["auc"] for r in metrics.roc_auc(parts, by=["at"]).collect()}
    base = found.get(-1)
    lost = [None if base is None else base - found[i] for i in range(len(names))]
    order = sorted(range(len(names)), key=lambda i: (-(lost[i] or 0.0), i))
    out = [(names[i], base, found.get(i), lost[i], order.index(i) + 1) for i in range(len(names))]
    return df.sparkSession.createDataFrame(out, "feature string, base_auc double, permuted_auc double, importance double, rank int")
