"""Exact ROC AUC of many models on the same rows, measured in bulk.

A search scores its validation rows with every candidate, which makes far more scores than
rows. Here tasks sum up whole batches of scores at a time: each batch becomes one row that
holds its distinct scores in order. Those rows are cut into ranges of scores, and each range
is merged by one task. The areas equal those of :func:`contactml.operators.metrics.roc_auc`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators.metrics import used_scores
from contactml.operators.projection import col

# Scores of one model that a task merges at once, about.
SCORES_PER_RANGE = 500_000
# Scores of all models that a task sums up at once, at least, where it has as many.
SCORES_AT_ONCE = 200_000
_COUNTS = "model int, {} bigint, scores array<double>, p array<double>, n array<double>"


@dataclass
class Area:
    """Rows of each class and the ROC AUC, which is None where a class is missing."""

    n_pos: int
    n_neg: int
    auc: float | None


def _steps() -> tuple[Callable, Callable, Callable]:
    """The functions that tasks run. They are made here so that workers get them whole and import only NumPy and Arrow."""
    at_once = SCORES_AT_ONCE

    def summed(scores: np.ndarray, p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct scores in order, with the positives and negatives at each."""
        distinct, place = np.unique(scores, return_inverse=True)
        return distinct, np.bincount(place, p, len(distinct)), np.bincount(place, n, len(distinct))

    def as_rows(second: str, rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int64(), *[pa.list_(pa.float64())] * 3)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["model", second, "scores", "p", "n"])

    def counted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        models, scores, labels = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        out = []
        for model in np.unique(models):
            own = models == model
            y = labels[own]
            found = summed(scores[own], y == 1, y == 0)
            out.append((model, len(found[0]), *found))
        return as_rows("size", out)

    def batch_counts(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= at_once:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    def range_totals(table: pa.Table) -> pa.Table:
        """Positives and negatives of one range of scores, and its pairs with the positive above; a tie counts one half."""
        _, p, n = summed(*(table[c].combine_chunks().flatten().to_numpy() for c in ("scores", "p", "n")))
        pairs = float(np.sum(p * (np.cumsum(n) - n / 2)))
        return pa.table({"model": table["model"][:1], "part": table["part"][:1], "p": [p.sum()], "n": [n.sum()], "pairs": [pairs]})

    return batch_counts, range_totals, as_rows


def roc_areas(df: DataFrame, score: str, label: str, model: str, scores_per_range: int = SCORES_PER_RANGE) -> dict[int, Area]:
    """The ROC AUC of each ``model`` (an int column) from rows ``(model, score, label)``.

    Rows with a null or NaN score or a null label are not used. The rows are read once. Only
    the totals of each range of scores reach the driver.
    """
    used = used_scores(df, score, label).select(col(model).cast("int"), col(score).cast("double"), col(label).cast("double"))
    batch_counts, range_totals, as_rows = _steps()
    # Scores of several models may come as a union with many small partitions.
    used = used.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = used.mapInArrow(batch_counts, _COUNTS.format("size")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        most = max((r["size"] for r in counts.groupBy("model").agg(F.sum("size").alias("size")).collect()), default=0)
        cuts = {}
        if most > scores_per_range:
            n_ranges = -(-most // scores_per_range)
            # Where the ranges lie only decides how evenly tasks are loaded: every 50th score of a batch is enough.
            marks = counts.select("model", F.explode(F.filter("scores", lambda _, i: i % 50 == 0)).alias("mark"))
            ends = F.percentile_approx("mark", [i / n_ranges for i in range(1, n_ranges)], 20 * n_ranges)
            cuts = {r["model"]: np.unique(r["ends"]) for r in marks.groupBy("model").agg(ends.alias("ends")).collect()}

        def cut(batches):
            for batch in batches:
                out = []
                for i, m in enumerate(batch.column("model").to_pylist()):
                    values = [batch.column(c)[i].values.to_numpy() for c in ("scores", "p", "n")]
                    edges = [0, *np.searchsorted(values[0], cuts.get(m, []), side="right"), len(values[0])]
                    out += [(m, k, *(v[a:b] for v in values)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                if out:
                    yield as_rows("part", out)

        parts = counts.mapInArrow(cut, _COUNTS.format("part"))
        totals = parts.groupBy("model", "part").applyInArrow(range_totals, "model int, part bigint, p double, n double, pairs double").collect()
    finally:
        counts.unpersist()
    ranges = defaultdict(list)
    for r in sorted(totals, key=lambda r: (r["model"], r["part"])):
        ranges[r["model"]].append(r)
    found = {}
    for m, rows in ranges.items():
        pairs = below = pos = 0
        for r in rows:
            pairs += r["pairs"] + r["p"] * below
            below += r["n"]
            pos += r["p"]
        found[m] = Area(int(pos), int(below), pairs / (pos * below) if pos and below else None)
    return found
