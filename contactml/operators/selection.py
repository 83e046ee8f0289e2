"""Ranking features by what each adds to those ranked before it.

A feature's worth is its mutual information with the label (relevance), less its mean
mutual information with the features already ranked (redundancy). A near-copy of a good
feature therefore comes late, however well it separates the classes by itself.

Values are put in bins of equal frequency, so only their order counts. How often each
two bins meet, over all pairs of features, is counted in one pass: each task multiplies a
matrix of 0/1 marks with itself and passes on the sums. With ``d`` features and ``b`` bins
these are at most ``(b * d) ** 2 / 2`` numbers a task, 45,000 for 30 features in ten bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators import metrics
from contactml.operators.projection import col
from contactml.session import stored

# Marks that a task holds at once; sums of so few are exact in single precision.
_MARKS = 4_000_000


@dataclass
class RankedFeature:
    """One feature's place in the ranking, and its position among the given ones."""

    rank: int
    position: int
    feature: str
    relevance: float
    redundancy: float

    @property
    def score(self) -> float:
        return self.relevance - self.redundancy


def _value_counts(rows: DataFrame) -> DataFrame:
    """How many rows have each value of each column; the label is the last column."""
    columns = F.posexplode(F.array_append("features", F.col("label")))
    values = rows.select(columns.alias("position", "value"), F.lit(1).alias("one"))
    return stored(metrics.score_counts(values, "value", "one", ["position"]), "value-counts")


def _bin_starts(counts: DataFrame, n_features: int, bins: int) -> list[np.ndarray]:
    """The smallest value in each bin of each feature. A value's bin tells how many tenths (or so) of all rows lie below it."""
    steps = metrics.steps_from_counts(counts, ["position"])
    bin_of = F.floor(bins * F.col("pos_below") / F.col("tot_pos"))
    starts: list[list[float]] = [[] for _ in range(n_features)]
    for r in steps.groupBy("position", bin_of.alias("bin")).agg(F.min("score").alias("start")).collect():
        starts[r["position"]].append(r["start"])
    return [np.sort(s) for s in starts]


def _joint_entropies(rows: DataFrame, starts: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, int]:
    """Entropy in nats of every two columns together, the label last, and the number of rows."""
    columns = [*starts, classes]
    first = np.cumsum([0, *map(len, columns)])
    width, owner = int(first[-1]), np.repeat(np.arange(len(columns)), [len(c) for c in columns])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((width, width))
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            values = np.column_stack([values, batch.column("label").to_numpy(zero_copy_only=False)])
            step = max(_MARKS // width, 1)
            for at in range(0, len(values), step):
                part = values[at : at + step]
                marks = np.zeros((len(part), width), np.float32)
                for i, own in enumerate(columns):
                    marks[np.arange(len(part)), first[i] + np.searchsorted(own, part[:, i], "right") - 1] = 1
                met += marks.T @ marks
        a, b = np.nonzero(np.triu(met))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, owner[a], owner[b], met[a, b].astype(np.int64))], ["a", "b", "x", "y", "n"])

    cells = rows.mapInArrow(count, "a long, b long, x long, y long, n long").groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
    pairs = cells.groupBy("x", "y").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("weighted")).collect()
    entropy, total = np.zeros((len(columns), len(columns))), 0
    for r in pairs:
        total = r["total"]
        entropy[r["x"], r["y"]] = entropy[r["y"], r["x"]] = np.log(total) - r["weighted"] / total
    return entropy, total


def mutual_information(df: DataFrame, names: Sequence[str], label: str, bins: int = 10) -> np.ndarray:
    """Mutual information in nats of every two columns, the label last; an empty matrix without rows.

    Rows with a null or NaN feature or a null label are not used. The frame is read once: its
    values are written to the work folder as numbers, and counted and filtered there, so that
    columns parsed from text are parsed once for each row.
    """
    values = df.select(F.array(*[col(n).cast("double") for n in names]).alias("features"), col(label).cast("double").alias("label"))
    # array_contains gives null for a row that has a null feature, which leaves that row out, too.
    complete = ~F.array_contains("features", F.lit(float("nan")))
    rows = stored(values, "feature-values").where(complete & F.col("label").isNotNull() & ~F.isnan("label"))
    counts = _value_counts(rows)
    classes = np.sort([r["score"] for r in counts.where(F.col("position") == len(names)).collect()])
    if not len(classes):
        return np.empty((0, 0))
    starts = _bin_starts(counts.where(F.col("position") < len(names)), len(names), bins)
    entropy, _ = _joint_entropies(rows, starts, classes)
    own = np.diag(entropy)
    return np.maximum(own[:, None] + own[None, :] - entropy, 0.0)


def rank_features(df: DataFrame, names: Sequence[str], label: str, bins: int = 10) -> list[RankedFeature]:
    """All features, each with the highest relevance less redundancy among those not ranked before it.

    Equal scores, after rounding to nine decimals, go to the earlier name. Without usable rows no feature is ranked.
    """
    shared = mutual_information(df, names, label, bins)
    if not len(shared):
        return []
    left, ranked = list(range(len(names))), []
    redundancy = np.zeros(len(names))
    while left:
        mean = redundancy / max(len(ranked), 1)
        best = max(left, key=lambda i: (round(shared[i, -1] - mean[i], 9), -i))
        ranked.append(RankedFeature(len(ranked) + 1, best, names[best], float(shared[best, -1]), float(mean[best])))
        left.remove(best)
        redundancy += shared[:-1, best]
    return ranked
