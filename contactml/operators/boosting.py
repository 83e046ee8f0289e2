"""Boosted trees that stop once validation rows no longer gain.

Every round fits one regression tree to what the trees before it leave unexplained: each
fit row's distance from its label, divided by the variance of its predicted probability
and weighted with it. A leaf's mean is then the Newton step of the logistic loss. The sum
of all trees so far is kept beside each row, so a round reads the rows with one new tree
instead of scoring them with the whole ensemble. Training can't stop before some rounds have
followed the best one, so the validation rows are measured for all of these rounds at once.

The result is an ordinary pipeline of assembler, scaler, trees and their sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactml.operators.classifiers import LABEL, with_label
from contactml.operators.features import SCALED, fit_scaler
from contactml.operators.metrics import roc_auc
from contactml.session import fixed_layout, work_root

# Rounds after which the sums are written to the checkpoint folder, which bounds what a lost executor costs.
CHECKPOINT_EVERY = 10
# Largest correction of one row, so that rows predicted with near certainty don't outweigh a leaf.
MAX_TARGET = 4.0


@dataclass
class Boosted:
    """The model of the best round, and the ROC AUC on the validation rows after each round."""

    model: PipelineModel
    valid_auc: list[float]
    n_fit: int
    n_valid: int

    @property
    def best_round(self) -> int:
        """The round with the highest validation area, counted from 1; the earliest on a tie."""
        return _best(self.valid_auc)


def _best(areas: Sequence[float]) -> int:
    """The earliest round with the highest area, counted from 1; 0 before the first."""
    return areas.index(max(areas)) + 1 if areas else 0


def _chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _with_sums(held: DataFrame, trees: Sequence, step: float) -> DataFrame:
    """The rows with ``margins``: the sum of all trees after each of the given ones, which follow the last sum there."""
    sums = [F.element_at("margins", -1)]
    for tree in trees:
        held = tree.transform(held)
        sums.append(sums[-1] + step * F.col(tree.getPredictionCol()))
    return held.select(SCALED, LABEL, F.array(*sums[1:]).alias("margins"))


def _areas(held: DataFrame) -> list[float]:
    """ROC AUC of each of the rows' sums, all from one pass."""
    scores = held.select(LABEL, F.posexplode("margins").alias("nth", "margin")).withColumn("chance", _chance(F.col("margin")))
    return [r["auc"] for r in sorted(roc_auc(scores, "chance", LABEL, ["nth"]).collect(), key=lambda r: r["nth"])]


def _summed(trees: Sequence, scaler: PipelineModel, step: float) -> PipelineModel:
    """One pipeline that adds the trees up to the ``probability`` vector of both classes."""
    # Added in the order of the rounds, so that scores tie exactly where they did in training.
    margin = " + ".join(["0D", *(f"{step!r}D * {tree.getPredictionCol()}" for tree in trees)])
    odds = SQLTransformer(statement=f"SELECT *, 1 / (1 + exp({margin})) AS boosted_0, 1 / (1 + exp(-({margin}))) AS boosted_1 FROM __THIS__")
    both = VectorAssembler(inputCols=["boosted_0", "boosted_1"], outputCol="probability")
    return PipelineModel([*scaler.stages, *trees, odds, both])


def boost(
    fit_rows: DataFrame,
    valid_rows: DataFrame,
    names: Sequence[str],
    label: str,
    max_rounds: int = 100,
    patience: int = 10,
    step: float = 0.3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 31,
) -> Boosted:
    """Add trees until ``patience`` rounds in a row bring no higher validation ROC AUC, at most ``max_rounds``.

    Each tree's part in the sum is multiplied by ``step``. Fails when the validation rows
    lack a class, since no round could then be told from another.
    """
    work_root(fit_rows.sparkSession)  # names the checkpoint folder where the session has none
    fit_rows = fixed_layout(with_label(fit_rows, label))
    scaler = fit_scaler(fit_rows, names)
    parts = (fit_rows, fixed_layout(with_label(valid_rows, label)))
    rows, held = (scaler.transform(df).select(SCALED, LABEL, F.lit(0.0).alias("margin")) for df in parts)
    rows, held = rows.persist(StorageLevel.MEMORY_AND_DISK), held.select(SCALED, LABEL, F.array("margin").alias("margins")).persist(StorageLevel.MEMORY_AND_DISK)
    target = (F.col(LABEL) - F.col("chance")) / F.col("weight")
    trees, areas, before = [], [], None
    try:
        classes = roc_auc(held.withColumn("margin", F.lit(0.0)), "margin", LABEL).collect()[0]
        n_fit, n_valid = rows.count(), classes["n_pos"] + classes["n_neg"]
        # However the rounds to come turn out, training goes on for ``patience`` rounds after the best so far.
        while len(areas) < (rounds := min(max_rounds, max(_best(areas), 1) + patience)):
            for nth in range(len(trees) + 1, rounds + 1):
                left = rows.withColumn("chance", _chance(F.col("margin"))).withColumn("weight", F.greatest(F.col("chance") * (1 - F.col("chance")), F.lit(1e-6)))
                left = left.withColumn("target", F.greatest(F.least(target, F.lit(MAX_TARGET)), F.lit(-MAX_TARGET)))
                tree = DecisionTreeRegressor(
                    featuresCol=SCALED, labelCol="target", weightCol="weight", predictionCol=f"tree_{nth}", maxDepth=max_depth, maxBins=max_bins, seed=seed
                ).fit(left)
                trees.append(tree)
                if before is not None:
                    before.unpersist()  # the fit has read and cached every row of this round
                after = tree.transform(rows).select(SCALED, LABEL, (F.col("margin") + step * F.col(f"tree_{nth}")).alias("margin"))
                if nth % CHECKPOINT_EVERY == 0:
                    after = after.checkpoint()
                before, rows = rows, after.persist(StorageLevel.MEMORY_AND_DISK)
            after = _with_sums(held, trees[len(areas) :], step).persist(StorageLevel.MEMORY_AND_DISK)
            areas += _areas(after)
            held.unpersist()
            held = after
    finally:
        for df in (before, rows, held):
            if df is not None:
                df.unpersist()
    return Boosted(_summed(trees[: _best(areas)], scaler, step), areas, n_fit, n_valid)
