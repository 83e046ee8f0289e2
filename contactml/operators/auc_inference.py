"""Confidence intervals for ROC AUC, and tests whether two areas differ, by DeLong's method.

The placement of a positive row is the share of negative rows that score lower, that of a
negative row the share of positive rows that score higher; equal scores count one half.
The mean placement is the area, and the placements' variances give its standard error.
Two models that scored the same rows are compared by the differences of their placements,
which takes into account that both tend to find the same rows hard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactml.operators import metrics
from contactml.operators.projection import col

# Half the width of a 95% interval, in standard errors.
Z95 = 1.96
_TIE = 1e-9


def _placements() -> tuple[Column, Column]:
    """Placement of a positive and of a negative row at a step of the score curve; null where the other class is absent."""
    positive = F.try_divide(F.col("neg_below") + F.col("n") / 2, F.col("tot_neg"))
    return positive, F.try_divide(F.col("tot_pos") - F.col("pos_below") - F.col("p") / 2, F.col("tot_pos"))


def _variance(weight: str, value: Column, total: Column) -> Column:
    """Sample variance of a value that ``weight`` rows share."""
    square, plain = F.sum(F.col(weight) * value * value), F.sum(F.col(weight) * value)
    return F.greatest(F.try_divide(square - plain * plain / total, total - 1), F.lit(0.0))


def auc_interval(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), z: float = Z95) -> DataFrame:
    """ROC AUC of each group with its standard error and confidence interval.

    ``(by…, n_pos, n_neg, auc, se, low, high)``; rows are used as in
    :func:`contactml.operators.metrics.roc_auc`. The interval is null where a class has
    fewer than two rows.
    """
    by = list(by)
    steps = metrics.score_steps(df, score, label, by).where("tot_pos > 0 and tot_neg > 0")
    n_pos, n_neg = F.max("tot_pos"), F.max("tot_neg")
    positive, negative = _placements()
    variance = _variance("p", positive, n_pos) / n_pos + _variance("n", negative, n_neg) / n_neg
    out = steps.groupBy(*by).agg(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        (F.sum(F.col("p") * positive) / n_pos).alias("auc"),
        F.when((n_pos > 1) & (n_neg > 1), F.sqrt(variance)).alias("se"),
    )
    return out.select("*", (F.col("auc") - z * F.col("se")).alias("low"), (F.col("auc") + z * F.col("se")).alias("high"))


def auc_differences(shared: DataFrame, by: Sequence[str], label: str = "label", scores: tuple[str, str] = ("score_a", "score_b"), z: float = Z95) -> DataFrame:
    """Whether two scores of the same rows differ in ROC AUC, for each group.

    ``shared`` has a 0/1 label and both scores in each row; it is read twice.
    ``(by…, n_pos, n_neg, diff, se, low, high, differs)``: ``diff`` is the first area
    minus the second. What follows is null where a class has fewer than two rows.
    """
    by = list(by)
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), col(s).cast("double").alias("score")) for s in scores]))
    steps = metrics.score_steps(shared.select(*by, col(label).alias("label"), sides.alias("s")).select(*by, "label", "s.*"), by=[*by, "side"])
    placed = shared.select(*by, col(label).alias("label"), *[col(s).cast("double").alias(s) for s in scores])
    positive, negative = _placements()
    for s in scores:
        own = steps.where(F.col("side") == s).select(*by, F.col("score").alias(s), positive.alias(f"{s}_1"), negative.alias(f"{s}_0"))
        placed = placed.join(own, [*by, s])
    first, second = scores
    up = F.when(F.col("label") == 1, F.col(f"{first}_1") - F.col(f"{second}_1"))
    down = F.when(F.col("label") == 0, F.col(f"{first}_0") - F.col(f"{second}_0"))
    n_pos, n_neg = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    out = placed.groupBy(*by).agg(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        F.avg(up).alias("mean"),
        F.sqrt(F.var_samp(up) / n_pos + F.var_samp(down) / n_neg).alias("error"),
    )
    known = (F.col("n_pos") > 1) & (F.col("n_neg") > 1)
    diff, se = F.when(known, F.col("mean")), F.when(known, F.col("error"))
    return out.select(
        *by,
        "n_pos",
        "n_neg",
        diff.alias("diff"),
        se.alias("se"),
        (diff - z * se).alias("low"),
        (diff + z * se).alias("high"),
        ((F.abs(diff) > z * se) & (F.abs(diff) > _TIE)).alias("differs"),
    )

