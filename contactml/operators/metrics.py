"""Exact and sketched ROC and precision-recall areas, hard AUC and confusion counts.

Exact areas need, for every distinct score, the number of positives and
negatives below it: a prefix sum over scores in order. A window over a whole
group would put one group (for example a model run holding a third of all
rows) into one task. Instead the prefix sums are computed in two levels:

1. rows are reduced to one row per group and distinct score (map-side
   combine, then a shuffle on group and score);
2. each distinct score gets a bucket from score quantiles (a short sorted
   list of cut points computed once over the scores), so buckets are ordered
   and roughly equal in size;
3. a small table of per-bucket totals gives, by a window over at most a few
   thousand buckets per group, the counts below each bucket;
4. a window partitioned by group *and* bucket adds the counts below each
   score within its bucket.

The join in step 4 and its window share one hash partitioning on
``(group, bucket)``, so the hot group is spread over many tasks and there is
no extra shuffle. Results agree with a single sorted pass exactly.

A tied positive/negative pair counts one half in ROC AUC. The PR curve runs
through ``(recall, precision)`` at every distinct threshold from the highest
score down, starting at ``(0, precision at the highest score)``; its area is
taken by trapezoids (this is not average precision).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactml.operators.projection import col
from contactml.session import stored

# Score buckets per curve. A group's distinct scores are spread over as many window
# partitions; callers with very many distinct scores can ask for more.
SCORE_BUCKETS = 1024


def used_scores(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows whose score is neither null nor NaN and whose label is present."""
    s = col(score)
    return df.where(s.isNotNull() & ~F.isnan(s) & col(label).isNotNull())


def _score_cuts(df: DataFrame, score: str, n_buckets: int | None) -> list[float]:
    """Strictly increasing bucket boundaries from approximate score quantiles."""
    if n_buckets is None:
        n_buckets = SCORE_BUCKETS
    if n_buckets <= 1:
        inner = []
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        qs = df.approxQuantile(score, probs, 1.0 / (2 * n_buckets))
        inner = sorted({float(q) for q in qs if q is not None and math.isfinite(q)})
    # Bucketizer needs at least one inner cut; any value keeps the order.
    return [-math.inf, *(inner or [0.0]), math.inf]


def score_counts(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``(by…, score, p, n)``: positives and negatives per group and distinct score.

    Partial counts are combined map-side, so a score shared by very many rows
    costs one row per task before the shuffle.
    """
    used = used_scores(df, score, label)
    y = col(label)
    return used.groupBy(*[col(b).alias(b) for b in by], col(score).cast("double").alias("score")).agg(
        F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")
    )


def score_steps(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """One row per group and distinct score with the counts a curve needs.

    Columns: the ``by`` columns, ``score``, ``p`` and ``n`` (positives and
    negatives at that score), ``pos_below``, ``neg_below`` and ``rank_below``
    (positives, negatives and distinct scores strictly below it in its
    group), and the group totals ``tot_pos``, ``tot_neg`` and ``tot_distinct``.
    The rows are read once: their counts are written to the work folder, and
    the bucket boundaries are taken from there.
    """
    return steps_from_counts(stored(score_counts(df, score, label, by), "score_counts"), by, n_buckets)


def steps_from_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """:func:`score_steps` from counts ``(by…, score, p, n)`` with one row per group and score.

    ``counts`` is read twice: the bucket boundaries are approximate quantiles of
    its distinct scores.
    """
    by = list(by)
    cuts = _score_cuts(counts.select("score"), "score", n_buckets)
    bucketed = Bucketizer(splits=cuts, inputCol="score", outputCol="bucket").transform(counts)

    totals = bucketed.groupBy(*by, "bucket").agg(
        F.sum("p").alias("bp"), F.sum("n").alias("bn"), F.count("*").alias("bd")
    )
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    totals = totals.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("neg_before"),
        F.coalesce(F.sum("bd").over(before), F.lit(0)).alias("rank_before"),
        F.sum("bp").over(whole).alias("tot_pos"),
        F.sum("bn").over(whole).alias("tot_neg"),
        F.sum("bd").over(whole).alias("tot_distinct"),
    )
    joined = bucketed.join(totals, [*by, "bucket"])
    within = (
        Window.partitionBy(*by, "bucket")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *by,
        "score",
        "p",
        "n",
        (F.col("pos_before") + F.sum("p").over(within) - F.col("p")).alias("pos_below"),
        (F.col("neg_before") + F.sum("n").over(within) - F.col("n")).alias("neg_below"),
        (F.col("rank_before") + F.row_number().over(within) - 1).alias("rank_below"),
        "tot_pos",
        "tot_neg",
        "tot_distinct",
    )


def _guard(value: Column, n_pos: Column, n_neg: Column, fail: bool, what: str) -> Column:
    """Null (or, for a single unnamed input, an error) when a class is absent."""
    both = (n_pos > 0) & (n_neg > 0)
    if fail:
        msg = F.concat(
            F.lit(f"{what} needs both classes; positive/negative rows: "),
            F.coalesce(n_pos, F.lit(0)).cast("string"),
            F.lit("/"),
            F.coalesce(n_neg, F.lit(0)).cast("string"),
        )
        return F.when(both, value).otherwise(F.raise_error(msg))
    return F.when(both, value)


def _roc_terms() -> Column:
    return F.col("p") * (F.col("neg_below") + F.col("n") / F.lit(2.0))


def _pr_terms() -> Column:
    tp = F.col("tot_pos") - F.col("pos_below")
    fp = F.col("tot_neg") - F.col("neg_below")
    prev_tp = tp - F.col("p")
    prev_fp = fp - F.col("n")
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), F.col("tot_pos"))
    prev_recall = F.try_divide(prev_tp.cast("double"), F.col("tot_pos"))
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(
        F.try_divide(prev_tp.cast("double"), prev_tp + prev_fp)
    )
    return (recall - prev_recall) * (precision + prev_precision) / F.lit(2.0)


def roc_auc(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """ROC AUC of a continuous score per group: ``(by…, n_pos, n_neg, auc)``.

    Label 1 is positive and 0 negative; rows with a null or NaN score or a
    null label are not used. ``auc`` is null for a group lacking a class;
    without ``by`` such input is an error.
    """
    by = list(by)
    return roc_auc_from_steps(score_steps(df, score, label, by, n_buckets), by)


def roc_auc_from_steps(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC per group from :func:`score_steps` or :func:`steps_from_counts` rows."""
    by = list(by)
    out = steps.groupBy(*by).agg(
        F.max("tot_pos").alias("n_pos"),
        F.max("tot_neg").alias("n_neg"),
        F.sum(_roc_terms()).alias("num"),
    )
    auc = F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg"))
    return out.select(*by, "n_pos", "n_neg", _guard(auc, F.col("n_pos"), F.col("n_neg"), not by, "ROC AUC").alias("auc"))


def pr_auc(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Area under the precision-recall curve per group: ``(by…, auc)``.

    Null for a group lacking a class; without ``by`` such input is an error.
    """
    by = list(by)
    steps = score_steps(df, score, label, by, n_buckets)
    out = steps.groupBy(*by).agg(
        F.max("tot_pos").alias("n_pos"), F.max("tot_neg").alias("n_neg"), F.sum(_pr_terms()).alias("area")
    )
    return out.select(*by, _guard(F.col("area"), F.col("n_pos"), F.col("n_neg"), not by, "PR AUC").alias("auc"))


def sketched_counts(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), points: int = 1000, k: int = 4096) -> DataFrame:
    """Like :func:`score_counts`, but with at most ``points`` scores of each class, from quantile sketches.

    Each class's scores are summed up in a mergeable sketch, so the rows are read once
    and no task holds more than a few sketches of fixed size (about 100 KB at ``k`` =
    4096). Every quantile stands for an equal part of its class.
    """
    value = col(score).cast("double")
    shares = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    found = used_scores(df, score, label).groupBy(*[col(b).alias(b) for b in by]).agg(
        *[F.struct(F.count_if(col(label) == y).alias("rows"), F.kll_sketch_agg_double(F.when(col(label) == y, value), k).alias("sketch")).alias(c) for c, y in (("n", 0), ("p", 1))]
    )
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("side"), F.col(f"{c}.rows"), F.col(f"{c}.sketch")) for c in "np"]))
    quantiles = found.select(*by, sides.alias("s")).where("s.rows > 0").select(
        *by, F.col("s.side"), F.col("s.rows"), F.explode(F.kll_sketch_get_quantile_double("s.sketch", shares)).alias("score")
    )
    weight = lambda side: F.sum(F.when(F.col("side") == side, F.col("rows") / points).otherwise(0.0)).alias(side)
    return quantiles.groupBy(*by, "score").agg(weight("p"), weight("n"))


def sketched_areas(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Approximate ROC AUC and precision-recall area per group: ``(by…, n_pos, n_neg, roc_auc, pr_auc)``.

    Both come from :func:`sketched_counts`, so no curve over all scores is built. Areas
    are null for a group lacking a class.
    """
    by = list(by)
    steps = steps_from_counts(stored(sketched_counts(df, score, label, by), "sketched_counts"), by, n_buckets=1)
    pos, neg = F.round(F.max("tot_pos")).cast("bigint"), F.round(F.max("tot_neg")).cast("bigint")
    roc = F.sum(_roc_terms()) / F.max("tot_pos") / F.max("tot_neg")
    both = (pos > 0) & (neg > 0)
    return steps.groupBy(*by).agg(pos.alias("n_pos"), neg.alias("n_neg"), F.when(both, roc).alias("roc_auc"), F.when(both, F.sum(_pr_terms())).alias("pr_auc"))


def confusion_counts(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``(by…, tp, fp, tn, fn)`` over rows with both prediction and label present."""
    p, y = col(prediction), col(label)
    used = df.where(p.isNotNull() & y.isNotNull())
    return used.groupBy(*[col(b).alias(b) for b in by]).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def hard_auc(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC of 0/1 predictions, ``(TPR + TNR) / 2``: ``(by…, tpr, tnr, auc)``.

    ``tpr`` or ``tnr`` is null when its class is absent, and then so is
    ``auc``; without ``by`` a missing class is an error.
    """
    by = list(by)
    counts = confusion_counts(df, prediction, label, by)
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp"))
    out = counts.select(*by, tpr.alias("tpr"), tnr.alias("tnr"), (F.col("tp") + F.col("fn")).alias("_p"), (F.col("tn") + F.col("fp")).alias("_n"))
    auc = (F.col("tpr") + F.col("tnr")) / F.lit(2.0)
    return out.select(*by, "tpr", "tnr", _guard(auc, F.col("_p"), F.col("_n"), not by, "hard AUC").alias("auc"))


def rank_by(df: DataFrame, value: str, name: str) -> DataFrame:
    """Rank rows by ``value`` descending, ``name`` ascending on ties: ``(rank, name, value)``.

    Meant for small per-run tables; the window has no partition.
    """
    w = Window.orderBy(F.col(value).desc(), F.col(name).asc())
    return df.where(F.col(value).isNotNull()).select(
        F.row_number().over(w).cast("int").alias("rank"), name, value
    )
