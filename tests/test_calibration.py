"""Calibrated scores: a rising function of the score, saved with the model, that lowers the calibration error."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactml.operators import classifiers, metrics
from contactml.plans import training
from contactml.sources.models import load_model, save_model


def _pooled(scores, labels):
    """Least-squares rising fit by pooling neighbours, as ``{score: value}``."""
    pools = []
    for s in np.unique(scores):
        own = labels[scores == s]
        pools.append([own.sum(), len(own), [s]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, at = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + at]
    return {s: total / n for total, n, at in pools for s in at}


def test_calibration_equals_pooling_and_survives_saving(spark, scratch):
    draw = np.random.default_rng(2)
    x = draw.integers(0, 12, (2000, 2))
    y = (draw.random(2000) < (x.sum(1) / 22) ** 3).astype(int)
    df = spark.createDataFrame([(int(a), int(b), int(c)) for (a, b), c in zip(x, y, strict=True)], "a int, b int, y int").repartition(4)
    model = classifiers.fit_forest(df.where("a < 9"), ["a", "b"], "y", num_trees=3, max_depth=3)
    path = save_model(classifiers.calibrate(model, df, "y"), f"{scratch}/model")
    got = classifiers.score(load_model(path), df, keep=["y"]).collect()
    assert len(got) == 2000
    want = _pooled(np.array([r["score"] for r in got]), np.array([r["y"] for r in got]))
    assert max(abs(r["calibrated"] - want[r["score"]]) for r in got) < 1e-9


def _run_error(rows, score):
    bins = rows.groupBy(F.least(F.floor(F.col(score) * 10), F.lit(9))).agg(F.count("*").alias("n"), F.abs(F.avg(score) - F.avg("class")).alias("gap"))
    return bins.agg(F.sum(F.col("n") * F.col("gap")) / F.sum("n")).collect()[0][0]


def test_calibrated_scores_of_the_extract(spark, data_root):
    rows = training.calibrated_scores(spark, os.path.join(data_root, "sf0.01")).cache()
    assert rows.columns == ["pair_id", "class", "score", "calibrated"]
    auc = lambda c: metrics.roc_auc(rows, c, "class").collect()[0]["auc"]
    assert auc("calibrated") == pytest.approx(auc("score"), abs=0.02)
    assert _run_error(rows, "calibrated") < _run_error(rows, "score") / 2
    assert rows.where("calibrated < 0 or calibrated > 1").isEmpty()
