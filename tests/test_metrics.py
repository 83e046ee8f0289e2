"""Hand-worked metric values and properties of the distributed areas."""

import random

import pytest
from pyspark.sql import functions as F

from contactml.operators import metrics

HAND = [(0.9, 1, 1), (0.8, 1, 1), (0.8, 0, 1), (0.6, 1, 1), (0.4, 0, 0), (0.3, 1, 0), (0.2, 0, 0), (0.1, 0, 0)]


@pytest.fixture
def hand(spark):
    return spark.createDataFrame(HAND, "score double, label int, prediction int")


def _one(df):
    return df.collect()[0]["auc"]


def test_hand_worked_values(hand):
    assert _one(metrics.roc_auc(hand)) == pytest.approx(0.78125, abs=1e-12)
    assert _one(metrics.pr_auc(hand)) == pytest.approx(0.79375, abs=1e-12)
    assert _one(metrics.hard_auc(hand)) == pytest.approx(0.75, abs=1e-12)


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 1024])
def test_bucket_count_does_not_change_exact_areas(hand, n_buckets):
    assert _one(metrics.roc_auc(hand, n_buckets=n_buckets)) == pytest.approx(0.78125, abs=1e-12)
    assert _one(metrics.pr_auc(hand, n_buckets=n_buckets)) == pytest.approx(0.79375, abs=1e-12)


def test_one_class_input_fails(hand):
    with pytest.raises(Exception, match="needs both classes"):
        metrics.roc_auc(hand.where("label = 1")).collect()
    with pytest.raises(Exception, match="needs both classes"):
        metrics.pr_auc(hand.where("label = 0")).collect()


def test_one_class_group_is_null(hand):
    both = hand.withColumn("g", F.lit("a")).unionByName(hand.where("label = 1").withColumn("g", F.lit("b")))
    out = {r["g"]: r["auc"] for r in metrics.roc_auc(both, by=["g"]).collect()}
    assert out["a"] == pytest.approx(0.78125)
    assert out["b"] is None


def _brute_roc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_matches_brute_force_and_laws(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(600)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = _one(metrics.roc_auc(df, n_buckets=16))
    assert exact == pytest.approx(_brute_roc(rows), abs=1e-12)
    flipped = _one(metrics.roc_auc(df.withColumn("score", 1 - F.col("score")), n_buckets=16))
    assert flipped == pytest.approx(1 - exact, abs=1e-12)
    cubed = _one(metrics.roc_auc(df.withColumn("score", F.pow("score", 3) * 10 + 4)))
    assert cubed == pytest.approx(exact, abs=1e-12)
    constant = _one(metrics.roc_auc(df.withColumn("score", F.lit(0.5))))
    assert constant == pytest.approx(0.5)


def test_rows_without_score_or_label_are_ignored(spark):
    rows = HAND + [(None, 1, 1), (float("nan"), 0, 0), (0.5, None, 1)]
    df = spark.createDataFrame(rows, "score double, label int, prediction int")
    r = metrics.roc_auc(df).collect()[0]
    assert (r["n_pos"], r["n_neg"]) == (4, 4)
    assert r["auc"] == pytest.approx(0.78125)


def test_sketched_areas_are_close(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.4)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = _one(metrics.roc_auc(df))
    sketched = metrics.sketched_areas(df).collect()[0]
    assert sketched["roc_auc"] == pytest.approx(exact, rel=0.01)
    exact_pr = _one(metrics.pr_auc(df))
    assert sketched["pr_auc"] == pytest.approx(exact_pr, rel=0.01)


def test_confusion_counts_sum_to_used_rows(hand):
    r = metrics.confusion_counts(hand).collect()[0]
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (3, 1, 3, 1)
