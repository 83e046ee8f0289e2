"""Model checks: learnable data clears a floor, searches report every candidate, saved models score identically."""

import os

import pytest
from pyspark.sql import functions as F

from contactml.plans import scoring, training


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_forest_learns(spark, base):
    r = training.random_forest(spark, base).collect()[0]
    assert r["family"] == "forest" and r["n_test"] > 0
    assert r["test_auc"] >= 0.74


def test_round_trip_scores_identically(spark, base):
    r = training.model_round_trip(spark, base).collect()[0]
    assert r["n_scored"] == r["n_equal"] and r["max_abs_diff"] == 0.0


def test_grid_search_reports_every_candidate(spark, base):
    rows = training.tuning_report(spark, base).orderBy("candidate").collect()
    assert [dict(r["params"]) for r in rows][:2] == [
        {"num_trees": "10", "impurity": "entropy"},
        {"num_trees": "10", "impurity": "gini"},
    ]
    assert len(rows) == 6 and all(r["metric"] == "roc_auc" for r in rows)


def test_forest_experiment_has_one_best(spark, base):
    rows = training.forest_experiment(spark, base).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["test_auc"] is not None
    assert all(r["test_auc"] is None for r in rows if not r["is_best"])
    assert best[0]["valid_auc"] == max(r["valid_auc"] for r in rows)


def test_request_scores_once_per_request(spark, base):
    out = scoring.request_scoring(spark, base)
    assert out.count() == out.select("request_id").distinct().count()
    r = out.agg({"score": "min"}).collect()[0][0], out.agg({"score": "max"}).collect()[0][0]
    assert 0.0 <= r[0] <= r[1] <= 1.0


def test_batch_scores_match_forest_auc(spark, base):
    from contactml.operators import metrics

    scored = training.batch_score(spark, base)
    auc = metrics.roc_auc(scored, "score", "class").collect()[0]["auc"]
    assert auc >= 0.74


def test_best_row_is_highest_value_earliest_on_tie(spark):
    from contactml.operators.tuning import SearchResult

    s = SearchResult("forest", [{"num_trees": 10}, {"num_trees": 15}, {"num_trees": 20}], "roc_auc", [0.7, 0.8, 0.8], 10, 5, 1)
    row = s.best_row(spark).collect()[0]
    assert row["candidate"] == 1 and row["value"] == 0.8


def test_named_fits_score_rows(spark):
    from contactml.operators import classifiers

    # Made-up separable rows for the test.
    rows = [(float(i % 7), float(i % 5), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, class int").withColumn("a", F.col("a") + F.col("class") * 10)
    for fit in (classifiers.fit_forest, classifiers.fit_logistic, classifiers.fit_network):
        model = fit(df, ["a", "b"], "class")
        out = classifiers.score(model, df, keep=["class"]).collect()
        assert len(out) == 200 and all(0.0 <= r["score"] <= 1.0 for r in out)
