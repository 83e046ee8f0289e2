"""Jobs that use saved models, checked by brute force, in another process, or by the rules of their results."""

import datetime
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from contactml.operators.tuning import FOREST_GRID, LOGISTIC_GRID, NETWORK_GRID
from contactml.plans import extract_tables, scoring, training
from contactml.sources.models import load_model, save_model


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_weekly_drift_matches_brute_force(spark):
    draw = random.Random(5)
    weeks = [datetime.date(2024, 1, 1), datetime.date(2024, 1, 8), datetime.date(2024, 1, 15)]
    rows = [("a", draw.choice(weeks), draw.choice([0.0, 0.25, 0.5, draw.random()])) for _ in range(300)]
    rows += [("b", weeks[0], 0.75), ("b", weeks[0], 0.25), ("b", weeks[0], 0.25)]
    frame = spark.createDataFrame([(*r, int(r[2] > 0.5)) for r in rows], "client string, week date, score double, prediction int")
    found = {(r["client"], r["week"]): r for r in scoring.weekly_drift(frame).collect()}
    assert set(found) == {r[:2] for r in rows}
    for (client, week), got in found.items():
        here = sorted(s for c, w, s in rows if (c, w) == (client, week))
        every = [s for c, _, s in rows if c == client]
        upto = lambda scores, x: sum(s <= x for s in scores) / len(scores)
        assert got["n"] == len(here)
        assert got["mean_score"] == pytest.approx(sum(here) / len(here))
        assert got["positive_share"] == pytest.approx(sum(s > 0.5 for s in here) / len(here))
        for name, percent in (("p10", 10), ("p50", 50), ("p90", 90)):
            assert got[name] == next(s for i, s in enumerate(here, 1) if 100 * i >= percent * len(here))
        assert got["shift"] == pytest.approx(max(abs(upto(here, x) - upto(every, x)) for x in every))
    assert found["b", weeks[0]]["shift"] == 0.0


def test_drift_covers_every_scored_request(spark, base):
    total = scoring.score_drift(spark, base).agg(F.sum("n")).collect()[0][0]
    assert total == scoring.request_scoring(spark, base).count()


def test_scored_preview_shows_the_first_test_rows(spark, base):
    shown = training.scored_preview(spark, base).collect()
    first = training.test_rows(spark, base).select("pair_id").orderBy("pair_id").limit(20).collect()
    assert sorted(r["pair_id"] for r in shown) == [r["pair_id"] for r in first]
    assert all(len(r["features"]) == 6 and r["prediction"] == int(r["score"] > 0.5) for r in shown)


def test_retrain_decision_keeps_the_better_forest(spark, base):
    rows = {r["model"]: r for r in scoring.retrain_decision(spark, base).collect()}
    saved, new = rows["saved"], rows["new"]
    assert len(rows) == 2 and (saved["n_pos"], saved["n_neg"]) == (new["n_pos"], new["n_neg"])
    assert new["chosen"] == (new["auc"] > saved["auc"]) == (not saved["chosen"])
    assert min(saved["n_pos"], saved["n_neg"]) < 500 or min(saved["auc"], new["auc"]) >= 0.74
    load_model(training.model_path(spark, base, "forest_chosen"))


def test_saved_model_scores_the_same_in_another_process(spark, base, scratch):
    fitted = training.fit_untuned(spark, base, "forest")
    model, scores = save_model(fitted.model, os.path.join(scratch, "model")), os.path.join(scratch, "scores")
    code = f"""
from pyspark.sql import SparkSession
from contactml.operators.classifiers import score
from contactml.plans.training import test_rows
from contactml.sources.models import load_model
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
score(load_model({model!r}), test_rows(spark, {base!r}), keep=["pair_id"]).write.parquet({scores!r})
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    here = training.classifiers.score(load_model(model), fitted.test, keep=["pair_id"])
    there = spark.read.parquet(scores).select(*here.columns)
    assert here.count() == there.count() > 0
    assert here.exceptAll(there).isEmpty()


@pytest.mark.parametrize(
    "job,grid",
    [(training.grid_search, FOREST_GRID), (training.logistic_grid_search, LOGISTIC_GRID), (training.network_grid_search, NETWORK_GRID)],
    ids=["forest", "logistic", "network"],
)
def test_searches_keep_grid_order(spark, base, job, grid):
    rows = [r.asDict() for r in job(spark, base).orderBy("candidate").collect()]
    assert [{k: r[k] for k in g} for r, g in zip(rows, grid, strict=True)] == grid
    assert len({(r["n_fit"], r["n_valid"]) for r in rows}) == 1


def test_leak_free_experiment_and_best_params_agree(spark, base):
    rows = training.leak_free_experiment(spark, base).collect()
    best = training.best_params(spark, base).collect()[0]
    top = max(rows, key=lambda r: (r["valid_auc"], -r["candidate"]))
    assert top["is_best"] and best["candidate"] == top["candidate"] and best["value"] == top["valid_auc"]
    assert best["test_auc"] == top["test_auc"] >= 0.7


def test_logistic_regression_learns(spark, base):
    assert training.logistic_regression(spark, base).collect()[0]["test_auc"] >= 0.74


def test_seeded_samplers_balance_the_classes(spark, base):
    for rows in (training.seeded_balance_split(spark, base), extract_tables.native_undersample(spark, base)):
        n = {r["class"]: r["count"] for r in rows.groupBy("class").count().collect()}
        assert set(n) == {0, 1} and 0.8 < n[0] / n[1] < 1.25
