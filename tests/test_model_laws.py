"""Held-out quality of the tuned and untuned jobs on learnable data (test sets hold 500+ rows per class)."""

import os

import pytest

from contactml.plans import scoring, training


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_release_evaluation_ranks_each_dataset(spark, base):
    rows = scoring.release_evaluation(spark, base).collect()
    assert {r["dataset"] for r in rows} == {"contact_ir2", "contact_ir2_alt", "contact_wide"}
    for r in rows:
        if r["n_pos"] >= 500 and r["n_neg"] >= 500:
            assert r["auc"] >= 0.74


def test_family_comparison_floors(spark, base):
    rows = {r["family"]: r for r in training.family_comparison(spark, base).collect()}
    assert set(rows) == {"forest", "logistic", "network"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    assert rows["forest"]["test_auc"] >= 0.74 and rows["logistic"]["test_auc"] >= 0.74
    assert rows["network"]["test_auc"] >= 0.70
    assert set(rows["logistic"]["best_params"]) == {"reg_param", "max_iter"}


def test_network_experiment_is_judged_by_hard_auc(spark, base):
    rows = training.network_experiment(spark, base).collect()
    best = [r for r in rows if r["is_best"]]
    assert [r["block_size"] for r in rows] == [32, 64, 128]
    assert len(best) == 1 and best[0]["test_hard_auc"] >= 0.62


def test_logistic_experiment_floor(spark, base):
    rows = training.logistic_experiment(spark, base).collect()
    assert len(rows) == 12
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["test_auc"] >= 0.74


def test_extract_then_train_floor(spark, base):
    rows = training.extract_then_train(spark, base).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(rows) == 6 and len(best) == 1 and best[0]["test_auc"] >= 0.74


def test_untuned_network_floors(spark, base):
    r = training.neural_network(spark, base).collect()[0]
    assert r["test_auc"] >= 0.70 and r["test_hard_auc"] >= 0.62
