"""What the forest relies on, how balancing changes it, and which features it should have."""

import os
import random
from collections import Counter

import pytest

from contactml.operators import classifiers
from contactml.operators.permutation import permutation_importance, shuffled_column
from contactml.plans import scoring, training
from contactml.plans.contacts import FEATURES, HEADER_FEATURES


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_shuffling_keeps_values_and_ignores_layout(spark):
    draw = random.Random(1)
    table = [(i, draw.randrange(5), draw.random()) for i in range(2000)]
    table += table[:50]
    df = spark.createDataFrame(table, "id long, a int, b double")
    first = shuffled_column(df.repartition(7), "b", "id").collect()
    again = shuffled_column(df.orderBy("b").coalesce(1), "b", "id").collect()
    assert sorted(first) == sorted(again)
    assert Counter((r["id"], r["a"]) for r in first) == Counter((i, a) for i, a, _ in table)
    assert Counter(r["b"] for r in first) == Counter(b for _, _, b in table)
    own = {i: b for i, _, b in table}
    assert sum(own[r["id"]] == r["b"] for r in first) < 20


def test_constant_features_have_no_importance(spark):
    draw = random.Random(2)
    table = [(i, i % 2 + draw.random(), 3.0, draw.random(), i % 2) for i in range(600)]
    df = spark.createDataFrame(table, "id long, good double, same double, noise double, y int")
    model = classifiers.fit_forest(df, ["good", "same", "noise"], "y", num_trees=5)
    found = {r["feature"]: r for r in permutation_importance(model, df, ["good", "same", "noise"], "y", "id").collect()}
    assert found["good"]["rank"] == 1 and found["good"]["importance"] > 0.3
    assert found["same"]["importance"] == 0
    one_class = permutation_importance(model, df.where("y = 1"), ["good", "same", "noise"], "y", "id").collect()
    assert [(r["base_auc"], r["permuted_auc"], r["importance"], r["rank"]) for r in one_class] == [(None, None, None, i) for i in (1, 2, 3)]


def test_importance_of_the_extract_features(spark, base):
    rows = training.permutation_importance(spark, base).collect()
    assert [r["feature"] for r in rows] == list(FEATURES)
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5, 6]
    assert max(r["importance"] for r in rows) > 0.01


def test_unbalanced_training_finds_fewer_contacts(spark, base):
    found = {r["method"]: r for r in training.balancing_effect(spark, base).collect()}
    assert list(found) == ["undersampled", "weighted", "none"]
    assert found["none"]["tpr"] == min(r["tpr"] for r in found.values())
    assert found["none"]["tnr"] == max(r["tnr"] for r in found.values())
    assert found["weighted"]["n_train"] == found["none"]["n_train"] > found["undersampled"]["n_train"]
    assert all(r["test_auc"] >= 0.74 for r in found.values())


def test_refreshed_features(spark, base):
    found = {r["feature_set"]: r for r in scoring.feature_refresh(spark, base).collect()}
    assert tuple(found["current"]["features"]) == HEADER_FEATURES
    assert len(set(found["selected"]["features"])) == 6
    assert sum(r["chosen"] for r in found.values()) == 1
    assert all(r["test_auc"] >= 0.74 for r in found.values())
    chosen = next(r for r in found.values() if r["chosen"])
    path = training.model_path(spark, base, "chosen_features", training.RAW_TABLES).replace("/models/", "/extracts/")
    assert spark.read.parquet(path).columns == ["pair_id", *chosen["features"], "class"]
