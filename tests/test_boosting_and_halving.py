"""Boosted trees that stop by themselves, the search by successive halving, and refits on shared rows."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from contactml.operators import boosting, classifiers, experiments, halving, metrics, tuning
from contactml.session import fixed_layout
from contactml.sources.models import load_model, save_model


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows whose class depends on two features together, with some noise.
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        a, b = draw.randrange(10), draw.randrange(10)
        rows.append((i, a, b, int((a > 4) != (b > 4)) if draw.random() < 0.9 else draw.randrange(2)))
    return spark.createDataFrame(rows, "id long, a int, b int, y int").cache()


def _area(scored, score="score"):
    return metrics.roc_auc(scored, score, "y").collect()[0]["auc"]


def test_boosting_stops_after_its_patience_and_keeps_the_best_round(table, scratch):
    fit_rows, valid_rows = table.where("id % 3 > 0"), table.where("id % 3 = 0")
    found = boosting.boost(fit_rows, valid_rows, ["a", "b"], "y", max_rounds=30, patience=4, max_depth=4)
    assert len(found.valid_auc) == min(found.best_round + 4, 30)
    assert found.valid_auc[found.best_round - 1] == max(found.valid_auc) > 0.85
    assert (found.n_fit, found.n_valid) == (1000, 500)
    model = load_model(save_model(found.model, f"{scratch}/boosted"))
    again = _area(classifiers.score(model, valid_rows, keep=["y"]))
    assert again == pytest.approx(max(found.valid_auc), abs=1e-9)


def test_boosting_stops_at_the_last_round(table):
    found = boosting.boost(table.where("id % 3 > 0"), table.where("id % 3 = 0"), ["a", "b"], "y", max_rounds=2, max_depth=1)
    assert len(found.valid_auc) == 2


def test_boosting_needs_both_classes_to_validate(table):
    with pytest.raises(SparkRuntimeException, match="both classes"):
        boosting.boost(table, table.where("y = 1"), ["a", "b"], "y")


def test_the_better_half_is_rounded_up_and_ties_go_to_the_lower_number():
    assert halving.better_half({0: 0.5, 1: 0.7, 2: 0.7, 3: 0.7, 4: 0.1}) == [1, 2, 3]
    assert halving.better_half({3: 0.6, 5: 0.6}) == [3]
    assert halving.better_half({0: None, 1: 0.2, 2: None}) == [0, 1]


def test_halving_drops_weak_candidates(table):
    # A line can't separate these classes, so the logistic candidates must go first.
    candidates = [("logistic", {"reg_param": 0.1}), ("forest", {"num_trees": 5}), ("logistic", {"reg_param": 0.01}), ("forest", {"num_trees": 10})]
    found = halving.halving_search(table.where("id % 3 > 0"), table.where("id % 3 = 0"), ["a", "b"], "y", "id", candidates, rounds=2)
    assert [len(v) for v in found.values] == [1, 2, 1, 2]
    assert found.best in (1, 3) and found.values[found.best][-1] == max(found.values[1][-1], found.values[3][-1])
    assert found.winner.family == "forest" and found.winner.best_params == candidates[found.best][1]
    assert found.n_fit == 1000


def test_refits_on_shared_rows_equal_single_ones(table):
    grids = {"forest": [{"num_trees": 3}], "logistic": [{"reg_param": 0.01}]}
    splits = experiments.keyed_splits(table, ["a", "b"], "y", "id")
    both = experiments.run_families(splits, ["a", "b"], "y", ["forest", "logistic"], grids=grids)
    alone = [experiments.run_families(splits, ["a", "b"], "y", [f], grids=grids)[0] for f in ("forest", "logistic")]
    splits.release()
    assert [e.test_value for e in both] == pytest.approx([e.test_value for e in alone])


def test_fits_on_few_rows_start_few_tasks(spark, table):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        assert fixed_layout(table).rdd.getNumPartitions() == 12
    finally:
        spark.conf.set(name, before)


def test_validation_areas_belong_to_their_rounds(table):
    fit_rows, valid_rows = table.where("id % 3 > 0"), table.where("id % 3 = 0")
    areas = boosting.boost(fit_rows, valid_rows, ["a", "b"], "y", max_rounds=6, patience=2, max_depth=2).valid_auc
    for rounds in (1, 2, len(areas)):
        found = boosting.boost(fit_rows, valid_rows, ["a", "b"], "y", max_rounds=rounds, patience=rounds, max_depth=2)
        assert found.valid_auc == areas[:rounds]
        assert _area(classifiers.score(found.model, valid_rows, keep=["y"])) == pytest.approx(areas[found.best_round - 1], abs=1e-9)


def test_halving_reads_its_rows_once_for_all_rounds(spark, table):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = table.mapInArrow(counted, table.schema)
    candidates = [("logistic", {"max_iter": 1}), ("logistic", {"max_iter": 2}), ("logistic", {"max_iter": 3})]
    found = halving.halving_search(rows.where("id % 3 > 0"), table.where("id % 3 = 0"), ["a", "b"], "y", "id", candidates, rounds=3)
    assert (found.n_fit, found.n_valid) == (1000, 500)
    assert read.value == 1500


def test_measuring_candidates_applies_each_model_once(table, capsys):
    _, rows = tuning.scaled_rows(table, ["a", "b"], "y")
    models = [classifiers.logistic(reg_param=r).fit(rows) for r in (0.1, 0.01)]
    scored = tuning.candidate_scores(models, rows)
    metrics.used_scores(scored).explain()
    assert capsys.readouterr().out.count("UDF(UDF(UDF(scaled_vec") == len(models)
    for i, model in enumerate(models):
        alone = classifiers.score(model, rows, keep=["label"]).select("label", "score")
        assert sorted(scored.where(f"candidate = {i}").select("label", "score").collect()) == sorted(alone.collect())
    rows.unpersist()
