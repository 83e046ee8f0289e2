"""Splits without twins, and intervals and differences of ROC AUC against brute force."""

import itertools
import os
import random
import statistics

import pytest

from contactml.operators import auc_inference
from contactml.operators.grouped_split import split_groups
from contactml.operators.leakage import twin_share
from contactml.plans import extract_tables
from contactml.plans.contacts import FEATURES, train_rows, usable


def test_split_of_the_extract_has_no_twins_and_the_right_shares(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    roles = extract_tables.twin_free_split(spark, base)
    counts = {r["role"]: r["count"] for r in roles.groupBy("role").count().collect()}
    assert abs(counts["train"] / sum(counts.values()) - 0.7) < 0.01
    rows = split_groups(usable(train_rows(spark, base)), FEATURES, {"train": 0.7, "test": 0.3})
    found = twin_share(rows, FEATURES).collect()[0]
    assert (found["n_test"], found["n_twin"]) == (counts["test"], 0)


def test_roles_do_not_depend_on_layout_and_large_groups_do_not_shift_shares(spark):
    draw = random.Random(1)
    table = [(i, draw.choice([None, 0.5, 1.5]), draw.randrange(300)) for i in range(3000)] + [(i, 9.0, 9) for i in range(3000, 4000)]
    df = spark.createDataFrame(table, "id long, `a-b` double, c int")
    shares = {"fit": 0.56, "valid": 0.14, "test": 0.3}
    first = sorted(map(tuple, split_groups(df.repartition(7), ["a-b", "c"], shares).collect()))
    again = sorted(map(tuple, split_groups(df.orderBy("c").coalesce(1), ["a-b", "c"], shares).collect()), key=lambda r: r[0])
    assert sorted(first, key=lambda r: r[0]) == again
    sizes = {role: sum(r[3] == role for r in again) / 4000 for role in shares}
    assert all(abs(sizes[role] - share) <= 0.26 for role, share in shares.items())
    assert len({(a, c, role) for _, a, c, role in again}) == len({(a, c) for _, a, c, _ in again})
    one_role = split_groups(df, ["c"], {"all": 1.0}).select("role").distinct().collect()
    assert [r["role"] for r in one_role] == ["all"]
    assert split_groups(df.limit(0), ["c"], shares).count() == 0


def _placements(rows, at):
    pos, neg = ([r[at] for r in rows if r[0] == y] for y in (1, 0))
    share = lambda s, others: sum((o < s) + (o == s) / 2 for o in others) / len(others)
    return [share(s, neg) for s in pos], [1 - share(s, pos) for s in neg]


def _rows(seed, n=60):
    draw = random.Random(seed)
    out = [(draw.randrange(2), draw.random(), round(draw.random(), 1)) for _ in range(n)]
    return [(y, a + y * 0.3, b + y * 0.2) for y, a, b in out]


def test_interval_and_difference_equal_brute_force(spark):
    groups = {"x": _rows(1), "y": _rows(2), "few": [(1, 0.5, 0.5), (0, 0.1, 0.2), (0, 0.2, 0.3)], "one class": [(1, 0.5, 0.5)] * 3}
    table = [(g, *r) for g, rows in groups.items() for r in rows]
    df = spark.createDataFrame(table, "g string, label int, score_a double, score_b double").repartition(3)
    intervals = {r["g"]: r for r in auc_inference.auc_interval(df, "score_a", by=["g"]).collect()}
    found = {r["g"]: r for r in auc_inference.auc_differences(df, ["g"]).collect()}
    error = lambda pos, neg: (statistics.variance(pos) / len(pos) + statistics.variance(neg) / len(neg)) ** 0.5
    for g in "xy":
        (pos_a, neg_a), (pos_b, neg_b) = _placements(groups[g], 1), _placements(groups[g], 2)
        assert intervals[g]["auc"] == pytest.approx(statistics.mean(pos_a))
        assert intervals[g]["se"] == pytest.approx(error(pos_a, neg_a))
        assert intervals[g]["high"] - intervals[g]["low"] == pytest.approx(2 * 1.96 * intervals[g]["se"])
        both = [[u - v for u, v in zip(a, b, strict=True)] for a, b in ((pos_a, pos_b), (neg_a, neg_b))]
        assert found[g]["diff"] == pytest.approx(statistics.mean(both[0]))
        assert found[g]["se"] == pytest.approx(error(*both))
        assert found[g]["differs"] == (abs(found[g]["diff"]) > 1.96 * found[g]["se"])
    assert intervals["few"]["auc"] == 1.0 and intervals["few"]["se"] is None
    assert "one class" not in intervals
    for g, column in itertools.product(("few", "one class"), ("diff", "se", "low", "high", "differs")):
        assert found[g][column] is None
