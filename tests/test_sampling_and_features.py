"""Balancing, splits and scaling: hand cases and properties."""

import os

import pytest
from pyspark.sql import functions as F

from contactml.operators import sampling
from contactml.operators.features import assemble, min_max_scale
from contactml.plans import extract_tables
from contactml.plans.contacts import FEATURES, KEY, LABEL


def _classes(spark, n_pos, n_neg, extra=()):
    rows = [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)] + list(extra)
    return spark.createDataFrame(rows, "pair_id bigint, class int")


def _counts(df):
    return {r["class"]: r["count"] for r in df.groupBy("class").count().collect()}


def test_undersample_keeps_smaller_class_whole(spark):
    out = _counts(sampling.undersample(_classes(spark, 100, 200), LABEL, key=KEY))
    assert out[1] == 100 and 50 <= out[0] <= 150
    out = _counts(sampling.undersample(_classes(spark, 200, 100), LABEL, key=KEY))
    assert out[0] == 100 and 50 <= out[1] <= 150


def test_undersample_equal_classes_unchanged(spark):
    assert _counts(sampling.undersample(_classes(spark, 100, 100), LABEL, key=KEY)) == {0: 100, 1: 100}


def test_undersample_drops_other_labels(spark):
    df = _classes(spark, 100, 200, extra=[(90_000, None), (90_001, 2)])
    out = _counts(sampling.undersample(df, LABEL, key=KEY))
    assert set(out) == {0, 1} and out[1] == 100


def test_undersample_names_missing_class(spark):
    with pytest.raises(ValueError, match="class 0 has no rows"):
        sampling.undersample(_classes(spark, 100, 0), LABEL, key=KEY)


def test_native_undersample_keeps_smaller_class(spark):
    out = _counts(sampling.undersample(_classes(spark, 100, 200), LABEL))
    assert out[1] == 100 and 50 <= out[0] <= 150


def test_keyed_split_is_disjoint_complete_and_layout_free(spark):
    df = _classes(spark, 500, 1000)
    train, test = sampling.split(df, (0.7, 0.3), key=KEY)
    a = {r[KEY] for r in train.collect()}
    b = {r[KEY] for r in test.collect()}
    assert not (a & b) and len(a | b) == 1500
    train2, _ = sampling.split(df.repartition(7).orderBy(F.rand(1)), (0.7, 0.3), key=KEY)
    assert {r[KEY] for r in train2.collect()} == a


def test_roles_all_exist_and_copies_share_them(spark):
    df = _classes(spark, 500, 1000)
    roled = sampling.assign_roles(df.union(df), KEY)
    per_key = roled.groupBy(KEY).agg(F.countDistinct("role").alias("k")).where("k > 1").count()
    assert per_key == 0
    assert {r["role"] for r in roled.select("role").distinct().collect()} == {"fit", "valid", "test"}


def test_scaling_hand_case(spark):
    df = spark.createDataFrame([(-4, 7, True), (0, 7, True), (4, 7, True), (8, 9, False)], "a int, b int, fit boolean")
    out = min_max_scale(df, ["a", "b"], fit_on=df.where("fit")).orderBy("a").collect()
    assert [list(r["scaled"]) for r in out] == [[0.0, 0.5], [0.5, 0.5], [1.0, 0.5], [1.5, 0.5]]


def test_assembly_fails_on_null_or_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0)], "a double, b double")
    for row_filter in ("b IS NULL", "isnan(a)"):
        with pytest.raises(Exception):
            assemble(df.where(row_filter), ["a", "b"], as_array=True).collect()
        with pytest.raises(Exception):
            assemble(df.where(row_filter), ["a", "b"]).collect()


def test_train_fit_ranges_ignore_test_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = extract_tables.scale_with_train_fit(spark, base).where("role = 'train'")
    rows = {r[KEY]: list(r["scaled"]) for r in first.collect()}
    assert all(0.0 <= v <= 1.0 for vals in rows.values() for v in vals)
    assert len(FEATURES) == len(next(iter(rows.values())))


def test_native_sample_sizes_are_plausible(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    n = extract_tables.train_rows(spark, base).count()
    k = extract_tables.native_bernoulli_sample(spark, base).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    roles = {r["role"]: r["count"] for r in extract_tables.native_train_test_split(spark, base).groupBy("role").count().collect()}
    assert roles["train"] + roles["test"] == n
    assert abs(roles["train"] - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1
