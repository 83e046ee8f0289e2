"""Feature ranking against brute force, on made-up columns and on raw lines."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactml.operators import selection
from contactml.operators.selection import mutual_information, rank_features
from contactml.plans import raw_data


def _bins(values, bins=10):
    order = sorted(values)
    below = {v: order.index(v) for v in set(values)}
    return [bins * below[v] // len(values) for v in values]


def _information(x, y):
    n, both, a, b = len(x), Counter(zip(x, y, strict=True)), Counter(x), Counter(y)
    return sum(c / n * math.log(c * n / (a[i] * b[j])) for (i, j), c in both.items())


def _brute_force(columns, label):
    codes, left, ranked = [_bins(c) for c in columns], list(range(len(columns))), []
    while left:
        score = lambda i: (_information(codes[i], label), sum(_information(codes[i], codes[j]) for j, *_ in ranked) / max(len(ranked), 1))
        best = max(left, key=lambda i: (round(score(i)[0] - score(i)[1], 9), -i))
        ranked.append((best, *score(best)))
        left.remove(best)
    return ranked


@pytest.fixture(scope="module")
def planted():
    draw = random.Random(5)
    label = [draw.randrange(2) for _ in range(3000)]
    strong = [y * 2 + draw.random() * 3 for y in label]
    copy = [round(s, 1) ** 3 for s in strong]
    weak = [y + draw.random() * 4 for y in label]
    noise, constant, ties = [draw.random() for _ in label], [7.0] * 3000, [draw.choice([0.0, 0.0, 1.0]) for _ in label]
    return [noise, copy, strong, constant, weak, ties], label


def test_a_copy_of_the_best_feature_comes_late(spark, planted):
    columns, label = planted
    names = ["noise", "co-py", "strong", "constant", "weak", "ties"]
    df = spark.createDataFrame([*zip(*columns, label, strict=True), (None, *[1.0] * 5, 1), (float("nan"), *[1.0] * 5, 0)], [*names, "y"]).repartition(5)
    got = rank_features(df, names, "y")
    want = _brute_force(columns, label)
    assert [r.position for r in got] == [w[0] for w in want]
    for r, (_, relevance, redundancy) in zip(got, want, strict=True):
        assert (r.relevance, r.redundancy) == (pytest.approx(relevance, abs=1e-9), pytest.approx(redundancy, abs=1e-9))
    order = [r.feature for r in got]
    # Either may come first; the other one then adds nothing.
    assert {order[0], order[-1]} == {"strong", "co-py"}
    constant = next(r for r in got if r.feature == "constant")
    assert (constant.relevance, constant.redundancy) == (0.0, 0.0)


def test_no_rows_rank_no_features(spark):
    df = spark.createDataFrame([], "a double, b int, y int")
    assert mutual_information(df, ["a", "b"], "y").shape == (0, 0)
    assert rank_features(df, ["a", "b"], "y") == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_of_header_features(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows, names = raw_data.header_examples(*raw_data.classified_lines(spark, base))
    table = list(zip(*map(tuple, rows.collect()), strict=True))
    want = _brute_force(table[:-1], table[-1])
    got = raw_data.feature_selection(spark, base).orderBy("rank").collect()
    assert [(r["position"], r["feature"]) for r in got] == [(i, names[i]) for i, *_ in want]
    assert all(abs(r["score"] - (a - b)) < 1e-9 for r, (_, a, b) in zip(got, want, strict=True))


def test_values_are_worked_out_once_for_each_row(spark):
    calls = spark.sparkContext.accumulator(0)

    def parse(text):
        calls.add(1)
        return float(text)

    number = F.udf(parse, "double")
    df = spark.range(200).select(number(F.col("id").cast("string")).alias("a"), (F.col("id") % 7).alias("b"), (F.col("id") % 2).alias("y"))
    assert len(rank_features(df, ["a", "b"], "y")) == 2
    assert calls.value == 200


def test_stored_values_are_read_twice_and_incomplete_rows_left_out(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def stored(df, purpose, store=selection.stored):
        found = store(df, purpose)
        return found.mapInArrow(counted, found.schema) if purpose == "feature-values" else found

    nan = float("nan")
    whole = [(float(i % 5), -0.0 if i % 2 else 0.0, float(i % 3 == 0)) for i in range(60)]
    odd = [(None, 1.0, 1.0), (1.0, nan, 0.0), (None, nan, 1.0), (1.0, 1.0, None), (1.0, 1.0, nan), (None, None, None)]
    schema = "a double, b double, y double"
    want = mutual_information(spark.createDataFrame(whole, schema), ["a", "b"], "y")
    monkeypatch.setattr(selection, "stored", stored)
    got = mutual_information(spark.createDataFrame(whole + odd, schema), ["a", "b"], "y")
    assert read.value == 2 * len(whole + odd)
    assert got.shape == want.shape == (3, 3) and abs(got - want).max() < 1e-12
