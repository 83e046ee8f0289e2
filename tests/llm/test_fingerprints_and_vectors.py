"""Fingerprints against exact similarities, and whitened vectors against an eigenvalue solver."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactml.llm import fingerprints, whitening
from tests.llm.corpus import SCHEMA, rows, spaced, words


def _shingles(text):
    own = spaced(text)
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_follow_the_order_of_documents(spark):
    table = rows()
    got = fingerprints.compare_edits(spark.createDataFrame(table, SCHEMA).repartition(5)).collect()
    order = sorted(((-1 if r[0] is None else r[0]), r[1] or "") for r in table)
    want = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), _jaccard(_shingles(text), _shingles(edited))))
    found = sorted(((-1 if r.doc_id is None else r.doc_id), r.n_chars, r.edited_sha256, r.near_edited) for r in got)
    assert [r[:3] for r in found] == [r[:3] for r in sorted(want)]
    assert max(abs(a[3] - b[3]) for a, b in zip(found, sorted(want), strict=True)) < 0.15
    texts = {r[0]: r[1] for r in table}
    by_text = {(texts[r.doc_id] or "", r.fingerprint) for r in got}
    assert len(by_text) == len({text for text, _ in by_text})


def test_likeness_estimates_the_similarity_of_large_and_small_sets(spark):
    pairs = []
    for seed in range(300):
        base = words(seed, 5 + seed * 2, 5000)
        other = base[: len(base) * (seed % 10) // 9] + words(seed + 1000, 40, 5000)
        pairs.append((" ".join(base), " ".join(other)))
    df = spark.createDataFrame(pairs, "a string, b string")
    for c in "ab":
        df = fingerprints.with_fingerprint(df, F.col(c), f"f{c}")
    got = [r[0] for r in df.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()]
    error = np.array(got) - [_jaccard(_shingles(a), _shingles(b)) for a, b in pairs]
    assert abs(error.mean()) < 0.01
    assert np.sqrt((error**2).mean()) < 0.035


def test_texts_without_words_are_only_like_each_other(spark):
    df = spark.createDataFrame([(None, ""), (" \n", ""), ("", "one"), ("one", "one"), ("one", "two")], "a string, b string")
    for c in "ab":
        df = fingerprints.with_fingerprint(df, F.col(c), f"f{c}")
    got = [r[0] for r in df.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert got[:4] == [1.0, 1.0, 0.0, 1.0]
    assert got[4] < 0.2


def test_no_documents_and_one_document(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.compare_edits(empty).count() == 0
    one = fingerprints.compare_edits(spark.createDataFrame([(1, "abcd efgh", None, None, 9)], SCHEMA)).collect()[0]
    assert one.edited_sha256 == hashlib.sha256(b"abcd efab").hexdigest()
    assert one.near_next == 1.0


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (7, 7), (12, 5), (33, 33)])
def test_components_of_a_scatter_matrix(size, rank):
    draw = np.random.default_rng(size)
    rows_ = draw.normal(size=(60, rank)) @ draw.normal(size=(rank, size)) * 10.0 ** -draw.integers(0, 5, size)
    scatter = rows_.T @ rows_
    values, axes = whitening.principal_components(scatter)
    assert len(values) == rank
    assert np.all(np.diff(values) <= 0)
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12)
    assert np.allclose(axes * values @ axes.T, scatter, atol=1e-12 * values[0])
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], atol=1e-12 * values[0])


def test_whitened_vectors_equal_those_of_an_eigenvalue_solver(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    table = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), "copy")] * 70
    odd = [(901, None, ""), (902, [None] * 20, ""), (903, [float("nan")] * 20, ""), (904, [float("inf")] * 20, ""), (905, [1.0], ""), (906, [], "")]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, x string").repartition(4)
    got = whitening.whiten(df).collect()
    assert len(got) == 270 * 16
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    cov = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    want = np.abs((x - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    deviation = ((n * x - sums) ** 2).sum(1)
    for r in got:
        i = 0 if r.vec_id == 900 else r.vec_id
        assert r.n == n and r.deviation == deviation[i] and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - want[i, r.component - 1]) < 1e-8
        assert abs(r.explained - values[::-1][r.component - 1] / np.trace(cov)) < 1e-12


def test_vectors_that_do_not_vary_give_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).count() == 0
    got = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 1.5])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in got) == [(1, 1, 1.0), (2, 1, 1.0)]
