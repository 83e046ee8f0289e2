"""Sampling, class balancing and train/test splits, keyed or seeded.

With a key every decision is a function of the row's key (see
:mod:`contactml.functions.draws`): results do not depend on partitioning,
survive task retries unchanged and can be reproduced in SQL. Copies of a row
share one fate. Without a key Spark's seeded samplers are used, as a plain
PySpark job would; their draws depend on the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactml.functions.draws import uniform_draw
from contactml.operators.projection import col


def sample_rows(df: DataFrame, fraction: float, seed: int = 31, key: str | None = None) -> DataFrame:
    """A Bernoulli sample without replacement; its size is approximate."""
    if key is not None:
        return df.where(uniform_draw("sample", col(key), seed) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def concat_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack two frames by column position, keeping every row and repeat."""
    return left.union(right)


def class_sizes(df: DataFrame, label: str, classes: Sequence = (0, 1)) -> dict:
    """Row counts of the given classes (one small aggregation, collected)."""
    rows = df.where(col(label).isin(*classes)).groupBy(col(label).alias("c")).count().collect()
    found = {r["c"]: r["count"] for r in rows}
    return {c: found.get(c, 0) for c in classes}


def balance_plan(df: DataFrame, label: str, positive=1, negative=0) -> tuple:
    """``(smaller, larger, fraction)`` for undersampling; the positive class wins ties.

    Fails with an error that names a class without rows.
    """
    sizes = class_sizes(df, label, (negative, positive))
    for c in (positive, negative):
        if sizes[c] == 0:
            raise ValueError(f"cannot balance: class {c} has no rows")
    if sizes[positive] <= sizes[negative]:
        small, large = positive, negative
    else:
        small, large = negative, positive
    return small, large, sizes[small] / sizes[large]


def undersample(
    df: DataFrame,
    label: str,
    seed: int = 31,
    key: str | None = None,
    positive=1,
    negative=0,
) -> DataFrame:
    """Keep every row of the smaller class and each larger-class row with probability smaller ÷ larger.

    Rows with any other label are dropped. With a key the draw is
    ``u('balance', key) < fraction``; without one the larger class is sampled
    with Spark's seeded Bernoulli sampler and unioned with the smaller class.
    """
    small, large, fraction = balance_plan(df, label, positive, negative)
    is_small = col(label) == F.lit(small)
    is_large = col(label) == F.lit(large)
    if key is not None:
        return df.where(is_small | (is_large & (uniform_draw("balance", col(key), seed) < F.lit(fraction))))
    larger = df.where(is_large)
    if fraction < 1.0:
        larger = larger.sample(withReplacement=False, fraction=fraction, seed=seed)
    return larger.union(df.where(is_small))


def split_role(key: str, train: float = 0.7, seed: int = 31) -> Column:
    """``'train'`` when ``u('split', key) < train``, else ``'test'``."""
    return F.when(uniform_draw("split", col(key), seed) < F.lit(train), "train").otherwise("test")


def split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 31,
    key: str | None = None,
) -> list[DataFrame]:
    """Disjoint random parts in proportion to ``weights`` (not stratified)."""
    if key is None:
        return df.randomSplit(list(weights), seed=seed)
    total = float(sum(weights))
    u = uniform_draw("split", col(key), seed)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = lo + w / total
        cond = (u >= F.lit(lo)) if i == len(weights) - 1 else ((u >= F.lit(lo)) & (u < F.lit(hi)))
        parts.append(df.where(cond))
        lo = hi
    return parts


def role_column(key: str, train: float = 0.7, fit: float = 0.8, seed: int = 31) -> Column:
    """``test`` when ``u('split') >= train``; else ``fit`` when ``u('valid') < fit``; else ``valid``.

    The two draws use different purposes, so the fit/validation split is
    independent of the train/test split and both roles exist.
    """
    return (
        F.when(uniform_draw("split", col(key), seed) >= F.lit(train), "test")
        .when(uniform_draw("valid", col(key), seed) < F.lit(fit), "fit")
        .otherwise("valid")
    )


def assign_roles(df: DataFrame, key: str, train: float = 0.7, fit: float = 0.8, seed: int = 31) -> DataFrame:
    """Add ``role``: about 56/14/30 fit, validation and test rows by default."""
    return df.withColumn("role", role_column(key, train, fit, seed))
