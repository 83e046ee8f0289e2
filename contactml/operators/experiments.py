"""End-to-end model selection over any labelled DataFrame.

Two protocols:

``split_first`` (default, leak-free, needs a key): test rows are split off
first by a keyed draw, the training rows are split again into fit and
validation rows, and only the rows a model learns from are balanced
(counted within that set). Validation and test rows stay untouched, so the
measured AUC reflects the real class mix.

``balance_first``: all usable
rows are undersampled first, then split 70/30, and the training part 80/20
for validation. Without a key Spark's seeded samplers and random splits are
used; the balanced frame is cached so every split sees one draw.

Splits and scaled frames are built once and shared by every family searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators import classifiers, metrics, sampling
from contactml.operators.features import usable_rows
from contactml.operators.tuning import GRIDS, SearchResult, prepare, scaled_rows, search_prepared


@dataclass
class Splits:
    """Fit (balanced), validation, training (balanced) and test rows of one protocol."""

    fit: DataFrame
    valid: DataFrame
    train: DataFrame
    test: DataFrame
    class_counts: list = field(default_factory=list)
    cached: list = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


@dataclass
class Experiment:
    """A tuned family: its search, the refit model and the test measurement."""

    family: str
    search: SearchResult
    model: PipelineModel
    test_metric: str
    test_value: float | None
    n_test: int
    test_hard_auc: float | None = None
    test_roc_auc: float | None = None


_ROLE = "_role"


def keyed_splits(
    df: DataFrame,
    names: Sequence[str],
    label: str,
    key: str,
    seed: int = 31,
    train: float = 0.7,
    fit: float = 0.8,
) -> Splits:
    """The ``split_first`` sets: keyed roles, then balancing within the fit and training sets."""
    rows = usable_rows(df, names, label).withColumn(_ROLE, sampling.role_column(key, train, fit, seed))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    role = F.col(_ROLE)
    fit_bal = sampling.undersample(rows.where(role == "fit"), label, seed=seed, key=key)
    train_bal = sampling.undersample(rows.where(role != "test"), label, seed=seed, key=key)
    return Splits(
        fit=fit_bal.drop(_ROLE),
        valid=rows.where(role == "valid").drop(_ROLE),
        train=train_bal.drop(_ROLE),
        test=rows.where(role == "test").drop(_ROLE),
        cached=[rows],
    )


def balance_first_splits(
    df: DataFrame,
    names: Sequence[str],
    label: str,
    seed: int = 31,
    key: str | None = None,
) -> Splits:
    """The ``balance_first`` sets; records class counts before and after balancing."""
    usable = usable_rows(df, names, label)
    bal = sampling.undersample(usable, label, seed=seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    counts = (
        usable.select(F.lit("before").alias("stage"), F.col(label).alias("label"))
        .unionByName(bal.select(F.lit("after").alias("stage"), F.col(label).alias("label")))
        .groupBy("stage", "label")
        .count()
        .collect()
    )
    train, test = sampling.split(bal, (0.7, 0.3), seed=seed, key=key)
    if key is None:
        fit_rows, valid_rows = train.randomSplit([0.8, 0.2], seed=seed)
    else:
        u = sampling.uniform_draw("valid", F.col(key), seed)
        fit_rows, valid_rows = train.where(u < 0.8), train.where(u >= 0.8)
    return Splits(fit_rows, valid_rows, train, test, [tuple(r) for r in counts], [bal])


def measure_scores(scored: DataFrame, label: str) -> tuple:
    """``(n_rows, roc_auc, hard_auc)`` of a frame with ``score`` and ``prediction``, from one cached pass."""
    scored = scored.select(label, "score", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roc = metrics.roc_auc(scored, "score", label).collect()[0]
        hard = metrics.hard_auc(scored, "prediction", label).collect()[0]
    finally:
        scored.unpersist()
    return roc["n_pos"] + roc["n_neg"], roc["auc"], hard["auc"]


def refit_and_test(
    splits: Splits,
    names: Sequence[str],
    label: str,
    search: SearchResult,
    test_metric: str,
    scaled: tuple[PipelineModel, DataFrame] | None = None,
) -> Experiment:
    """Refit the best candidate on the balanced training rows and measure it on the test rows.

    ``scaled`` holds those rows as :func:`contactml.operators.tuning.scaled_rows` prepares them, where several refits share them.
    """
    est = classifiers.estimator_for(search.family, len(names), **search.best_params)
    scaler, rows = scaled or scaled_rows(splits.train, names, label)
    try:
        model = PipelineModel([*scaler.stages, est.fit(rows)])
    finally:
        if scaled is None:
            rows.unpersist()
    n_test, roc, hard = measure_scores(classifiers.score(model, splits.test, keep=[label]), label)
    value = roc if test_metric == "roc_auc" else hard
    return Experiment(search.family, search, model, test_metric, value, n_test, hard, roc)


def run_families(
    splits: Splits,
    names: Sequence[str],
    label: str,
    families: Sequence[str] = ("forest",),
    metric: str | dict = "roc_auc",
    grids: dict | None = None,
) -> list[Experiment]:
    """Search each family on shared prepared fit/validation rows, then refit and test each winner.

    ``metric`` is one metric for all families or a mapping family → metric.
    The families run at the same time on one cached copy of the rows, and so do their refits.
    """
    prepared = prepare(splits.fit, splits.valid, names, label)
    scaled = scaled_rows(splits.train, names, label) if len(families) > 1 else None

    def one(family: str) -> Experiment:
        m = metric[family] if isinstance(metric, dict) else metric
        grid = (grids or {}).get(family, GRIDS[family])
        search = search_prepared(prepared, family, grid, m)
        return refit_and_test(splits, names, label, search, m, scaled)

    try:
        if len(families) > 1:
            with ThreadPool(len(families)) as pool:
                return pool.map(one, list(families))
        return [one(f) for f in families]
    finally:
        prepared.release()
        if scaled is not None:
            scaled[1].unpersist()


def experiment(
    df: DataFrame,
    names: Sequence[str],
    label: str,
    families: Sequence[str] = ("forest",),
    key: str | None = None,
    protocol: str = "split_first",
    metric: str | dict = "roc_auc",
    seed: int = 31,
) -> list[Experiment]:
    """Balance, split, tune and test one or more model families on the same rows."""
    if protocol == "split_first":
        if key is None:
            raise ValueError("the split_first protocol needs a key column")
        splits = keyed_splits(df, names, label, key, seed)
    elif protocol == "balance_first":
        splits = balance_first_splits(df, names, label, seed, key)
    else:
        raise ValueError(f"unknown protocol {protocol!r}")
    try:
        return run_families(splits, names, label, families, metric)
    finally:
        splits.release()
