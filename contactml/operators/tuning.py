"""Hold-out grid search over one model family.

Candidates are fit on the fit rows and measured on separate validation
rows. The caller decides which rows those are, so the fit rows can be
balanced while the validation rows stay untouched (a sampler inside a
pipeline would also drop rows at scoring time). Feature scaling is fitted
once on the fit rows and the prepared frames are cached for all candidates;
every candidate's validation scores are measured in one grouped pass.
The best candidate has the highest metric, the earliest in grid order on a
tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.operators.classifiers import LABEL, PARAM_NAMES, estimator_for, score, with_label
from contactml.operators.features import SCALED, fit_scaler
from contactml.operators.metrics import hard_auc
from contactml.operators.score_areas import roc_areas
from contactml.session import fixed_layout

# Default grids: the settings each family is tuned over, in grid order.
FOREST_GRID = [{"num_trees": t, "impurity": i} for t in (10, 15, 20) for i in ("entropy", "gini")]
LOGISTIC_GRID = [{"reg_param": r, "max_iter": m} for r in (0.1, 0.01, 0.001) for m in (5, 10, 15, 20)]
NETWORK_GRID = [{"block_size": b} for b in (32, 64, 128)]
GRIDS = {"forest": FOREST_GRID, "logistic": LOGISTIC_GRID, "network": NETWORK_GRID}

# Candidates that a search fits at the same time.
PARALLELISM = 4


def param_text(value) -> str:
    """A setting as text, numbers in plain decimal (``0.01``, ``20``)."""
    return str(value)


@dataclass
class SearchResult:
    """Validation metric of every candidate and the chosen one."""

    family: str
    grid: list[dict]
    metric: str
    values: list
    n_fit: int
    n_valid: int
    best: int = field(default=-1)

    @property
    def best_params(self) -> dict:
        return dict(self.grid[self.best])

    def report(self, spark: SparkSession) -> DataFrame:
        """``(candidate, params, metric, value)``: one row per candidate in grid order."""
        schema = T.StructType(
            [
                T.StructField("candidate", T.IntegerType()),
                T.StructField("params", T.MapType(T.StringType(), T.StringType())),
                T.StructField("metric", T.StringType()),
                T.StructField("value", T.DoubleType()),
            ]
        )
        rows = [
            (i, {k: param_text(v) for k, v in g.items()}, self.metric, self.values[i])
            for i, g in enumerate(self.grid)
        ]
        return spark.createDataFrame(rows, schema)

    def best_row(self, spark: SparkSession) -> DataFrame:
        """The winning row of :meth:`report`: highest value, lowest candidate number on a tie."""
        report = self.report(spark)
        return report.orderBy(F.col("value").desc_nulls_last(), F.col("candidate")).limit(1)


def _pick_best(values: Sequence) -> int:
    best, best_value = 0, None
    for i, v in enumerate(values):
        if v is not None and (best_value is None or v > best_value):
            best, best_value = i, v
    if best_value is None:
        raise ValueError("no candidate could be measured: the validation rows need both classes")
    return best


@dataclass
class Prepared:
    """Fit and validation rows scaled by ranges fitted on the fit rows, cached for several searches."""

    fit: DataFrame
    valid: DataFrame
    n_inputs: int
    n_fit: int
    n_valid: int

    def release(self) -> None:
        self.fit.unpersist()
        self.valid.unpersist()


def scaled_rows(df: DataFrame, names: Sequence[str], label: str) -> tuple[PipelineModel, DataFrame]:
    """The scaler fitted on ``df``, and its rows as cached ``(scaled vector, label)``, ready for several fits.

    Ranges are the same in any order of rows, so only the cached rows are dealt out and sorted.
    """
    rows = with_label(df, label)
    scaler = fit_scaler(rows, names)
    return scaler, scaler.transform(fixed_layout(rows)).select(SCALED, LABEL).persist(StorageLevel.MEMORY_AND_DISK)


def prepare(fit_rows: DataFrame, valid_rows: DataFrame, names: Sequence[str], label: str) -> Prepared:
    """Fit the scaler on ``fit_rows`` once; cache both sets as ``(scaled vector, label)``."""
    scaler, fit_p = scaled_rows(fit_rows, names, label)
    valid_p = (
        scaler.transform(fixed_layout(with_label(valid_rows, label)))
        .select(SCALED, LABEL)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return Prepared(fit_p, valid_p, len(names), fit_p.count(), valid_p.count())


def candidate_scores(models: Sequence, rows: DataFrame) -> DataFrame:
    """``(label, candidate, score)``: the score that each model gives each scaled row, numbered as in ``models``.

    The rows are read once, and each model is applied to each of them once: a later filter
    on the score can't move below the step that lists the scores, where it would repeat the model.
    """
    names = [f"score_{i}" for i in range(len(models))]
    for i, model in enumerate(models):
        rows = score(model, rows, keep=[SCALED, LABEL, *names[:i]]).drop("prediction").withColumnRenamed("score", names[i])
    return rows.select(LABEL, F.posexplode(F.array(*names)).alias("candidate", "score"))


def search_prepared(
    prepared: Prepared,
    family: str,
    grid: Sequence[dict] | None = None,
    metric: str = "roc_auc",
    parallelism: int = PARALLELISM,
) -> SearchResult:
    """Fit every candidate on the prepared fit rows and measure all of them in one grouped pass."""
    grid = [dict(g) for g in (grid if grid is not None else GRIDS[family])]
    base = estimator_for(family, prepared.n_inputs)
    maps = [{base.getParam(PARAM_NAMES[k]): v for k, v in g.items()} for g in grid]
    models: list = [None] * len(grid)
    fits = base.fitMultiple(prepared.fit, maps)
    if parallelism > 1:
        with ThreadPool(min(parallelism, len(grid))) as pool:
            for index, model in pool.imap_unordered(lambda it: next(it), [fits] * len(grid)):
                models[index] = model
    else:
        for index, model in fits:
            models[index] = model
    scored = candidate_scores(models, prepared.valid)
    if metric == "roc_auc":
        found = {i: area.auc for i, area in roc_areas(scored, "score", LABEL, "candidate").items()}
    elif metric == "hard_auc":
        found = {r["candidate"]: r["auc"] for r in hard_auc(scored.withColumn("prediction", (F.col("score") > 0.5).cast("int")), "prediction", LABEL, ["candidate"]).collect()}
    else:
        raise ValueError(f"unknown metric {metric!r}")
    values = [found.get(i) for i in range(len(grid))]
    return SearchResult(family, grid, metric, values, prepared.n_fit, prepared.n_valid, _pick_best(values))


def hold_out_search(
    fit_rows: DataFrame,
    valid_rows: DataFrame,
    names: Sequence[str],
    label: str,
    family: str,
    grid: Sequence[dict] | None = None,
    metric: str = "roc_auc",
    parallelism: int = PARALLELISM,
) -> SearchResult:
    """Fit every candidate of ``grid`` on ``fit_rows`` and measure it on ``valid_rows``.

    ``metric`` is ``roc_auc`` (probability of class 1) or ``hard_auc``
    (balanced accuracy of the 0/1 prediction). ``parallelism`` candidates
    are fit at once; their fits share one cached copy of the rows. Fails when the
    validation rows cannot rank the candidates, as with a single class.
    """
    prepared = prepare(fit_rows, valid_rows, names, label)
    try:
        return search_prepared(prepared, family, grid, metric, parallelism)
    finally:
        prepared.release()
