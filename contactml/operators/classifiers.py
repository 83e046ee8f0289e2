"""Classifier pipelines: assembly, min-max scaling and an MLlib estimator.

Every model is one ``PipelineModel`` so that saving it keeps the feature
preparation. Models are trained on the scaled vector. Scoring adds ``score``
(the probability of class 1) and ``prediction`` (1 when ``score > 0.5``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators.features import SCALED, scaler_pipeline
from contactml.operators.projection import col
from contactml.session import fixed_layout

LABEL = "label"
# The column that calibrated pipelines add.
CALIBRATED = "calibrated"
_OUTPUTS = {
    "predictionCol": "model_prediction",
    "probabilityCol": "probability",
    "rawPredictionCol": "raw_prediction",
}

# Settings as the search grids name them, mapped to MLlib parameter names.
PARAM_NAMES = {
    "num_trees": "numTrees",
    "impurity": "impurity",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "reg_param": "regParam",
    "max_iter": "maxIter",
    "block_size": "blockSize",
}


def forest(num_trees: int = 10, impurity: str = "gini", max_depth: int = 5, max_bins: int = 32, seed: int = 31) -> RandomForestClassifier:
    """A random forest on the scaled features."""
    return RandomForestClassifier(
        featuresCol=SCALED,
        labelCol=LABEL,
        numTrees=num_trees,
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        **_OUTPUTS,
    )


def logistic(reg_param: float = 0.001, max_iter: int = 20) -> LogisticRegression:
    """L2-penalised logistic regression with an intercept and no standardization."""
    return LogisticRegression(
        featuresCol=SCALED,
        labelCol=LABEL,
        regParam=reg_param,
        maxIter=max_iter,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        **_OUTPUTS,
    )


def network(n_inputs: int, hidden: Sequence[int] = (5, 4), block_size: int = 128, max_iter: int = 100, seed: int = 31) -> MultilayerPerceptronClassifier:
    """A feed-forward network ``n_inputs``-``hidden``-2 trained with L-BFGS."""
    return MultilayerPerceptronClassifier(
        featuresCol=SCALED,
        labelCol=LABEL,
        layers=[n_inputs, *hidden, 2],
        blockSize=block_size,
        maxIter=max_iter,
        seed=seed,
        **_OUTPUTS,
    )


def estimator_for(family: str, n_inputs: int, **params) -> Estimator:
    """The estimator of a family (``forest``, ``logistic``, ``network``) with grid-style settings."""
    if family == "forest":
        return forest(**params)
    if family == "logistic":
        return logistic(**params)
    if family == "network":
        return network(n_inputs, **params)
    raise ValueError(f"unknown model family {family!r}")


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Add the double ``label`` column that MLlib estimators read."""
    return df.withColumn(LABEL, col(label).cast("double"))


def training_pipeline(names: Sequence[str], estimator: Estimator) -> Pipeline:
    """Assembler, scaler (fitted on the training rows) and the estimator."""
    return Pipeline(stages=[*scaler_pipeline(names).getStages(), estimator])


def fit(df: DataFrame, names: Sequence[str], label: str, estimator: Estimator) -> PipelineModel:
    """Fit the full pipeline on ``df`` (the rows the scaler and model learn from)."""
    return training_pipeline(names, estimator).fit(fixed_layout(with_label(df, label)))


def score(model, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply a fitted pipeline or model; add ``score`` and ``prediction``, and ``calibrated`` if :func:`calibrate` made it.

    ``keep`` limits the output to those input columns plus the two new ones;
    by default every input column is kept.
    """
    out = model.transform(df)
    scored = out.withColumn("score", vector_to_array(F.col("probability"))[1])
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    columns = list(keep) if keep is not None else [c for c in df.columns if c not in ("score", "prediction")]
    added = [CALIBRATED] if CALIBRATED in out.columns and CALIBRATED not in df.columns else []
    return scored.select(*[col(c) for c in columns], "score", "prediction", *added)


def calibrate(model: PipelineModel, df: DataFrame, label: str) -> PipelineModel:
    """Add a last step to a fitted pipeline that turns its scores into probabilities to be taken at face value.

    The step is the never-decreasing function of the score that comes closest to the 0/1
    labels of ``df``, rows that the model has not learned from and whose classes are not
    balanced. It is straight between neighbouring scores and constant beyond them. Rows
    are first summed up by score, so what the fit sorts is one row for each distinct score.
    """
    scored = model.transform(df.withColumn(LABEL, col(label).cast("double")))
    steps = scored.groupBy(vector_to_array("probability")[1].alias("score")).agg(F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("rows"))
    curve = IsotonicRegression(featuresCol="score", labelCol=LABEL, weightCol="rows", predictionCol=CALIBRATED).fit(steps)
    # From here on the score is read from the probability vector, where index 1 stands for class 1.
    curve.setFeaturesCol("probability").setFeatureIndex(1)
    return PipelineModel([*model.stages, curve])


def fit_forest(df: DataFrame, names: Sequence[str], label: str = "class", **params) -> PipelineModel:
    """Assemble, scale and fit a random forest (settings as in :func:`forest`)."""
    return fit(df, names, label, forest(**params))


def fit_logistic(df: DataFrame, names: Sequence[str], label: str = "class", **params) -> PipelineModel:
    """Assemble, scale and fit an L2 logistic regression (settings as in :func:`logistic`)."""
    return fit(df, names, label, logistic(**params))


def fit_network(df: DataFrame, names: Sequence[str], label: str = "class", hidden: Sequence[int] = (5, 4), **params) -> PipelineModel:
    """Assemble, scale and fit a feed-forward network whose input width is the number of features."""
    return fit(df, names, label, network(len(names), hidden=hidden, **params))
