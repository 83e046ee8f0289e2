"""Saving and loading fitted pipelines.

A saved model is a folder holding every stage (feature assembly, the fitted
scaler ranges and the classifier), so a later job scores exactly as the job
that trained it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def save_model(model: PipelineModel, path: str) -> str:
    """Write ``model`` to ``path``, replacing an earlier save there; return the path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a fitted pipeline was saved at ``path``, by this process or an earlier one."""
    try:
        return not spark.read.text(f"{path}/metadata").isEmpty()
    except AnalysisException:
        return False
