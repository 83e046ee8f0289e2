"""Usable-row filters, feature assembly and min-max scaling.

Inside models, assembly and scaling are MLlib stages (``VectorAssembler`` and
``MinMaxScaler``) so that a saved pipeline carries its fitted ranges. For
tabular output the same steps are available as arrays of doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.operators.projection import col

VECTOR = "features_vec"
SCALED = "scaled_vec"


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def complete_features(df: DataFrame, names: Sequence[str]) -> Column:
    """True when every feature is non-null (and not NaN for floating columns)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & col(n).isNotNull()
        if _is_floating(df, n):
            cond = cond & ~F.isnan(col(n))
    return cond


def usable_rows(df: DataFrame, names: Sequence[str], label: str, classes: Sequence = (0, 1)) -> DataFrame:
    """Rows with every feature present and a label among ``classes``; copies are kept."""
    return df.where(complete_features(df, names) & col(label).isin(*classes))


def assemble(df: DataFrame, names: Sequence[str], output: str = "features", as_array: bool = False) -> DataFrame:
    """Pack the named numeric columns, in order, into one vector (or array of doubles).

    A null or NaN feature is an error, as in MLlib's ``VectorAssembler``: the
    row is not silently dropped.
    """
    if not as_array:
        return VectorAssembler(inputCols=list(names), outputCol=output).transform(df)
    bad = ~complete_features(df, names)
    packed = F.array(*[col(n).cast("double") for n in names])
    message = F.lit(f"cannot assemble {list(names)}: a feature is null or NaN")
    return df.withColumn(output, F.when(bad, F.raise_error(message)).otherwise(packed))


def scaler_pipeline(names: Sequence[str], output: str = SCALED) -> Pipeline:
    """Assemble ``names`` into a vector and min-max scale it to [0, 1]."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(names), outputCol=VECTOR),
            MinMaxScaler(inputCol=VECTOR, outputCol=output),
        ]
    )


def fit_scaler(df: DataFrame, names: Sequence[str], output: str = SCALED) -> PipelineModel:
    """Fit per-feature ranges on ``df``; scaling uses ``(x - lo) / (hi - lo)``, 0.5 when ``hi == lo``.

    Values outside the fitted range are not clipped.
    """
    return scaler_pipeline(names, output).fit(df)


def min_max_scale(
    df: DataFrame,
    names: Sequence[str],
    output: str = "scaled",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``output``: the scaled features as an array of doubles.

    The ranges come from ``fit_on`` when given (for example training rows
    only), else from ``df`` itself.
    """
    model = fit_scaler(fit_on if fit_on is not None else df, names)
    scaled = model.transform(df)
    return scaled.withColumn(output, vector_to_array(F.col(SCALED))).drop(VECTOR, SCALED)
