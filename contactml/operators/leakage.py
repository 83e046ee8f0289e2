"""Train/test leakage through identical feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.operators.projection import col


def twin_share(df: DataFrame, names: Sequence[str], role: str = "role", test: str = "test", train: str = "train") -> DataFrame:
    """``(n_test, n_twin, share)``: test rows whose features equal some training row's.

    One aggregation over the feature tuple counts test rows and notes whether
    any training row shares the tuple, so no join is needed and a tuple
    shared by very many rows is combined map-side rather than shuffled whole.
    """
    r = col(role)
    per_tuple = df.groupBy(*[col(n) for n in names]).agg(
        F.count_if(r == test).alias("t"), F.max((r == train).cast("int")).alias("has_train")
    )
    totals = per_tuple.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("has_train") == 1, F.col("t"))), F.lit(0)).cast("bigint").alias("n_twin"),
    )
    return totals.select(
        "n_test", "n_twin", F.try_divide(F.col("n_twin").cast("double"), F.col("n_test")).alias("share")
    )
