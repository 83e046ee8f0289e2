"""ROC AUC of many models at once equals the area measured for each alone."""

import pytest
from pyspark.sql import functions as F

from contactml.operators import metrics
from contactml.operators.score_areas import roc_areas


@pytest.mark.parametrize("scores_per_range", [100, 500_000])
def test_areas_of_many_models_equal_single_ones(spark, scores_per_range):
    # Made-up scores: model 0 has many different ones, model 1 few, model 2 only one; some are missing.
    u = F.pmod(F.xxhash64("id"), F.lit(10_007)) / 10_007
    rows = spark.range(0, 6000, numPartitions=5).select(
        (F.col("id") % 3).cast("int").alias("m"),
        F.when(F.col("id") % 3 == 0, u).when(F.col("id") % 3 == 1, F.round(u, 1)).otherwise(0.5).alias("s"),
        F.when(F.col("id") % 50 > 0, (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) / 100 < u).cast("int")).alias("y"),
    ).withColumn("s", F.when(F.xxhash64("s", "y") % 40 == 0, float("nan")).otherwise(F.col("s")))
    found = roc_areas(rows, "s", "y", "m", scores_per_range)
    expected = {r["m"]: (r["n_pos"], r["n_neg"], r["auc"]) for r in metrics.roc_auc(rows, "s", "y", ["m"]).collect()}
    assert {m: (a.n_pos, a.n_neg, a.auc) for m, a in found.items()} == expected
    assert len(found) == 3


def test_a_missing_class_has_no_area(spark):
    rows = spark.createDataFrame([(0, 0.1, 1), (0, 0.2, 1), (1, 0.3, 0), (1, 0.4, 1)], "m int, s double, y int")
    found = roc_areas(rows, "s", "y", "m")
    assert found[0].auc is None and found[1].auc == 1.0
    assert roc_areas(rows.limit(0), "s", "y", "m") == {}
