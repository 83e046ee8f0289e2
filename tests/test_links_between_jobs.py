"""Later jobs read what earlier ones wrote, and nothing that was made from older tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from contactml.plans import raw_data, training
from contactml.sources.models import model_exists


@pytest.fixture
def tables(data_root, scratch):
    for name in ("header_lines", "pair_lines", "train_rows"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def _change(spark, folder, name, change):
    """Rewrite a table with one change, as a new delivery would."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet")
    change(rows).toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us")


def test_extract_reads_the_lines_that_the_quarantine_wrote(spark, tables):
    bad = raw_data.raw_line_quarantine(spark, tables)
    extract = raw_data.extract_named_columns(spark, tables)
    source = {os.path.dirname(os.path.dirname(f)) for f in extract.inputFiles()}
    assert source == {os.path.dirname(os.path.dirname(f)) for f in bad.inputFiles()}
    n = extract.count()
    main = F.col("dataset") == raw_data.MAIN_DATASET
    _change(spark, tables, "pair_lines", lambda rows: rows.where(~main).unionByName(rows.where(main).orderBy("line_id").limit(100)))
    assert 0 < raw_data.extract_named_columns(spark, tables).count() <= 100 < n


def test_changed_training_rows_never_meet_an_old_model(spark, tables):
    first = training.saved_forest(spark, tables)
    assert training.saved_forest(spark, tables) == first
    _change(spark, tables, "train_rows", lambda rows: rows.withColumn("class", 1 - F.col("class")))
    second = training.saved_forest(spark, tables)
    assert second != first and model_exists(spark, first) and model_exists(spark, second)
    flipped = training.batch_score(spark, tables).groupBy("class").agg(F.avg("score").alias("s")).orderBy("class").collect()
    assert flipped[0]["s"] < flipped[1]["s"]


def test_end_to_end_run_leaves_its_reports_at_a_known_path(spark, tables):
    training.extract_then_train(spark, tables)
    path = training.model_path(spark, tables, "forest_extract", training.RAW_TABLES)
    assert model_exists(spark, path)
    assert spark.read.parquet(f"{path}-class-counts").count() == 4
    assert 0 < spark.read.parquet(f"{path}-scored-rows").count() <= 20
