"""Streaming jobs resume from their checkpoints and end equal to the batch result."""

import os

from pyspark.sql import functions as F

from contactml.sources import raw_lines
from contactml.streaming import append_rows, latest_snapshot, run_snapshots
from contactml.streaming import lines as line_streams
from contactml.streaming import requests as request_streams
from contactml.streaming import scores as score_streams
from contactml.streaming.runner import read_landing
from contactml.operators import metrics

LINE_SCHEMA = "line_id bigint, dataset string, data_path string, line_no bigint, text string"


def _header(spark):
    # A made-up header for the tests.
    return spark.createDataFrame(
        [(1, "toy", "h/toy", 1, "@inputs a, b")],
        "line_id bigint, dataset string, header_path string, line_no int, text string",
    )


def test_line_counts_survive_restart(spark, scratch):
    # Made-up data lines: sound, damaged and blank.
    texts = ["1,2,0", "1,2,1", "x,2,1", "1,2", "", "3,4,1", "5,6,2", "7,8,0"]
    rows = [(i, "toy", "d/toy", i, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    layouts = raw_lines.dataset_layouts(_header(spark), lines)
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    lines.where("line_id < 4").write.parquet(landing)
    run = lambda: run_snapshots(
        line_streams.outcome_counts(read_landing(spark, landing, lines.schema), layouts),
        f"{work}/checkpoint",
        f"{work}/out",
    )
    run()
    lines.where("line_id >= 4").write.mode("append").parquet(landing)
    run()
    streamed = {(r["dataset"], r["outcome"]): r["n"] for r in latest_snapshot(spark, f"{work}/out").collect()}
    batch = raw_lines.classify_lines(lines, layouts).groupBy("dataset", "outcome").count().collect()
    assert streamed == {(r["dataset"], r["outcome"]): r["count"] for r in batch}


def test_streamed_extract_keeps_the_latest_valid_delivery(spark, scratch):
    # Made-up deliveries of three file lines: re-sent, re-sent damaged, and sent twice at the same time.
    sent = [(1, 1, "1,2,0", 1), (2, 1, "5,2,1", 2), (3, 2, "3,4,1", 1), (4, 2, "x,4,1", 3), (5, 3, "7,8,0", 2), (6, 3, "8,8,0", 2)]
    rows = [(i, "toy", "d/toy", n, text, day) for i, n, text, day in sent]
    lines = spark.createDataFrame(rows, LINE_SCHEMA + ", landed_at int").withColumn("landed_at", F.timestamp_seconds(F.col("landed_at") * 86400))
    layouts = raw_lines.dataset_layouts(_header(spark), lines)
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for part in ("line_id in (2, 3, 6)", "line_id in (1, 4, 5)"):
        lines.where(part).write.mode("append").parquet(landing)
        examples = line_streams.delivered_examples(read_landing(spark, landing, lines.schema), layouts, "toy", ["b", "a"], ["second", "first"])
        append_rows(examples, f"{work}/checkpoint", f"{work}/out")
    found = raw_lines.latest_deliveries(spark.read.parquet(f"{work}/out"))
    assert found.columns == ["data_path", "line_no", "line_id", "landed_at", "second", "first", "class"]
    assert sorted((r["line_no"], r["line_id"], r["first"], r["class"]) for r in found.collect()) == [(1, 2, 5.0, 1), (2, 3, 3.0, 1), (3, 6, 8.0, 0)]


def test_streamed_auc_equals_batch(spark, scratch):
    # Made-up scored rows for two runs.
    rows = [("a", i / 20, int(i % 3 == 0)) for i in range(20)] + [("b", 0.5, i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "run string, score double, label int")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    df.where("score < 0.4").write.parquet(landing)
    run = lambda: run_snapshots(
        score_streams.score_count_state(read_landing(spark, landing, df.schema)),
        f"{work}/checkpoint",
        f"{work}/out",
        finish=score_streams.auc_from_state,
    )
    run()
    df.where("score >= 0.4").write.mode("append").parquet(landing)
    run()
    streamed = {r["run"]: r["auc"] for r in latest_snapshot(spark, f"{work}/out").collect()}
    batch = {r["run"]: r["auc"] for r in metrics.roc_auc(df, by=["run"]).collect()}
    assert streamed.keys() == batch.keys()
    for k in batch:
        assert abs(streamed[k] - batch[k]) < 1e-12


def test_requests_are_scored_once_across_restarts(spark, scratch):
    from contactml.operators import classifiers

    # Made-up training rows and requests; request 1 arrives twice, once after a restart.
    train = spark.createDataFrame([(float(i % 9), i % 2) for i in range(60)], "f double, class int")
    train = train.withColumn("f", F.col("f") + F.col("class") * 5)
    model = classifiers.fit_logistic(train, ["f"], "class")
    reqs = spark.createDataFrame(
        [(1, "c", 1.0), (2, "c", None), (3, "c", 7.0), (1, "c", 1.0)],
        "request_id bigint, client string, f double",
    ).withColumn("received_at", F.current_timestamp())
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    reqs.limit(3).write.parquet(landing)

    def run():
        stream = read_landing(spark, landing, reqs.schema)
        scored = request_streams.scored_requests(stream, model, ["f"], keep=["request_id", "client"])
        append_rows(scored, f"{work}/checkpoint", f"{work}/out")

    run()
    reqs.where("request_id = 1").limit(1).write.mode("append").parquet(landing)
    run()
    out = spark.read.parquet(f"{work}/out")
    assert sorted(r["request_id"] for r in out.collect()) == [1, 3]
