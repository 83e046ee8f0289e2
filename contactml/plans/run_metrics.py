"""Jobs over logged model scores: exact and sketched areas, confusion counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.operators import auc_inference, metrics
from contactml.session import stored
from contactml.sources.tables import load_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "model_scores")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each run, ties counting one half."""
    return metrics.roc_auc(_scores(spark, base_dir), "score", "label", by=["run"])


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact precision-recall area of each run, by trapezoids."""
    return metrics.pr_auc(_scores(spark, base_dir), "score", "label", by=["run"])


def binned_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each run from quantile sketches of its scores, read once."""
    return metrics.sketched_areas(_scores(spark, base_dir), by=["run"]).select("run", "n_pos", "n_neg", F.col("roc_auc").alias("auc"))


def binned_pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall area of each run from quantile sketches of its scores, read once."""
    return metrics.sketched_areas(_scores(spark, base_dir), by=["run"]).select("run", F.col("pr_auc").alias("auc"))


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.trunc(_utc_day(ts), "month")


def utc_week(ts: str) -> F.Column:
    """Monday of the UTC week of a timestamp, whatever the session time zone."""
    return F.trunc(_utc_day(ts), "week")


def monthly_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per run and UTC month of scoring."""
    rows = _scores(spark, base_dir).withColumn("month", utc_month("scored_at"))
    return metrics.roc_auc(rows, "score", "label", by=["run", "month"])


def hard_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced accuracy of each run's 0/1 predictions."""
    return metrics.hard_auc(_scores(spark, base_dir), "prediction", "label", by=["run"])


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True/false positives and negatives of each run's 0/1 predictions."""
    return metrics.confusion_counts(_scores(spark, base_dir), "prediction", "label", by=["run"])


def run_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with an AUC, ranked best first; ties ordered by run name."""
    return metrics.rank_by(roc_auc(spark, base_dir).select("run", "auc"), "auc", "run")


def _shared_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_a, run_b, label, score_a, score_b`` of each pair that both runs scored under the same label.

    Of a pair that a run scored repeatedly the latest score counts. There are few
    runs, so a pair has few scores, and the join gives one row for each two of them.
    """
    used = metrics.used_scores(_scores(spark, base_dir)).where(F.col("label").isin(0, 1))
    latest = used.groupBy("run", "pair_id").agg(F.max_by(F.struct("label", "score"), F.struct("scored_at", "score_id")).alias("last"))
    latest = latest.select("run", "pair_id", "last.*")
    first, second = (latest.select("pair_id", "label", F.col("run").alias(f"run_{x}"), F.col("score").alias(f"score_{x}")) for x in "ab")
    return first.join(second, ["pair_id", "label"]).where("run_a < run_b")


def run_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of every two runs on the pairs that both have scored, under the same label."""
    shared = _shared_pairs(spark, base_dir)
    sides = F.explode(F.array(*[F.struct(F.lit(x).alias("side"), F.col(f"score_{x}").alias("score")) for x in "ab"]))
    scores = shared.select("run_a", "run_b", "label", sides.alias("s")).select("run_a", "run_b", "label", "s.*")
    areas = metrics.roc_auc(scores, by=["run_a", "run_b", "side"])
    area = lambda x: F.max(F.when(F.col("side") == x, F.col("auc"))).alias(f"auc_{x}")
    return areas.groupBy("run_a", "run_b").agg(F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"), area("a"), area("b"))


def run_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every two runs differ in ROC AUC on the pairs that both have scored, or only by chance."""
    shared = stored(_shared_pairs(spark, base_dir).select("run_a", "run_b", "label", "score_a", "score_b"), "shared-pairs")
    return auc_inference.auc_differences(shared, ["run_a", "run_b"])


def threshold_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's decision threshold with the best balanced accuracy, and that of the usual cut at 0.5."""
    steps = metrics.score_steps(_scores(spark, base_dir).where(F.col("label").isin(0, 1)), by=["run"])
    tpr = (F.col("tot_pos") - F.col("pos_below")) / F.col("tot_pos")
    tnr = F.col("neg_below") / F.col("tot_neg")
    accuracy = (tpr + tnr) / 2
    choice = F.struct(F.round(accuracy, 12), "score", tpr.alias("tpr"), tnr.alias("tnr"), accuracy.alias("accuracy"))
    above, below = F.when(F.col("score") > 0.5, F.col("p")).otherwise(0), F.when(F.col("score") > 0.5, 0).otherwise(F.col("n"))
    best = steps.where("tot_pos > 0 and tot_neg > 0").groupBy("run").agg(
        F.max(choice).alias("best"), ((F.sum(above) / F.sum("p") + F.sum(below) / F.sum("n")) / 2).alias("default_accuracy")
    )
    return best.select(
        "run", F.col("best.score").alias("threshold"), "best.tpr", "best.tnr", F.col("best.accuracy").alias("balanced_accuracy"), "default_accuracy"
    )


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score against the share of positives in ten score bins of each run, and the run's mean gap."""
    used = _scores(spark, base_dir).where(F.col("score").between(0, 1) & F.col("label").isin(0, 1))
    # Comparing with the borders themselves keeps scores next to one in their bin; a product could round.
    score_bin = sum((F.col("score") >= b / 10).cast("int") for b in range(1, 10))
    bins = used.groupBy("run", score_bin.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("positive_share")
    )
    run = Window.partitionBy("run")
    gap = F.sum(F.col("n") * F.abs(F.col("mean_score") - F.col("positive_share"))).over(run)
    return bins.withColumn("run_error", gap / F.sum("n").over(run))
