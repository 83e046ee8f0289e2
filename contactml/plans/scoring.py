"""Scoring jobs that use the saved forest: incoming requests and newly delivered datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.operators import classifiers, metrics, sampling
from contactml.operators.features import complete_features
from contactml.operators.selection import rank_features
from contactml.plans.contacts import FEATURES, HEADER_FEATURES, KEY, LABEL, SEED, train_rows, usable
from contactml.plans.raw_data import extract_all_datasets, latest_examples, latest_wide_examples
from contactml.plans.run_metrics import utc_week
from contactml.plans.training import RAW_TABLES, balanced, fit_keyed_rows, model_path, saved_forest
from contactml.session import stored
from contactml.sources.models import load_model, save_model
from contactml.sources.tables import load_table

REQUEST_KEY = "request_id"


def scorable_requests(requests: DataFrame) -> DataFrame:
    """Requests with all six features, one row per request id (delivered copies are exact)."""
    return requests.where(complete_features(requests, FEATURES)).dropDuplicates([REQUEST_KEY])


def _scored_requests(spark: SparkSession, base_dir: str, keep: list[str]) -> DataFrame:
    """Each distinct complete request, scored once with the saved forest."""
    model = load_model(saved_forest(spark, base_dir))
    requests = scorable_requests(load_table(spark, base_dir, "score_requests"))
    return classifiers.score(model, requests, keep=keep)


def request_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each distinct complete request once with the saved forest; write and return the scores."""
    return stored(_scored_requests(spark, base_dir, [REQUEST_KEY, "client"]), "request_scores")


def score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly score distribution of each client's requests, to spot shifts in the pairs that it sends."""
    scored = _scored_requests(spark, base_dir, ["client", "received_at"])
    return weekly_drift(scored.withColumn("week", utc_week("received_at")))


def weekly_drift(scored: DataFrame) -> DataFrame:
    """Per client and week: mean, percentiles and positive share of the scores, and their shift.

    The shift is the largest distance between the cumulative shares of the week's
    scores and of all the client's scores. Both are step functions, so it is found
    at a score of the week, either just below it or at it. The prefix sums are
    those of the score curves: a client with very many requests is spread over tasks.
    """
    counts = stored(metrics.score_counts(scored, "score", "prediction", ["client", "week"]), "drift_counts")
    overall = counts.groupBy("client", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    below, here = F.col("pos_below") + F.col("neg_below"), F.col("p") + F.col("n")
    total = F.col("tot_pos") + F.col("tot_neg")
    always = metrics.steps_from_counts(overall, ["client"]).select(
        "client", "score", (below / total).alias("share_below"), ((below + here) / total).alias("share_upto")
    )
    steps = metrics.steps_from_counts(counts, ["client", "week"]).join(always, ["client", "score"])
    distance = F.greatest(F.abs(below / total - F.col("share_below")), F.abs((below + here) / total - F.col("share_upto")))
    percentile = lambda q: F.min(F.when(100 * (below + here) >= q * total, F.col("score")))
    return steps.groupBy("client", "week").agg(
        F.sum(here).alias("n"),
        (F.sum(F.col("score") * here) / F.sum(here)).alias("mean_score"),
        percentile(10).alias("p10"),
        percentile(50).alias("p50"),
        percentile(90).alias("p90"),
        (F.sum("p") / F.sum(here)).alias("positive_share"),
        F.max(distance).alias("shift"),
    )


def release_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the saved forest on each sound dataset's valid raw lines, features matched by name."""
    model = load_model(saved_forest(spark, base_dir))
    rows = extract_all_datasets(spark, base_dir)
    scored = classifiers.score(model, rows, keep=["dataset", LABEL])
    counts = stored(metrics.score_counts(scored, "score", LABEL, ["dataset"]), "release_counts")
    return metrics.roc_auc_from_steps(metrics.steps_from_counts(counts, ["dataset"]), ["dataset"])


def retrain_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a forest trained on newly delivered lines beats the saved one on new test rows.

    Both score the same untouched rows. The better one, or the saved one where neither
    is better, is kept beside the saved forest for later scoring jobs.
    """
    rows = stored(latest_examples(spark, base_dir), "new_examples").withColumn("role", sampling.role_column(KEY, seed=SEED))
    fitted = fit_keyed_rows(rows, "forest")
    models = {"saved": load_model(saved_forest(spark, base_dir)), "new": fitted.model}
    found = {}
    for name, model in models.items():
        scored = classifiers.score(model, fitted.test, keep=[LABEL]).withColumn("model", F.lit(name))
        found |= {r["model"]: (r["n_pos"], r["n_neg"], r["auc"]) for r in metrics.roc_auc(scored, "score", LABEL, ["model"]).collect()}
    areas = {name: found.get(name, (0, 0, None)) for name in models}
    saved, new = areas["saved"][2], areas["new"][2]
    chosen = "new" if new is not None and new > saved else "saved"
    save_model(models[chosen], model_path(spark, base_dir, "forest_chosen"))
    return spark.createDataFrame(
        [(name, *area, name == chosen) for name, area in areas.items()],
        "model string, n_pos bigint, n_neg bigint, auc double, chosen boolean",
    )


def request_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each client's feature values are from those that the saved forest has learned from.

    Per client and feature: requests, the share without a value, the share outside the
    training range, and the largest distance between the cumulative shares of the
    client's and the training values. That distance is reached at one of the values, and
    both shares are known there once all values are sorted together.
    """
    requests = load_table(spark, base_dir, "score_requests").dropDuplicates([REQUEST_KEY])
    values = lambda df: df.select(*(["client"] if "client" in df.columns else []), F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])))
    sent = stored(values(requests).groupBy("client", "feature", "value").agg(F.count("*").alias("n")), "request-values")
    learned = stored(values(usable(train_rows(spark, base_dir))).groupBy("feature", "value").agg(F.count("*").alias("n")), "training-values")
    clients = sent.groupBy("client", "feature").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))
    # Positives stand for the client's values, negatives for the training values.
    known = sent.where("value is not null").select("client", "feature", F.col("value").alias("score"), F.col("n").alias("p"), F.lit(0).cast("long").alias("n"))
    against = clients.select("client", "feature").join(learned, "feature")
    against = against.select("client", "feature", F.col("value").alias("score"), F.lit(0).cast("long").alias("p"), "n")
    both = stored(known.union(against).groupBy("client", "feature", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n")), "drift-values")
    steps = metrics.steps_from_counts(both, ["client", "feature"]).where("tot_pos > 0 and tot_neg > 0")
    upto = lambda below, own, total: (F.col(below) + F.col(own)) / F.col(total)
    outside = (F.col("neg_below") + F.col("n") == 0) | (F.col("neg_below") == F.col("tot_neg"))
    found = steps.groupBy("client", "feature").agg(
        (F.sum(F.when(outside, F.col("p")).otherwise(0)) / F.max("tot_pos")).alias("outside_share"),
        F.max(F.abs(upto("pos_below", "p", "tot_pos") - upto("neg_below", "n", "tot_neg"))).alias("distance"),
    )
    shares = clients.select("client", "feature", "n", (F.col("missing") / F.col("n")).alias("null_share"))
    return shares.join(found, ["client", "feature"], "left")


def feature_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six features chosen anew from all in the header, against the six that the extract has now.

    Features are ranked on training examples only, a forest is fit on each set, and both
    score the same untouched test examples. The better set is written as an extract.
    """
    rows, names = latest_wide_examples(spark, base_dir)
    rows = stored(rows, "wide-examples").withColumn("role", sampling.role_column(KEY, seed=SEED))
    columns = [f"f{i}" for i in range(len(names))]
    ranked = rank_features(rows.where("role <> 'test'"), columns, LABEL)
    sets = {"current": [columns[names.index(h)] for h in HEADER_FEATURES], "selected": [r.feature for r in ranked[: len(HEADER_FEATURES)]]}
    train, test = balanced(rows.where("role <> 'test'")), rows.where("role = 'test'")
    found = {}
    for name, features in sets.items():
        model = classifiers.fit(train, features, LABEL, classifiers.forest())
        scored = classifiers.score(model, test, keep=[LABEL]).withColumn("set", F.lit(name))
        found[name] = metrics.roc_auc(scored, "score", LABEL, ["set"]).collect()
    area = {name: r[0]["auc"] if r else None for name, r in found.items()}
    chosen = "selected" if None not in area.values() and area["selected"] > area["current"] else "current"
    header = {name: [names[columns.index(f)] for f in features] for name, features in sets.items()}
    extract = rows.select(KEY, *[F.col(f).alias(h) for f, h in zip(sets[chosen], header[chosen], strict=True)], LABEL)
    extract.write.mode("overwrite").parquet(model_path(spark, base_dir, "chosen_features", RAW_TABLES).replace("/models/", "/extracts/"))
    n_test = test.count()
    return spark.createDataFrame(
        [(name, header[name], n_test, area[name], name == chosen) for name in sets],
        "feature_set string, features array<string>, n_test bigint, test_auc double, chosen boolean",
    )
