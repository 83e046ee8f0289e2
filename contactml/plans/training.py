"""Training jobs: untuned fits, hold-out searches, experiments, scoring and model round trips.

The protocols themselves live in :mod:`contactml.operators.experiments`;
these jobs apply them to the six-feature extract. Two protocols are offered.

*Keyed* (leak-free): test rows are split off first by a keyed draw; only
the rows a model is fit on are balanced (counted within that set);
validation and test rows stay untouched. Results do not depend on
partitioning.

*Balance-first*: the whole usable extract is undersampled with Spark's
seeded sampler, then split 70/30 and the training part 80/20 with seeded
random splits. The balanced frame is cached so every split sees the same
draw.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.operators import boosting, classifiers, experiments, halving, metrics, permutation, projection, sampling
from contactml.operators.experiments import Experiment, measure_scores
from contactml.operators.features import SCALED, fit_scaler
from contactml.operators.tuning import GRIDS, SearchResult, hold_out_search, param_text
from contactml.plans.contacts import FEATURES, HEADER_FEATURES, KEY, LABEL, SEED, train_rows, usable
from contactml.plans.raw_data import MAIN_DATASET, judge_lines
from contactml.session import new_work_dir, work_root
from contactml.sources import raw_lines
from contactml.sources.csv_io import read_table, write_features, write_table
from contactml.sources.models import load_model, model_exists, save_model
from contactml.sources.tables import table_version

# The tables that hold headers and raw lines.
RAW_TABLES = ("header_lines", "pair_lines")
# Settings of the untuned models.
UNTUNED = {
    "forest": {"num_trees": 10, "impurity": "gini"},
    "logistic": {"reg_param": 0.001, "max_iter": 20},
    "network": {"block_size": 128},
}

def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def model_path(spark: SparkSession, base_dir: str, name: str, tables: Sequence[str] = ("train_rows",)) -> str:
    """Where the job saves model ``name`` trained on the present state of ``tables``.

    Once a table changes the path is another one, so a job never meets a model of older rows.
    """
    return f"{work_root(spark)}/models/{name}-{table_version(spark, base_dir, *tables)}"


# ---------------------------------------------------------------- keyed protocol


def keyed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable extract rows with a keyed ``role``: ``fit``, ``valid`` or ``test``."""
    return usable(train_rows(spark, base_dir)).withColumn("role", sampling.role_column(KEY, seed=SEED))


def balanced(df: DataFrame) -> DataFrame:
    """Keyed undersampling of one set, counted within that set."""
    return sampling.undersample(df, LABEL, seed=SEED, key=KEY)


@dataclass
class UntunedFit:
    family: str
    model: PipelineModel
    n_train: int
    test: DataFrame


def fit_untuned(spark: SparkSession, base_dir: str, family: str) -> UntunedFit:
    """Fit one family with its untuned settings on balanced keyed training rows of the extract."""
    return fit_keyed_rows(keyed_rows(spark, base_dir), family)


def fit_keyed_rows(rows: DataFrame, family: str) -> UntunedFit:
    """Fit one family with its untuned settings on rows that have a keyed ``role``."""
    train = rows.where(F.col("role") != "test")
    test = rows.where(F.col("role") == "test").drop("role")
    train_bal = _persist(balanced(train))
    try:
        n_train = train_bal.count()
        est = classifiers.estimator_for(family, len(FEATURES), **UNTUNED[family])
        model = classifiers.fit(train_bal, FEATURES, LABEL, est)
    finally:
        train_bal.unpersist()
    return UntunedFit(family, model, n_train, test)


def saved_forest(spark: SparkSession, base_dir: str) -> str:
    """Path of the saved untuned forest for ``base_dir``; it is trained only where none is saved yet."""
    path = model_path(spark, base_dir, "forest")
    if not model_exists(spark, path):
        save_model(fit_untuned(spark, base_dir, "forest").model, path)
    return path


def test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable keyed test rows (about 30%)."""
    return keyed_rows(spark, base_dir).where(F.col("role") == "test").drop("role")


_UNTUNED_SCHEMA = "family string, n_train bigint, n_test bigint, test_auc double"


def _untuned_report(spark: SparkSession, base_dir: str, family: str, save: bool = False) -> tuple:
    fitted = fit_untuned(spark, base_dir, family)
    if save:
        save_model(fitted.model, model_path(spark, base_dir, family))
    n_test, auc, hard = measure_scores(classifiers.score(fitted.model, fitted.test, keep=[LABEL]), LABEL)
    return fitted, n_test, auc, hard


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned 10-tree forest: balanced keyed training rows, test ROC AUC; the model is saved."""
    fitted, n_test, auc, _ = _untuned_report(spark, base_dir, "forest", save=True)
    return spark.createDataFrame([("forest", fitted.n_train, n_test, auc)], _UNTUNED_SCHEMA)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned L2 logistic regression without standardization, test ROC AUC."""
    fitted, n_test, auc, _ = _untuned_report(spark, base_dir, "logistic")
    return spark.createDataFrame([("logistic", fitted.n_train, n_test, auc)], _UNTUNED_SCHEMA)


def neural_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned 6-5-4-2 network: test ROC AUC of its probability and hard AUC of its predictions."""
    fitted, n_test, auc, hard = _untuned_report(spark, base_dir, "network")
    return spark.createDataFrame(
        [("network", fitted.n_train, n_test, auc, hard)], _UNTUNED_SCHEMA + ", test_hard_auc double"
    )


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed test row scored by the saved forest."""
    model = load_model(saved_forest(spark, base_dir))
    return classifiers.score(model, test_rows(spark, base_dir), keep=[KEY, LABEL])


def permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much ROC AUC the saved forest loses on the test rows when one feature's values are shuffled."""
    model = load_model(saved_forest(spark, base_dir))
    return permutation.permutation_importance(model, test_rows(spark, base_dir), FEATURES, LABEL, KEY, SEED)


def balancing_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest fit on undersampled, on weighted and on all training rows as they are, each measured on the test rows.

    Weights give each class the same total, spread evenly over its rows.
    """
    rows = _persist(keyed_rows(spark, base_dir))
    try:
        train, test = rows.where(F.col("role") != "test"), rows.where(F.col("role") == "test")
        sizes = sampling.class_sizes(train, LABEL)
        weight = F.when(F.col(LABEL) == 1, sizes[0] / max(sizes[1], 1)).otherwise(1.0)
        forest = classifiers.forest(**UNTUNED["forest"])
        fits = {
            "undersampled": (balanced(train), forest),
            "weighted": (train.withColumn("weight", weight), forest.copy({forest.weightCol: "weight"})),
            "none": (train, forest),
        }
        out = []
        for method, (data, estimator) in fits.items():
            scored = _persist(classifiers.score(classifiers.fit(data, FEATURES, LABEL, estimator), test, keep=[LABEL]))
            area, hard = metrics.roc_auc(scored, "score", LABEL).collect()[0], metrics.hard_auc(scored, "prediction", LABEL).collect()[0]
            out.append((method, data.count(), area["n_pos"] + area["n_neg"], area["auc"], hard["tpr"], hard["tnr"]))
            scored.unpersist()
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "method string, n_train bigint, n_test bigint, test_auc double, tpr double, tnr double")


def scored_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 keyed test rows with the tuned forest's score and prediction beside features and label."""
    path = model_path(spark, base_dir, "forest_leak_free")
    if not model_exists(spark, path):
        leak_free_experiment(spark, base_dir)
    first = projection.preview(test_rows(spark, base_dir), [KEY, *FEATURES, LABEL], n=20, order_by=[KEY])
    return classifiers.score(load_model(path), first, keep=[KEY, *FEATURES, LABEL]).select(
        KEY,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
        "score",
        F.col("prediction").cast("int"),
    )


def model_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the forest with its feature preparation, load it back, and compare test scores."""
    fitted = fit_untuned(spark, base_dir, "forest")
    path = save_model(fitted.model, new_work_dir(spark, "models"))
    loaded = load_model(path)
    first = classifiers.score(fitted.model, fitted.test, keep=[*FEATURES, KEY, LABEL])
    first = first.withColumnRenamed("score", "score_saved").drop("prediction")
    both = classifiers.score(loaded, first, keep=["score_saved"])
    diff = F.abs(F.col("score") - F.col("score_saved"))
    return both.agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("score") == F.col("score_saved")).alias("n_equal"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"),
    )


# ---------------------------------------------------------------- searches


@dataclass
class BalanceFirstRun:
    """A balance-first experiment with the class counts and scored preview the training job reports."""

    experiment: Experiment
    class_counts: DataFrame
    preview: DataFrame


def keyed_search(spark: SparkSession, base_dir: str, family: str, metric: str = "roc_auc") -> SearchResult:
    """Search a family on balanced keyed fit rows, measured on untouched validation rows."""
    splits = experiments.keyed_splits(train_rows(spark, base_dir), FEATURES, LABEL, KEY, SEED)
    try:
        return hold_out_search(splits.fit, splits.valid, FEATURES, LABEL, family, GRIDS[family], metric)
    finally:
        splits.release()


def keyed_experiment(spark: SparkSession, base_dir: str, family: str, metric: str = "roc_auc") -> Experiment:
    """Keyed search, then refit on the balanced training rows and measure on all test rows."""
    rows = train_rows(spark, base_dir)
    return experiments.experiment(rows, FEATURES, LABEL, [family], key=KEY, metric=metric, seed=SEED)[0]


def calibrated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with the forest's score and the probability of contact that it stands for.

    The forest learns from balanced fit rows, which inflates its scores; the validation
    rows, whose classes are as frequent as in the extract, calibrate them. Forest and
    calibration are saved as one model.
    """
    splits = experiments.keyed_splits(train_rows(spark, base_dir), FEATURES, LABEL, KEY, SEED)
    try:
        model = classifiers.fit(splits.fit, FEATURES, LABEL, classifiers.forest(**UNTUNED["forest"]))
        path = save_model(classifiers.calibrate(model, splits.valid, LABEL), model_path(spark, base_dir, "forest_calibrated"))
    finally:
        splits.release()
    return classifiers.score(load_model(path), test_rows(spark, base_dir), keep=[KEY, LABEL]).drop("prediction")


def balance_first_experiment(
    rows: DataFrame,
    family: str,
    names: Sequence[str] = FEATURES,
    metric: str = "roc_auc",
) -> BalanceFirstRun:
    """Balance-first protocol: balance everything, split 70/30, tune on an 80/20 split, refit, test.

    Also returns class counts before and after balancing and 20 scored test rows.
    """
    spark = rows.sparkSession
    splits = experiments.balance_first_splits(rows, names, LABEL, SEED)
    try:
        exp = experiments.run_families(splits, names, LABEL, [family], metric)[0]
        scored = classifiers.score(exp.model, splits.test, keep=[*names, LABEL])
        shown = scored.limit(20).collect()
    finally:
        splits.release()
    counts = spark.createDataFrame(splits.class_counts, "stage string, label int, n bigint")
    return BalanceFirstRun(exp, counts, spark.createDataFrame(shown, scored.schema))


def _save_run(run: BalanceFirstRun, path: str) -> Experiment:
    """Save the model, and beside it the class counts and the scored test rows."""
    save_model(run.experiment.model, path)
    run.class_counts.write.mode("overwrite").parquet(f"{path}-class-counts")
    run.preview.write.mode("overwrite").parquet(f"{path}-scored-rows")
    return run.experiment


def _best_flags(search: SearchResult, test_value) -> list[tuple]:
    return [(i == search.best, test_value if i == search.best else None) for i in range(len(search.grid))]


def forest_report(spark: SparkSession, exp: Experiment, extra: Sequence = ()) -> DataFrame:
    rows = []
    for i, (g, (best, test)) in enumerate(zip(exp.search.grid, _best_flags(exp.search, exp.test_value))):
        rows.append((i, g["num_trees"], g["impurity"], exp.search.values[i], best, test, *extra))
    schema = "candidate int, num_trees int, impurity string, valid_auc double, is_best boolean, test_auc double"
    if extra:
        schema += ", n_valid bigint, n_test bigint"
    return spark.createDataFrame(rows, schema)


def forest_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance-first protocol, six forest candidates; the best is refit, saved and tested."""
    exp = _save_run(balance_first_experiment(train_rows(spark, base_dir), "forest"), model_path(spark, base_dir, "forest_tuned"))
    return forest_report(spark, exp)


def logistic_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance-first protocol, twelve logistic regression candidates."""
    exp = _save_run(balance_first_experiment(train_rows(spark, base_dir), "logistic"), model_path(spark, base_dir, "logistic_tuned"))
    rows = []
    for i, (g, (best, test)) in enumerate(zip(exp.search.grid, _best_flags(exp.search, exp.test_value))):
        rows.append((i, float(g["reg_param"]), g["max_iter"], exp.search.values[i], best, test))
    return spark.createDataFrame(
        rows, "candidate int, reg_param double, max_iter int, valid_auc double, is_best boolean, test_auc double"
    )


def network_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance-first protocol, three network block sizes, judged by hard AUC of 0/1 predictions."""
    run = balance_first_experiment(train_rows(spark, base_dir), "network", metric="hard_auc")
    exp = _save_run(run, model_path(spark, base_dir, "network_tuned"))
    rows = []
    for i, (g, (best, test)) in enumerate(zip(exp.search.grid, _best_flags(exp.search, exp.test_value))):
        rows.append((i, g["block_size"], exp.search.values[i], best, test))
    return spark.createDataFrame(
        rows, "candidate int, block_size int, valid_hard_auc double, is_best boolean, test_hard_auc double"
    )


def leak_free_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed protocol, six forest candidates, with validation and test row counts."""
    exp = keyed_experiment(spark, base_dir, "forest")
    save_model(exp.model, model_path(spark, base_dir, "forest_leak_free"))
    return forest_report(spark, exp, extra=(exp.search.n_valid, exp.n_test))


def family_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest, logistic and network searches on one keyed split, compared by test ROC AUC."""
    families = ("forest", "logistic", "network")
    found = experiments.experiment(train_rows(spark, base_dir), FEATURES, LABEL, families, key=KEY, seed=SEED)
    rows = []
    for exp in found:
        params = {k: param_text(v) for k, v in exp.search.best_params.items()}
        rows.append((exp.family, params, exp.search.values[exp.search.best], exp.test_value, exp.n_test))
    return spark.createDataFrame(
        rows, "family string, best_params map<string,string>, valid_auc double, test_auc double, n_test bigint"
    )


def halving_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """All candidates of the three families in one search that drops the weaker half as the fit rows double.

    The best is refit on the balanced training rows, saved and tested.
    """
    splits = experiments.keyed_splits(train_rows(spark, base_dir), FEATURES, LABEL, KEY, SEED)
    try:
        found = halving.halving_search(splits.fit, splits.valid, FEATURES, LABEL, KEY, seed=SEED)
        exp = experiments.refit_and_test(splits, FEATURES, LABEL, found.winner, "roc_auc")
    finally:
        splits.release()
    save_model(exp.model, model_path(spark, base_dir, "halving_best"))
    rows = []
    for i, (family, settings) in enumerate(found.candidates):
        best = i == found.best
        rows.append((i, family, {k: param_text(v) for k, v in settings.items()}, found.values[i], best, exp.test_value if best else None))
    return spark.createDataFrame(
        rows, "candidate int, family string, params map<string,string>, valid_auc array<double>, is_best boolean, test_auc double"
    )


def boosted_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on the balanced fit rows, stopped by the validation rows; the best round's model is saved and tested."""
    splits = experiments.keyed_splits(train_rows(spark, base_dir), FEATURES, LABEL, KEY, SEED)
    try:
        found = boosting.boost(splits.fit, splits.valid, FEATURES, LABEL, seed=SEED)
        save_model(found.model, model_path(spark, base_dir, "boosted"))
        n_test, auc, _ = measure_scores(classifiers.score(found.model, splits.test, keep=[LABEL]), LABEL)
    finally:
        splits.release()
    return spark.createDataFrame(
        [(found.n_fit, found.n_valid, n_test, found.best_round, found.valid_auc, auc)],
        "n_fit bigint, n_valid bigint, n_test bigint, best_round int, valid_auc array<double>, test_auc double",
    )


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six forest candidates fit on balanced keyed fit rows, measured on validation rows."""
    s = keyed_search(spark, base_dir, "forest")
    rows = [(i, g["num_trees"], g["impurity"], s.n_fit, s.n_valid, s.values[i]) for i, g in enumerate(s.grid)]
    return spark.createDataFrame(
        rows, "candidate int, num_trees int, impurity string, n_fit bigint, n_valid bigint, valid_auc double"
    )


def logistic_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve logistic regression candidates on the keyed fit and validation rows."""
    s = keyed_search(spark, base_dir, "logistic")
    rows = [(i, float(g["reg_param"]), g["max_iter"], s.n_fit, s.n_valid, s.values[i]) for i, g in enumerate(s.grid)]
    return spark.createDataFrame(
        rows, "candidate int, reg_param double, max_iter int, n_fit bigint, n_valid bigint, valid_auc double"
    )


def network_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three network block sizes on the keyed rows, judged by hard AUC."""
    s = keyed_search(spark, base_dir, "network", metric="hard_auc")
    rows = [(i, g["block_size"], s.n_fit, s.n_valid, s.values[i]) for i, g in enumerate(s.grid)]
    return spark.createDataFrame(
        rows, "candidate int, block_size int, n_fit bigint, n_valid bigint, valid_hard_auc double"
    )


def tuning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest search as a table: parameters and validation metric per candidate."""
    return keyed_search(spark, base_dir, "forest").report(spark)


def best_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best forest candidate, refit on balanced training rows and tested; the model is saved."""
    exp = keyed_experiment(spark, base_dir, "forest")
    save_model(exp.model, model_path(spark, base_dir, "forest_best"))
    s = exp.search
    params = {k: param_text(v) for k, v in s.best_params.items()}
    return spark.createDataFrame(
        [(s.best, params, s.values[s.best], exp.test_value)],
        "candidate int, params map<string,string>, value double, test_auc double",
    )


def seeded_balance_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that seeded undersampling and a seeded 70/30 split of the assembled examples keep.

    Spark's random split first sorts each partition by the columns in order, so the
    feature vector and the label come first, as a model's input has them. The same
    input layout gives the same rows every time.
    """
    rows = usable(train_rows(spark, base_dir))
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    examples = examples.select("features", F.col(LABEL).cast("double").alias("label"), *rows.columns)
    train, test = sampling.split(sampling.undersample(examples, LABEL, seed=SEED), (0.7, 0.3), seed=SEED)
    both = train.withColumn("role", F.lit("train")).unionByName(test.withColumn("role", F.lit("test")))
    return both.select(*rows.columns, "role")


def scaled_feature_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows, min-max scaled, written as a flat CSV table and read back."""
    rows = usable(train_rows(spark, base_dir))
    scaled = fit_scaler(rows, FEATURES).transform(rows).withColumn("label", F.col(LABEL).cast("double"))
    names = [f"scaled_{n}" for n in FEATURES]
    path = model_path(spark, base_dir, "scaled_features").replace("/models/", "/exports/")
    write_features(scaled, path, SCALED, names, keep=[KEY], tail=["label"])
    kept = [T.StructField(KEY, rows.schema[KEY].dataType), *[T.StructField(n, T.DoubleType()) for n in [*names, "label"]]]
    return read_table(spark, path, schema=T.StructType(kept))


# ---------------------------------------------------------------- end to end


def extract_then_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines to a tuned forest: check headers, quarantine bad lines, write and reread the extract, tune.

    The extract keeps the data's own number text, so reading it back with
    type inference gives the column types the data implies. The model lies at
    ``model_path(…, "forest_extract", RAW_TABLES)``, with class counts and scored rows beside it.
    """
    lines, layouts = judge_lines(spark, base_dir)
    extract = raw_lines.extract_named_columns(lines, layouts, MAIN_DATASET, HEADER_FEATURES, LABEL, as_text=True)
    path = f"{new_work_dir(spark, 'extract_then_train')}/extract"
    write_table(extract, path)
    run = balance_first_experiment(read_table(spark, path), "forest", names=HEADER_FEATURES)
    return forest_report(spark, _save_run(run, model_path(spark, base_dir, "forest_extract", RAW_TABLES)))
