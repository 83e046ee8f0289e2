"""Jobs over the six-feature extract: counts, ranges, sampling, splits and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.operators import aggregates, leakage, projection, sampling
from contactml.operators.features import assemble, min_max_scale
from contactml.operators.grouped_split import split_groups
from contactml.plans.contacts import FEATURES, KEY, LABEL, SEED, train_rows, usable
from contactml.sources.tables import load_table


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class value, null and unexpected values included."""
    return aggregates.class_counts(train_rows(spark, base_dir), LABEL)


def class_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positives, negatives and positives ÷ negatives."""
    return aggregates.class_ratio(train_rows(spark, base_dir), LABEL)


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of each feature over usable rows (the scaler's fit)."""
    out = aggregates.feature_ranges(usable(train_rows(spark, base_dir)), FEATURES)
    return out.select(F.col("position").cast("int"), "feature", "lo", "hi")


def feature_ranges_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and mean of each feature among contacts and non-contacts."""
    return aggregates.feature_ranges_by_class(usable(train_rows(spark, base_dir)), FEATURES, LABEL)


def balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows per class before and after keyed undersampling."""
    rows = usable(train_rows(spark, base_dir))
    after = sampling.undersample(rows, LABEL, seed=SEED, key=KEY)
    both = rows.select(F.lit("before").alias("stage"), F.col(LABEL).alias("label")).unionByName(
        after.select(F.lit("after").alias("stage"), F.col(LABEL).alias("label"))
    )
    return both.groupBy("stage", "label").agg(F.count("*").alias("n"))


def role_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows per keyed role (fit, valid, test) and class."""
    rows = sampling.assign_roles(usable(train_rows(spark, base_dir)), KEY, seed=SEED)
    return rows.groupBy("role", LABEL).agg(F.count("*").alias("n"))


def split_leak_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of keyed test rows whose features equal some training row's."""
    rows = usable(train_rows(spark, base_dir)).withColumn("role", sampling.split_role(KEY, seed=SEED))
    return leakage.twin_share(rows, FEATURES)


def twin_free_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows split about 70/30 so that no test row has the features of a training row."""
    rows = usable(train_rows(spark, base_dir))
    return split_groups(rows, FEATURES, {"train": 0.7, "test": 0.3}, SEED).select(KEY, LABEL, "role")


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label and two features, in that order."""
    return projection.select_columns(train_rows(spark, base_dir), [LABEL, "pssm_r1_m4_i", "pssm_central_1_p"])


def as_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row as ``(pair_id, features array, label double)``; nulls kept."""
    return projection.as_examples(train_rows(spark, base_dir), FEATURES, LABEL, keep=[KEY])


def class_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The positive rows."""
    return projection.rows_of_class(train_rows(spark, base_dir), LABEL, 1)


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows then request rows, reduced to the six features, tagged by source."""
    left = train_rows(spark, base_dir).select(F.lit("train_rows").alias("source"), *FEATURES)
    right = load_table(spark, base_dir, "score_requests").select(
        F.lit("score_requests").alias("source"), *FEATURES
    )
    return sampling.concat_rows(left, right)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows as ``(pair_id, features, label)``; assembly rejects null features."""
    rows = usable(train_rows(spark, base_dir))
    packed = assemble(rows, FEATURES, output="features", as_array=True)
    return packed.select(KEY, "features", F.col(LABEL).cast("double").alias("label"))


def min_max_scale_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows with features scaled to [0, 1] by their own ranges."""
    rows = usable(train_rows(spark, base_dir))
    scaled = min_max_scale(rows, FEATURES, output="scaled")
    return scaled.select(KEY, "scaled", F.col(LABEL).cast("double").alias("label"))


def scale_with_train_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges fitted on keyed training rows, applied to training and test rows unclipped."""
    rows = usable(train_rows(spark, base_dir)).withColumn("role", sampling.split_role(KEY, seed=SEED))
    scaled = min_max_scale(rows, FEATURES, output="scaled", fit_on=rows.where(F.col("role") == "train"))
    return scaled.select(KEY, "role", "scaled", F.col(LABEL).cast("double").alias("label"))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 usable rows by key: raw features, scaled features and label."""
    rows = usable(train_rows(spark, base_dir))
    first = projection.preview(rows, [KEY, *FEATURES, LABEL], n=20, order_by=[KEY])
    return min_max_scale(first, FEATURES, output="scaled", fit_on=rows).select(
        KEY,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        "scaled",
        F.col(LABEL).cast("double").alias("label"),
    )


def bernoulli_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A keyed 10% sample; copies share one fate."""
    return sampling.sample_rows(train_rows(spark, base_dir), 0.1, seed=SEED, key=KEY)


def undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed random undersampling of the usable rows."""
    return sampling.undersample(usable(train_rows(spark, base_dir)), LABEL, seed=SEED, key=KEY)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its keyed role, train (about 70%) or test."""
    return train_rows(spark, base_dir).select(KEY, LABEL, sampling.split_role(KEY, seed=SEED).alias("role"))


def assign_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its keyed role: fit, valid or test (about 56/14/30)."""
    return train_rows(spark, base_dir).select(KEY, LABEL, sampling.role_column(KEY, seed=SEED).alias("role"))


def native_bernoulli_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample without a key; copies are drawn separately."""
    return sampling.sample_rows(train_rows(spark, base_dir), 0.1, seed=SEED)


def native_undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded, unkeyed undersampling of the larger class, unioned with the smaller."""
    return sampling.undersample(usable(train_rows(spark, base_dir)), LABEL, seed=SEED)


def native_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded, unkeyed 70/30 random split, as roles."""
    rows = train_rows(spark, base_dir).select(KEY, LABEL)
    train, test = sampling.split(rows, (0.7, 0.3), seed=SEED)
    return train.withColumn("role", F.lit("train")).unionByName(test.withColumn("role", F.lit("test")))
