"""Jobs over header files and raw data lines: checks, quarantine, summaries and extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactml.functions.fields import split_fields
from contactml.operators import metrics
from contactml.operators.selection import rank_features
from contactml.plans.contacts import FEATURES, HEADER_FEATURES, KEY, LABEL
from contactml.session import new_work_dir, stored, work_root
from contactml.sources import headers, raw_lines
from contactml.sources.tables import load_table, table_version

# The dataset whose lines the training extract is taken from.
MAIN_DATASET = "contact_ir2"
# Fields per contact_ir2 line: 30 features, then the class.
MAIN_WIDTH = 31


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, base_dir, "header_lines"), load_table(spark, base_dir, "pair_lines")


def classified_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every raw line with its outcome, and the per-dataset layouts used to judge it."""
    header_lines, lines = _tables(spark, base_dir)
    layouts = raw_lines.dataset_layouts(header_lines, lines)
    return raw_lines.classify_lines(lines, layouts), layouts


def _judged_index(spark: SparkSession, base_dir: str) -> str:
    return f"{work_root(spark)}/judged-lines/{table_version(spark, base_dir, 'header_lines', 'pair_lines')}"


def judge_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Judge every raw line, write the lines by outcome beside their layouts, and note where.

    The note is written last and names the state of the tables, so that extracts find
    whole results only, and none of lines that have changed since.
    """
    classified, layouts = classified_lines(spark, base_dir)
    path = new_work_dir(spark, "lines")
    lines = raw_lines.sort_out(classified, f"{path}/lines")
    layouts.write.parquet(f"{path}/layouts")
    spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(_judged_index(spark, base_dir))
    return lines, layouts


def judged_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines and layouts that :func:`judge_lines` wrote for the present tables; it runs only where there are none."""
    try:
        path = spark.read.schema("path string").parquet(_judged_index(spark, base_dir)).agg(F.min("path")).collect()[0][0]
    except AnalysisException:
        path = None
    if path is None:
        return judge_lines(spark, base_dir)
    return raw_lines.read_sorted(spark, f"{path}/lines"), spark.read.parquet(f"{path}/layouts")


def header_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dataset's ordered column names: features, then ``class``."""
    header_lines, _ = _tables(spark, base_dir)
    return headers.header_columns(header_lines, LABEL)


def header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header name count against the data lines' usual field count, per dataset."""
    header_lines, lines = _tables(spark, base_dir)
    return headers.header_check(header_lines, lines)


def raw_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot become examples, with reasons; they are written beside the valid lines, which extracts read."""
    return raw_lines.quarantine(judge_lines(spark, base_dir)[0])


def quarantine_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines per data file and reason: how many, how many distinct lines to send again, and their share."""
    classified, _ = classified_lines(spark, base_dir)
    counts = (
        classified.where(F.col("outcome") != "blank")
        .groupBy("dataset", "data_path", F.col("outcome").alias("reason"))
        .agg(F.count("*").alias("n"), F.count_distinct("line_no").alias("n_lines"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("dataset", "data_path"))
    return counts.withColumn("share", share).where(F.col("reason").isin(*raw_lines.REASONS))


def line_defect_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per dataset and outcome, with each outcome's share of the dataset."""
    classified, _ = classified_lines(spark, base_dir)
    counts = classified.groupBy("dataset", "outcome").agg(F.count("*").alias("n"))
    per_dataset = Window.partitionBy("dataset")
    return counts.select(
        "dataset", "outcome", "n", (F.col("n") / F.sum("n").over(per_dataset)).alias("share")
    )


def class_counts_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines per dataset and class, with the dataset's class-1 ÷ class-0 ratio."""
    classified, _ = classified_lines(spark, base_dir)
    counts = raw_lines.valid_lines(classified).groupBy("dataset", "class").agg(F.count("*").alias("n"))
    per_dataset = Window.partitionBy("dataset")
    pos = F.sum(F.when(F.col("class") == 1, F.col("n")).otherwise(0)).over(per_dataset)
    neg = F.sum(F.when(F.col("class") == 0, F.col("n")).otherwise(0)).over(per_dataset)
    return counts.select("dataset", "class", "n", F.try_divide(pos.cast("double"), neg).alias("ratio"))


def class_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid main-dataset lines per data file and class, with each file's share.

    The per-file counts are checkpointed once (one row per file), so the total
    that the shares divide by is read from them instead of rescanning lines.
    """
    classified, _ = classified_lines(spark, base_dir)
    per_file = (
        raw_lines.valid_lines(classified)
        .where(F.col("dataset") == MAIN_DATASET)
        .groupBy("data_path")
        .agg(F.count_if(F.col("class") == 1).alias("n_pos"), F.count_if(F.col("class") == 0).alias("n_neg"))
        .checkpoint(eager=True)
    )
    total = per_file.agg(F.sum(F.col("n_pos") + F.col("n_neg"))).collect()[0][0] or 0
    share = F.try_divide((F.col("n_pos") + F.col("n_neg")).cast("double"), F.lit(total))
    return per_file.select("data_path", "n_pos", "n_neg", share.alias("share"))


def _main_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "pair_lines").where(F.col("dataset") == MAIN_DATASET)


def raw_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-dataset lines parsed by position into 30 doubles and an integer class."""
    schema = raw_lines.positional_schema(MAIN_WIDTH)
    return raw_lines.parse_positional(_main_lines(spark, base_dir), schema, keep=["line_id"])


def raw_csv_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inferred type of each positional field of the main dataset's lines."""
    return raw_lines.infer_positional_types(_main_lines(spark, base_dir), MAIN_WIDTH)


def extract_named_columns(spark: SparkSession, base_dir: str, dataset: str = MAIN_DATASET, as_text: bool = False) -> DataFrame:
    """The six named features and the class of one dataset's valid lines, as the quarantine job wrote them.

    Fails when the dataset's header is not sound.
    """
    lines, layouts = judged_lines(spark, base_dir)
    return raw_lines.extract_named_columns(lines, layouts, dataset, HEADER_FEATURES, LABEL, as_text=as_text)


def _latest_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The main dataset's valid lines, each file line once in its latest delivery, and the layouts.

    The key is the line's file and number, joined by a colon.
    """
    judged, layouts = judged_lines(spark, base_dir)
    valid = raw_lines.valid_lines(judged).where(F.col("dataset") == MAIN_DATASET)
    lines = raw_lines.latest_deliveries(valid.select("dataset", "data_path", "line_no", "line_id", "landed_at", "text", "class", "outcome"))
    return lines.withColumn("fields", split_fields(F.col("text"))).withColumn(KEY, F.concat_ws(":", "data_path", "line_no")), layouts


def latest_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract's columns from the latest delivery of each of the main dataset's valid lines, with a key for each line."""
    rows = raw_lines.extract_named_columns(*_latest_lines(spark, base_dir), MAIN_DATASET, HEADER_FEATURES, LABEL, keep=[KEY])
    return rows.withColumnsRenamed(dict(zip(HEADER_FEATURES, FEATURES, strict=True)))


def latest_wide_examples(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Like :func:`latest_examples`, but with every feature of the header, named as in :func:`header_examples`."""
    return header_examples(*_latest_lines(spark, base_dir), keep=[KEY])


def header_examples(lines: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """The main dataset's valid lines with every feature of its header, named ``f0``, ``f1``, …, and the header's names."""
    known = layouts.where((F.col("dataset") == MAIN_DATASET) & (F.col("status") == "ok")).select("names").collect()
    names = list(known[0]["names"]) if known else []
    valid = raw_lines.valid_lines(lines).where(F.col("dataset") == MAIN_DATASET)
    features = [F.element_at("fields", i + 1).cast("double").alias(f"f{i}") for i in range(len(names))]
    return valid.select(*keep, *features, F.col("class").alias(LABEL)), names


def feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """All features of the main dataset's header, ranked by what each adds to those before it."""
    rows, names = header_examples(*judged_lines(spark, base_dir))
    ranked = rank_features(rows, [f"f{i}" for i in range(len(names))], LABEL) if names else []
    return spark.createDataFrame(
        [(r.rank, r.position, names[r.position], r.relevance, r.redundancy, r.score) for r in ranked],
        "rank int, position int, feature string, relevance double, redundancy double, score double",
    )


def feature_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each feature alone separates the classes of its dataset, to choose the columns worth extracting.

    A feature's values are used as scores: their ROC AUC is 0.5 for a useless feature
    and far from it, on either side, for a strong one.
    """
    classified, layouts = classified_lines(spark, base_dir)
    features = F.slice("fields", F.lit(1), F.size("fields") - 1)
    values = raw_lines.valid_lines(classified).select("dataset", "class", F.posexplode(features).alias("position", "value"))
    by = ["dataset", "position"]
    counts = stored(metrics.score_counts(values.withColumn("value", F.col("value").cast("double")), "value", "class", by), "feature_counts")
    areas = metrics.roc_auc_from_steps(metrics.steps_from_counts(counts, by), by).where("auc is not null")
    strongest = Window.partitionBy("dataset").orderBy(F.desc("strength"), "position")
    return (
        areas.join(layouts.select("dataset", "names"), "dataset")
        .withColumn("feature", F.element_at("names", F.col("position") + 1))
        .withColumn("strength", F.round(F.abs(2 * F.col("auc") - 1), 9))
        .select(*by, "feature", "auc", "strength", F.row_number().over(strongest).alias("rank"))
    )


def extract_all_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of every sound dataset, the six features matched by name and renamed as in the extract."""
    classified, layouts = classified_lines(spark, base_dir)
    return raw_lines.extract_all_datasets(classified, layouts, HEADER_FEATURES, FEATURES, LABEL)

