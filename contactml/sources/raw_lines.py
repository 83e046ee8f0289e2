"""Raw headerless CSV data lines: validation, quarantine, positional parsing and extraction.

Lines arrive as text rows ``(line_id, dataset, data_path, line_no, text, ...)``
(from a landing table, or from text files via :func:`lines_from_files`). Each
line is judged against its dataset's header on its own, so validation is a
narrow map over the lines after one small broadcast of per-dataset layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.functions.fields import (
    field_count,
    is_decimal_integer,
    is_number,
    last_field,
    leading_fields_numeric,
    numeric_fields,
    split_fields,
)
from contactml.operators.projection import with_names
from contactml.session import new_work_dir, stored
from contactml.sources.headers import header_check, header_columns

REASONS = ("header", "field_count", "bad_number", "bad_class")
OUTCOMES = ("valid", "blank") + REASONS
LABELS = ("0", "1")


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw data files as ``(data_path, text)``, one row per line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("data_path"), F.col("value").alias("text")
    )


def dataset_layouts(header_lines: DataFrame, lines: DataFrame, label: str = "class") -> DataFrame:
    """One row per header: status, feature count and feature names in order.

    Returns ``(dataset, header_path, n_names, n_fields, status, names)``, written
    once to the work folder, so that later joins know its size and never recount.
    """
    names = (
        header_columns(header_lines, label)
        .groupBy("dataset")
        .agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("cols"))
        .select("dataset", F.transform(F.slice("cols", 1, F.size("cols") - 1), lambda c: c["name"]).alias("names"))
    )
    check = header_check(header_lines, lines)
    return stored(check.join(names, "dataset", "left"), "layouts")


def classify_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``fields``, ``outcome`` and ``class`` to every line.

    Outcome is ``blank`` for empty text, else the first failed check in this
    order: ``header`` (the dataset's header is not ok), ``field_count`` (not
    exactly one field per name plus the label), ``bad_number`` (a feature
    field is not a plain decimal number), ``bad_class`` (the label is not
    exactly ``0`` or ``1``); a line failing none is ``valid``. The outcome
    depends only on the line and its dataset's header. It is found without
    splitting the line, so only jobs that read ``fields`` pay for them.
    """
    lay = layouts.select("dataset", "status", "n_names", "names")
    joined = lines.join(lay, "dataset", "left")
    text = F.col("text")
    last = last_field(text)
    outcome = (
        F.when(text == "", "blank")
        .when(F.col("status").isNull() | (F.col("status") != "ok"), "header")
        .when(field_count(text) != F.col("n_names") + 1, "field_count")
        .when(~leading_fields_numeric(text), "bad_number")
        .when(~last.isin(*LABELS), "bad_class")
        .otherwise("valid")
    )
    return (
        joined.withColumn("fields", split_fields(text))
        .withColumn("outcome", outcome)
        .withColumn(
            "class", F.when(F.col("outcome") == "valid", last.cast("int")).cast("int")
        )
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that cannot become examples, with the first reason found."""
    return classified.where(F.col("outcome").isin(*REASONS)).select(
        "line_id", "dataset", "data_path", "line_no", F.col("outcome").alias("reason")
    )


def sort_out(classified: DataFrame, path: str | None = None) -> DataFrame:
    """Write valid and quarantined lines to ``path`` in one pass, a folder for each outcome, and read them back.

    :func:`quarantine`, :func:`valid_lines` and the extracts then read only the
    outcomes that they need. Blank lines are left out.
    """
    spark = classified.sparkSession
    path = path or new_work_dir(spark, "lines")
    columns = [c for c in ("line_id", "dataset", "data_path", "line_no", "landed_at", "text", "class", "outcome") if c in classified.columns]
    # A filter on the outcome would judge every line a second time.
    classified.where(~F.col("text").eqNullSafe("")).select(*columns).write.partitionBy("outcome").parquet(path)
    return read_sorted(spark, path)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Lines that :func:`sort_out` wrote to ``path``, with their fields."""
    return spark.read.parquet(path).withColumn("fields", split_fields(F.col("text")))


def valid_lines(classified: DataFrame) -> DataFrame:
    """Lines that pass every check."""
    return classified.where(F.col("outcome") == "valid")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row for each line of a data file: its latest delivery, on a tie the one with the highest ``line_id``."""
    keys = ["data_path", "line_no"]
    newest = F.max_by(F.struct(*[c for c in lines.columns if c not in keys]), F.struct("landed_at", "line_id"))
    return lines.groupBy(*keys).agg(newest.alias("newest")).select(*keys, "newest.*")


def parse_positional(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank line's fields by position into ``schema``'s typed columns.

    Numeric fields must be plain decimal numbers (integers for integral
    types); anything else, an empty field or a field missing from a short line
    gives null. Fields past the schema's width are ignored.

    Numbers are told from other text once for the whole line. With a check in
    each column, the code that Spark generates for about 25 columns or more
    passes 8,000 bytes, and the JVM then interprets it instead of compiling it.
    """
    text = F.col("text")
    parts = lines.where(text != "").select(*keep, split_fields(text).alias("_f"), numeric_fields(text).alias("_n"))
    cols = []
    for i, field in enumerate(schema.fields):
        number = F.get("_n", F.lit(i))
        dtype = field.dataType
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            value = F.when(is_decimal_integer(number), number.try_cast(dtype))
        elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            value = number.try_cast(dtype)
        else:
            value = F.get("_f", F.lit(i))
        cols.append(value.cast(dtype).alias(field.name))
    return parts.select(*keep, *cols)


def positional_schema(width: int, label_type: T.DataType = T.IntegerType()) -> T.StructType:
    """``_c0`` … ``_c{width-2}`` as doubles and the last field as the label type."""
    fields = [T.StructField(f"_c{i}", T.DoubleType()) for i in range(width - 1)]
    fields.append(T.StructField(f"_c{width - 1}", label_type))
    return T.StructType(fields)


def infer_positional_types(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Infer the type of each positional field, as a CSV scan with inference would.

    For each position the non-empty fields decide: ``int`` when all are
    decimal integers within 32 bits, else ``bigint`` within 64 bits, else
    ``double`` when all are numbers (or ``NaN``), else ``string``, as where there
    are none. Each task reduces its fields to one row for each position.

    Returns ``(position, type, n_nonnumeric)`` for the first ``width`` positions,
    or for those of the longest line.
    """
    fields = split_fields(F.col("text"))
    fields = fields if width is None else F.slice(fields, 1, width)
    raw = F.col("field")
    present, is_int = raw != "", is_decimal_integer(raw)
    found = (
        lines.where(F.col("text") != "")
        .select(F.posexplode(fields).alias("position", "field"))
        .groupBy("position")
        .agg(
            F.count_if(present).alias("n"),
            F.count_if(present & is_int & raw.try_cast("int").isNotNull()).alias("n_int"),
            F.count_if(present & is_int & raw.try_cast("bigint").isNotNull()).alias("n_bigint"),
            F.count_if(present & (is_number(raw) | (raw == "NaN"))).alias("n_number"),
        )
    )
    if width is not None:
        positions = lines.sparkSession.range(width).select(F.col("id").cast("int").alias("position"))
        found = positions.join(found, "position", "left")
    n = F.coalesce("n", F.lit(0))
    kind = (
        F.when(n == 0, "string")
        .when(F.col("n_int") == n, "int")
        .when(F.col("n_bigint") == n, "bigint")
        .when(F.col("n_number") == n, "double")
        .otherwise("string")
    )
    return found.select("position", kind.alias("type"), (n - F.coalesce("n_number", F.lit(0))).alias("n_nonnumeric"))


def extract_named_columns(
    classified: DataFrame,
    layouts: DataFrame,
    dataset: str,
    names: Sequence[str],
    label: str = "class",
    as_text: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The named feature columns and the label of one dataset's valid lines, after the columns ``keep``.

    Fails when the dataset's header is not ``ok`` or lacks one of ``names``.
    Features are doubles, or the raw field text with ``as_text`` (so that a
    CSV written from it keeps the data's own number formats).
    """
    info = layouts.where(F.col("dataset") == dataset).select("status", "names").collect()
    if not info:
        raise ValueError(f"dataset {dataset!r} has no header")
    status, header_names = info[0]["status"], info[0]["names"]
    if status != "ok":
        raise ValueError(f"dataset {dataset!r} cannot be extracted: header status is {status!r}")
    missing = [n for n in names if n not in header_names]
    if missing:
        raise ValueError(f"dataset {dataset!r} header lacks columns {missing}")
    rows = valid_lines(classified).where(F.col("dataset") == dataset)
    values = [F.element_at(F.col("fields"), header_names.index(name) + 1) for name in names]
    picked = rows.select(*keep, *[v if as_text else v.cast("double") for v in values], "class")
    return with_names(picked, [*keep, *names, label])


def extract_all_datasets(
    classified: DataFrame,
    layouts: DataFrame,
    names: Sequence[str],
    aliases: Sequence[str] | None = None,
    label: str = "class",
) -> DataFrame:
    """Valid lines of every dataset, features matched by name whatever their order.

    Each dataset's field position for each name comes from its header, so
    datasets with reordered or wider layouts line up. Datasets whose header
    lacks one of ``names`` are left out. Columns are ``dataset``, the features
    (renamed to ``aliases`` when given, as doubles) and the label.
    """
    aliases = list(aliases or names)
    complete = F.lit(True)
    for name in names:
        complete = complete & F.array_contains(F.col("names"), name)
    lay = layouts.where(complete).select(
        "dataset", *[F.array_position("names", n).alias(f"_p{i}") for i, n in enumerate(names)]
    )
    rows = valid_lines(classified.drop("names", "status", "n_names")).join(lay, "dataset")
    cols = [
        F.element_at(F.col("fields"), F.col(f"_p{i}").cast("int")).cast("double").alias(alias)
        for i, alias in enumerate(aliases)
    ]
    return rows.select("dataset", *cols, F.col("class").alias(label))
