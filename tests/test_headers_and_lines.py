"""Header parsing, raw line validation, positional scans and the named extract."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactml.operators.projection import select_columns, with_names
from contactml.sources import headers, raw_lines
from contactml.sources.csv_io import read_raw, read_table, write_table


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


# A made-up header and data file for the tests.
TOY_HEADER = (
    "@relation toy\n"
    "@attribute width real\n"
    "@inputs width, shift_-2, item count\n"
    "@outputs outcome\n"
    "@inputs ignored, names\n"
)
TOY_DATA = "1.5,-4,7,0\n2.5,0,7,0\n3.5,4,7,1\n"


def test_header_file_gives_ordered_names_and_label(spark, scratch):
    _write(os.path.join(scratch, "toy.header"), TOY_HEADER)
    lines = headers.header_lines_from_files(spark, os.path.join(scratch, "toy.header"))
    cols = headers.header_columns(lines).orderBy("position").collect()
    assert [r["name"] for r in cols] == ["width", "shift_-2", "itemcount", "class"]
    assert [r["position"] for r in cols] == [0, 1, 2, 3]
    assert {r["dataset"] for r in cols} == {"toy"}


def test_raw_csv_is_typed_and_named_by_header(spark, scratch):
    _write(os.path.join(scratch, "toy.header"), TOY_HEADER)
    os.makedirs(os.path.join(scratch, "data"))
    _write(os.path.join(scratch, "data", "toy.data"), TOY_DATA)
    names = [
        r["name"]
        for r in headers.header_columns(headers.header_lines_from_files(spark, os.path.join(scratch, "toy.header")))
        .orderBy("position")
        .collect()
    ]
    raw = read_raw(spark, os.path.join(scratch, "data"), width=4)
    named = with_names(raw, names)
    assert [(f.name, f.dataType) for f in named.schema.fields] == [
        ("width", T.DoubleType()),
        ("shift_-2", T.IntegerType()),
        ("itemcount", T.IntegerType()),
        ("class", T.IntegerType()),
    ]
    picked = select_columns(named, ["shift_-2", "class"]).collect()
    assert sorted(tuple(r) for r in picked) == [(-4, 0), (0, 0), (4, 1)]


def test_name_count_mismatch_fails(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError, match="2 names given for 3 columns"):
        with_names(df, ["x", "y"])
    with pytest.raises(ValueError):
        with_names(df, ["w", "x", "y", "z"])


def test_missing_path_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, os.path.join(scratch, "no_such_folder"))


def test_csv_overwrite_replaces_folder(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    write_table(spark.createDataFrame([(2, "b"), (3, None)], "k int, v string"), path)
    back = read_table(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [(2, "b"), (3, None)]


def _headers_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, dataset string, header_path string, line_no int, text string")


def _lines_df(spark, rows):
    return spark.createDataFrame(
        [(i, d, f"data/{d}/x", i, t) for i, (d, t) in enumerate(rows)],
        "line_id bigint, dataset string, data_path string, line_no bigint, text string",
    )


def test_line_outcomes_follow_check_order(spark):
    # Made-up header and lines covering each outcome.
    hdr = _headers_df(
        spark,
        [
            (1, "good", "h/good", 1, "% the @inputs line follows"),
            (2, "good", "h/good", 2, "@inputs a, b"),
            (3, "caps", "h/caps", 1, "@INPUTS a, b"),
        ],
    )
    lines = _lines_df(
        spark,
        [
            ("good", "1,2,0"),
            ("good", ""),
            ("good", "1,2"),
            ("good", "1, 2,1"),
            ("good", "?,2,1"),
            ("good", "1,2,1.0"),
            ("good", "1e3,-0.5,1"),
            ("good", "1,−2,1"),
            ("caps", "1,2,0"),
        ],
    )
    # The comment line mentions @inputs first, so its one name does not match three fields.
    lay = raw_lines.dataset_layouts(hdr, lines)
    status = {r["dataset"]: r["status"] for r in lay.collect()}
    assert status == {"good": "too_few_names", "caps": "no_inputs"}
    hdr2 = _headers_df(spark, [(2, "good", "h/good", 2, "@inputs a, b\r")])
    lay2 = raw_lines.dataset_layouts(hdr2, lines.where(F.col("dataset") == "good"))
    out = raw_lines.classify_lines(lines.where(F.col("dataset") == "good"), lay2)
    got = {r["text"]: r["outcome"] for r in out.collect()}
    assert got == {
        "1,2,0": "valid",
        "": "blank",
        "1,2": "field_count",
        "1, 2,1": "bad_number",
        "?,2,1": "bad_number",
        "1,2,1.0": "bad_class",
        "1e3,-0.5,1": "valid",
        "1,−2,1": "bad_number",
    }


def test_lines_are_judged_once_and_not_split(spark, capsys):
    hdr = _headers_df(spark, [(1, "a", "h/a", 1, "@inputs x, y")])
    # Made-up lines; the texts of the last two are empty and null.
    lines = _lines_df(spark, [("a", t) for t in ("1,2,0", "1,2,3,1", "1,,0", "1,2,", "1", ",,", "", None)])
    classified = raw_lines.classify_lines(lines, raw_lines.dataset_layouts(hdr, lines))
    calls = spark.sparkContext.accumulator(0)

    def seen(outcome):
        calls.add(1)
        return outcome

    written = raw_lines.sort_out(classified.withColumn("outcome", F.udf(seen)("outcome")))
    assert calls.value == 7
    got = {(r["text"], r["outcome"], r["class"]) for r in written.collect()}
    assert got == {
        ("1,2,0", "valid", 0), ("1,2,3,1", "field_count", None), ("1,,0", "bad_number", None), ("1,2,", "bad_class", None),
        ("1", "field_count", None), (",,", "bad_number", None), (None, "valid", None),
    }
    classified.select("outcome", "class").explain()
    assert "split(" not in capsys.readouterr().out


def test_extract_fails_on_unsound_header(spark):
    hdr = _headers_df(spark, [(1, "short", "h/short", 1, "@inputs a")])
    lines = _lines_df(spark, [("short", "1,2,0")])
    lay = raw_lines.dataset_layouts(hdr, lines)
    classified = raw_lines.classify_lines(lines, lay)
    with pytest.raises(ValueError, match="too_few_names"):
        raw_lines.extract_named_columns(classified, lay, "short", ["a"])


def test_extract_all_matches_features_by_name(spark):
    hdr = _headers_df(
        spark,
        [(1, "x", "h/x", 1, "@inputs a, b"), (2, "y", "h/y", 1, "@inputs b, c, a")],
    )
    lines = _lines_df(spark, [("x", "1,2,1"), ("y", "5,6,7,0")])
    lay = raw_lines.dataset_layouts(hdr, lines)
    out = raw_lines.extract_all_datasets(raw_lines.classify_lines(lines, lay), lay, ["a", "b"])
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1.0, 2.0, 1), ("y", 7.0, 5.0, 0)]


def test_positional_parse_keeps_damaged_lines_with_nulls(spark):
    lines = spark.createDataFrame([(1, "1,2.5,0"), (2, " 1,x"), (3, "1,2,3,4"), (4, "")], "line_id int, text string")
    out = raw_lines.parse_positional(lines, raw_lines.positional_schema(3), keep=["line_id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1.0, 2.5, 0), (2, None, None, None), (3, 1.0, 2.0, 3)]


def test_positional_parse_tells_numbers_from_other_text(spark):
    # Made-up fields, most of which Double.parseDouble or a cast would take for numbers.
    odd = ["", " 1", "1 ", "+1", "1.", ".5", "1d", "NaN", "Infinity", "0x1p3", "1\n", "−1", "?", "1e"]
    texts = [*[f"7,{f},-2.5e1,3" for f in odd], "7,1e3,-2.5e1,3", "1e3", "1,2,3,4,x", "", None]
    lines = spark.createDataFrame([*enumerate(texts)], "line_id int, text string")
    schema = T.StructType.fromDDL("a int, b double, c decimal(5,2), d string")
    got = {r["line_id"]: tuple(r)[1:] for r in raw_lines.parse_positional(lines, schema, keep=["line_id"]).collect()}
    n = len(odd)
    assert got == {i: (7, None, -25, "3") for i in range(n)} | {n: (7, 1000.0, -25, "3"), n + 1: (None,) * 4, n + 2: (1, 2.0, 3, "4")}


def test_positional_parse_of_many_columns_is_compiled(spark, capsys):
    lines = spark.createDataFrame([(1, "1,2")], "line_id int, text string")
    raw_lines.parse_positional(lines, raw_lines.positional_schema(31), keep=["line_id"]).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM's JIT compiler leaves out longer methods.
    assert sizes and max(sizes) < 8000


def test_positional_types(spark):
    lines = spark.createDataFrame(
        [("1,5000000000,1.5,a,",), ("2,3,NaN,b",), ("",), ("3",)], "text string"
    )
    types = {0: ("int", 0), 1: ("bigint", 0), 2: ("double", 0), 3: ("string", 2), 4: ("string", 0), 5: ("string", 0)}
    for width, positions in ((4, range(4)), (6, range(6)), (None, range(5))):
        rows = raw_lines.infer_positional_types(lines, width).collect()
        assert {r["position"]: (r["type"], r["n_nonnumeric"]) for r in rows} == {i: types[i] for i in positions}


def test_headerless_scan_finds_width_and_types(spark, scratch):
    _write(os.path.join(scratch, "rows.data"), "1,2.5,a\n2,3\n")
    out = read_raw(spark, scratch)
    assert out.dtypes == [("_c0", "int"), ("_c1", "double"), ("_c2", "string")]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.5, "a"), (2, 3.0, None)]


def test_file_extract_keeps_named_columns_and_writes_csv(spark, scratch):
    from contactml.plans.extract_files import extract_files

    _write(os.path.join(scratch, "toy.header"), TOY_HEADER)
    os.makedirs(os.path.join(scratch, "data"))
    # Made-up data lines: one sound line per class and two damaged lines.
    _write(os.path.join(scratch, "data", "part1.data"), TOY_DATA + "x,1,7,0\n1.0,2,3\n")
    out = extract_files(
        spark,
        os.path.join(scratch, "toy.header"),
        os.path.join(scratch, "data"),
        ["shift_-2", "width", "class"],
        out=os.path.join(scratch, "extract"),
        quarantine_out=os.path.join(scratch, "quarantine"),
    )
    assert out.columns == ["shift_-2", "width", "class"]
    assert sorted(tuple(r) for r in out.collect()) == [(-4.0, 1.5, 0), (0.0, 2.5, 0), (4.0, 3.5, 1)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect())
    assert reasons == ["bad_number", "field_count"]


def test_file_extract_fails_without_inputs_line(spark, scratch):
    from contactml.plans.extract_files import extract_files

    _write(os.path.join(scratch, "bad.header"), "@relation bad\n@INPUTS width\n")
    os.makedirs(os.path.join(scratch, "data"))
    _write(os.path.join(scratch, "data", "x.data"), "1.5,0\n")
    with pytest.raises(ValueError, match="no_inputs"):
        extract_files(spark, os.path.join(scratch, "bad.header"), os.path.join(scratch, "data"), ["width", "class"])
