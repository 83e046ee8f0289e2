"""Generated inputs checked against plain-Python statements of the same rules."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from contactml.functions.draws import uniform_draw
from contactml.sources import raw_lines

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
# Field tokens for generated lines, sound and damaged (made up for the test).
TOKENS = ["1", "-2", "0.5", "1e3", "2.5E-1", "", "?", "NaN", " 3", "4 ", "−1", "1.0", "2", "x", "0", "-0"]


def python_outcome(text: str, n_names: int) -> str:
    if text == "":
        return "blank"
    fields = text.split(",")
    if len(fields) != n_names + 1:
        return "field_count"
    if not all(NUMBER.fullmatch(f) for f in fields[:-1]):
        return "bad_number"
    if fields[-1] not in ("0", "1"):
        return "bad_class"
    return "valid"


lines_strategy = st.lists(
    st.lists(st.sampled_from(TOKENS), min_size=1, max_size=5).map(",".join), min_size=1, max_size=40
)


@settings(max_examples=8, deadline=None)
@given(texts=lines_strategy)
def test_line_outcomes_match_python_rules(spark, texts):
    header = spark.createDataFrame(
        [(1, "toy", "h/toy", 1, "@inputs a, b, c")],
        "line_id bigint, dataset string, header_path string, line_no int, text string",
    )
    # Pad with sound lines so the header's usual field count is four.
    rows = [(i, "toy", "d", i, t) for i, t in enumerate(texts + ["1,2,3,0"] * (len(texts) + 1))]
    lines = spark.createDataFrame(rows, "line_id bigint, dataset string, data_path string, line_no bigint, text string")
    layouts = raw_lines.dataset_layouts(header, lines)
    got = {r["line_id"]: r["outcome"] for r in raw_lines.classify_lines(lines, layouts).collect()}
    want = {r[0]: python_outcome(r[4], 3) for r in rows}
    assert got == want


def test_keyed_draw_matches_python_md5(spark):
    rng = random.Random(5)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(500)] + [0, 1, -1, 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for purpose in ("split", "valid", "balance", "sample"):
        got = {r["k"]: r["u"] for r in df.select("k", uniform_draw(purpose, "k").alias("u")).collect()}
        for k in keys:
            digest = hashlib.md5(f"{purpose}:31:{k}".encode()).hexdigest()
            assert got[k] == int(digest[:8], 16) / 2**32
