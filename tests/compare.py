"""Order-insensitive comparison of Spark results with DuckDB result SQL."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("header_lines", "pair_lines", "train_rows", "model_scores", "score_requests")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, base_dir: str, sql: str) -> None:
    cols, want = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)
