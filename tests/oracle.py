"""Compare a Spark result with a DuckDB query over the same raw tables."""

import math
import os

import duckdb

RAW = ["movie_catalog", "rating_log", "tag_log", "user_factors", "movie_factors", "api_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, ndigits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, ndigits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, ndigits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, ndigits=9):
    out = [tuple(_norm(x, ndigits) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def assert_same(spark_df, data_dir: str, sql: str, ndigits: int = 9):
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect(), ndigits)
    want = normalise(expected, ndigits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
