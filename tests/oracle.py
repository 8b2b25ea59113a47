"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["screen_cells", "gene_panel", "cycle_markers", "lane_runs", "dense_cells"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9):
    """Rows of ``spark_df`` equal the SQL result, as multisets, in the SQL's column order."""
    cols, expected = duck(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != expected {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"row {g} != expected {e}"
