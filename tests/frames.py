"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_samples", "typed_samples", "latency_baselines", "throughput_baselines",
          "narrow_alerts", "wide_alerts"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "f" or b[0] == "f":
        # integer result on one side, double on the other
        try:
            return math.isclose(float(a[-1]), float(b[-1]), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(spark_result, duck_result, rel: float = 1e-9, columns: list[str] | None = None) -> int:
    """Same columns and the same multiset of rows (doubles within ``rel``); returns the count."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    cols = columns or s_cols
    assert list(s_cols) == list(d_cols) or columns, f"columns differ: {s_cols} vs {d_cols}"
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    a = sorted((tuple(_norm(r[i]) for i in si) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in di) for r in d_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        for c, u, w in zip(cols, x, y):
            assert _close(u, w, rel), f"column {c}: {u} vs {w}\nspark {x}\nduckdb {y}"
    return len(a)
