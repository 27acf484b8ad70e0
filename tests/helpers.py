"""Comparison helpers: a Spark result against equivalent DuckDB SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("activity_feed", "activity_bronze", "activity_silver", "run_log", "load_mark", "column_rules", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), str(v)) for v in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isinf(x) or math.isinf(y):
                if x != y:
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _rounded_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isinf(v):
            out.append((1, "float", f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, type(v).__name__, str(v)))
    return tuple(out)


def assert_same_rows(got, want, ordered=False):
    """Multiset (or ordered) equality with a relative tolerance on doubles."""
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    if not ordered:
        got = sorted(got, key=_rounded_key)
        want = sorted(want, key=_rounded_key)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def explain(df, mode="formatted"):
    """The plan text ``DataFrame.explain`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
