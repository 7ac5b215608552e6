"""Bag comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

TIME_COLUMNS = ("ingestion_date",)


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``raw_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(raw_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, drop=TIME_COLUMNS):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.select(cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def bag_diff(spark_rows, duck_rows, show=5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return only_spark[:show], only_duck[:show], len(only_spark), len(only_duck)


def assert_same_bag(df, con, sql, drop=TIME_COLUMNS):
    cols, srows = rows_of_spark(df, drop)
    drows = rows_of_duck(con, sql, cols)
    s_only, d_only, ns, nd = bag_diff(srows, drows)
    assert ns == 0 and nd == 0, (
        f"{ns} rows only in Spark, {nd} only in SQL; spark={len(srows)} sql={len(drows)}\n"
        f"spark only: {s_only}\nsql only: {d_only}"
    )
    return len(srows)


def assert_same_list(df, con, sql, drop=TIME_COLUMNS):
    """Same rows in the same order (for ordered results without ties)."""
    cols, srows = rows_of_spark(df, drop)
    drows = rows_of_duck(con, sql, cols)
    assert srows == drows, f"order or content differs:\nspark={srows[:5]}\nsql={drows[:5]}"
