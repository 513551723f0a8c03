"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark frame and the SQL give the same multiset of rows (by column name)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    columns = columns or s_cols
    assert set(columns) <= set(d_cols), (columns, d_cols)
    si = [s_cols.index(c) for c in columns]
    di = [d_cols.index(c) for c in columns]
    left = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    only_spark = list((left - right).items())[:5]
    only_sql = list((right - left).items())[:5]
    assert left == right, f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
