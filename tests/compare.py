"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import glob
import math
import os

import duckdb

TABLES = ["journey_events", "user_profiles", "raw_event_lines", "funnel_definitions"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        # 12 significant digits: sums of doubles differ in the last bits with summation order.
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return v
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, base_dir: str, sql: str):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == list(d_cols), (s_cols, d_cols)
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        only_s = list((ca - cb).elements())[:5]
        only_d = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}")
