"""Compare a Spark job's rows with a DuckDB statement's rows as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("hotel_listings", "feed_lines", "labelled_pairs", "geocode_responses", "tree_nodes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return rows_of([tuple(r[i] for i in idx) for r in data])


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nduckdb-only {sum((cb - ca).values())}: {only_b}"
