"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["indicator_feed", "marketing_feed", "donations", "donor_changes", "facilities"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets, floats to 6 places)."""
    columns = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    con = duck_connection(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    if [n.lower() for n in names] != [c.lower() for c in columns]:
        return False, f"columns differ: spark {columns} duckdb {names}"
    want = rows_of([dict(zip(columns, r)) for r in want_raw], columns)
    if got == want:
        return True, f"{len(got)} rows match"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; missing {missing}; extra {extra}"
