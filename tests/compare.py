"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["score_history", "search_keywords", "search_responses", "place_pages", "chart_images",
          "crawl_snapshots", "waiting_observations", "dag_run", "task_instance",
          "model_features", "model_centroids"]


def _same(ours: tuple, theirs: tuple) -> bool:
    """Equal, but for floats that were rounded to neighbouring ninth decimals."""
    return all(a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-9)
               for a, b in zip(ours, theirs, strict=True))


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            # DuckDB returns DATE columns as naive midnight timestamps.
            return v.date().isoformat() if v == v.normalize() else v.tz_localize("UTC").isoformat()
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v
        return pd.Timestamp(v).tz_convert("UTC").isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    ours = [tuple(r) for r in spark_df.collect()]
    ref = duckdb_rows(root, sql)
    ref = ref[list(spark_df.columns)]
    theirs = [tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x
                    for x in r) for r in ref.itertuples(index=False, name=None)]
    a, b = normalised(ours), normalised(theirs)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
