"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import json
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["doc_store", "stock", "messages", "location", "provider", "team_member", "concept_name", "vaccine_schedule",
          "person", "person_name", "patient_identifier", "encounter", "obs"]


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


def duckdb_rows(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canonical_json(text: str):
    """JSON object or array text in a canonical spelling (key order and spacing ignored)."""
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    except ValueError:
        return text


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, str) and v[:1] in "{[":
        return _canonical_json(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]


def sorted_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, base_dir: str) -> tuple[int, int, list, list]:
    """(spark rows, reference rows, rows only in spark, rows only in reference) by column name."""
    left = spark_df.toPandas()
    right = duckdb_rows(sql, base_dir)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        raise AssertionError(f"reference lacks columns {missing}")
    a = sorted_rows(rows_of(left, cols))
    b = sorted_rows(rows_of(right, cols))
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return len(a), len(b), only_a, only_b
