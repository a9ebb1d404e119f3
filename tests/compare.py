"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "stg_customer",
    "stg_sales",
    "stg_product",
    "stg_supplier",
    "match_decisions",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    return cols, [dict(zip(cols, r)) for r in data]


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return False, f"columns missing from the Spark result: {missing}"
    got = rows_of(spark_rows(df.select(*cols)), cols)
    want = rows_of(expected, cols)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    return False, (
        f"spark {len(got)} rows, duckdb {len(want)} rows; "
        f"only spark: {sorted(gs - ws, key=repr)[:3]}; only duckdb: {sorted(ws - gs, key=repr)[:3]}"
    )
