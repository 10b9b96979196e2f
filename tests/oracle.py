"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchdf()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.dt.date.astype(object).where(s.notna(), None)
    return s.astype(object).where(s.notna(), None)


def assert_same(spark_df, sql: str, folder: str, key: list[str], tol: float = 1e-9) -> None:
    a = spark_df.toPandas()
    b = duck(sql, folder)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both = np.isnan(xv) & np.isnan(yv)
            close = both | (np.abs(xv - yv) <= tol * (1 + np.abs(yv)))
            assert close.all(), f"{c}: {int((~close).sum())} rows differ"
        else:
            xs, ys = _norm(x).astype(str), _norm(y).astype(str)
            assert (xs == ys).all(), f"{c}: {int((xs != ys).sum())} rows differ"
