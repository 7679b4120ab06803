"""Helpers for comparing job output with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from corpfacts.plans import (companies
                             )
from corpfacts.streaming import histories
# Queries whose job function carries a longer name.
ALIASES = {"valuation_stream": histories.valuation_stream_table}


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]").map(
                lambda v: None if pd.isna(v) else str(v).removesuffix(" 00:00:00"))
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                else (v if isinstance(v, (float, int, bool, np.bool_)) else str(v)))
    return df


def difference(spark_df: pd.DataFrame, sql_df: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows (floats to 1e-9), else a message."""
    if list(spark_df.columns) != list(sql_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(sql_df.columns)}"
    if len(spark_df) != len(sql_df):
        return f"row counts differ: {len(spark_df)} vs {len(sql_df)}"
    a, b = _normalize(spark_df), _normalize(sql_df)

    def sort_key(s):
        return s.round(6).astype(str) if pd.api.types.is_float_dtype(s) else s.astype(str)

    cols = list(a.columns)
    a = a.sort_values(cols, key=sort_key).reset_index(drop=True)
    b = b.sort_values(cols, key=sort_key).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(pd.to_numeric(x, errors="coerce").to_numpy(float),
                            pd.to_numeric(y, errors="coerce").to_numpy(float),
                            rtol=1e-9, atol=1e-12, equal_nan=True)
        else:
            ok = np.array([(p is None and q is None) or str(p) == str(q) for p, q in zip(x, y)])
        if not ok.all():
            i = int(np.argmin(ok))
            return f"column {c} row {i}: job={a.iloc[i].to_dict()} sql={b.iloc[i].to_dict()}"
    return None
