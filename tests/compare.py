"""Comparing a Spark result with a DuckDB result of the same reference SQL."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else str(pd.Timestamp(v).date()) if pd.Timestamp(v) == pd.Timestamp(v).normalize() else str(v))
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s.astype("object").where(s.notna(), None), errors="coerce").astype(float)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT
                           else str(v.isoformat() if hasattr(v, "isoformat") else v))
    return out


def frames_equal(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within tolerance), else a short reason."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}"
    a, b = _norm(spark_pdf), _norm(duck_pdf)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == object or y.dtype == object:
            bad = ~((x == y) | (x.isna() & y.isna()))
        else:
            xv, yv = x.to_numpy(float), y.to_numpy(float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_)
            bad = pd.Series(~(both_nan | close))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            return f"column {c} differs at sorted row {i}: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    return None
