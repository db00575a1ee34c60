"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
        return problems
    g, w = _normalise(got), _normalise(want)
    keys = list(g.columns)
    g = g.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rel, atol=abs_) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                problems.append(f"{c}: row {i} {av[i]} vs {bv[i]} ({(~close).sum()} differ)")
        else:
            eq = (a.astype(str).to_numpy() == b.astype(str).to_numpy())
            if not eq.all():
                i = int(np.argmin(eq))
                problems.append(f"{c}: row {i} {a.iloc[i]!r} vs {b.iloc[i]!r} ({(~eq).sum()} differ)")
    return problems


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    cols = df.columns
    return pd.DataFrame([tuple(r) for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)


def check(df, root: str, sql: str, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    got = spark_frame(df)
    want = duckdb_frame(root, sql)
    if not math.isfinite(rel):
        rel = 1e-6
    return compare_frames(got, want, rel, abs_)
