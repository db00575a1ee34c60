"""Uncertainty intervals of the forecast by simulation, per series inside one Spark group.

Beyond the history (t > 1) each draw adds slope changes at the historical changepoint
rate, sized Laplace(0, mean |delta|), to the fitted trend; every draw adds Gaussian
noise of the fitted scale. The bounds are the (1 - width) / 2 and (1 + width) / 2
quantiles of the draws. Draws are seeded per group, so results do not depend on
partitioning or on other series.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

INTERVAL_FIELDS = ["yhat_lower", "yhat_upper", "trend_lower", "trend_upper"]


def _group_seed(values, seed: int) -> int:
    return (zlib.crc32("|".join(str(v) for v in values).encode()) + seed * 7919) % (2**32)


def _quantiles(draws: np.ndarray, width: float) -> np.ndarray:
    """Lower and upper bound of each column; null where its draws are."""
    known = ~np.isnan(draws[0])
    out = np.full((2, draws.shape[1]), np.nan)
    if known.any():
        # A column's draws side by side are found much faster.
        columns = np.ascontiguousarray(draws.T if known.all() else draws[:, known].T)
        out[:, known] = np.percentile(columns, [100 * (1 - width) / 2, 100 * (1 + width) / 2], axis=1, overwrite_input=True)
    return out


def simulate_bounds(rows: pd.DataFrame, model: pd.Series, width: float, n_samples: int, seed: int) -> pd.DataFrame:
    t = rows["t"].to_numpy(float)
    trend = rows["trend"].to_numpy(float)
    mult = rows["multiplicative_terms"].to_numpy(float)
    y_scale, sigma = float(model["y_scale"]), float(model["sigma_obs"])
    cps = model["changepoints"]
    cp_t = np.array([c["t"] for c in cps], float) if cps is not None and len(cps) else np.zeros(0)
    deltas = np.array([c["delta"] for c in cps], float) if cps is not None and len(cps) else np.zeros(0)
    rng = np.random.default_rng(seed)
    t_max = float(np.nanmax(t)) if len(t) else 0.0
    lam = float(np.mean(np.abs(deltas))) + 1e-8 if len(deltas) else 1e-8
    rate = len(cp_t)
    # Only future days have a trend of their own in each draw.
    future = np.flatnonzero(t > 1) if t_max > 1 and rate > 0 else np.zeros(0, int)
    tf = t[future]
    ahead = np.repeat(trend[future][None, :], n_samples, axis=0)
    if len(future):
        for i in range(n_samples):
            n_new = rng.poisson(rate * (t_max - 1))
            if n_new:
                c_new = rng.uniform(1.0, t_max, n_new)
                d_new = rng.laplace(0.0, lam, n_new)
                extra = (np.maximum(0.0, tf[None, :] - c_new[:, None]) * d_new[:, None]).sum(axis=0)
                ahead[i] += y_scale * extra
    draws = rng.normal(0.0, sigma, size=(n_samples, len(t)))
    draws *= y_scale
    level = trend * (1.0 + mult)
    level[future] = 0.0
    draws += level
    draws[:, future] += ahead * (1.0 + mult[future])
    yhat_lower, yhat_upper = _quantiles(draws, width)
    trend_lower, trend_upper = trend.copy(), trend.copy()
    trend_lower[future], trend_upper[future] = _quantiles(ahead, width)
    return pd.DataFrame({"yhat_lower": yhat_lower, "yhat_upper": yhat_upper, "trend_lower": trend_lower, "trend_upper": trend_upper})


def prediction_intervals(
    models: DataFrame, forecast: DataFrame, group: list[str], width: float = 0.8, n_samples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """``(group.., ds, yhat_lower, yhat_upper, trend_lower, trend_upper)`` per forecast row.

    ``forecast`` carries ``t``, ``trend`` and ``multiplicative_terms`` of the point
    prediction; rows with a null ``multiplicative_terms`` get null yhat bounds.
    """
    fields = [f for f in forecast.schema.fields if f.name in group]
    fields = sorted(fields, key=lambda f: group.index(f.name))
    schema = T.StructType(fields + [T.StructField("ds", T.DateType())] +
                          [T.StructField(c, T.DoubleType()) for c in INTERVAL_FIELDS])
    m = models.where("k is not null").select(*group, "y_scale", "sigma_obs", "changepoints")
    rows = forecast.select(*group, "ds", "t", "trend", "multiplicative_terms")

    def kernel(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or mdf.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        key = [pdf.iloc[0][g] for g in group]
        b = simulate_bounds(pdf, mdf.iloc[0], width, n_samples, _group_seed(key, seed))
        out = pdf[[*group, "ds"]].copy()
        for c in INTERVAL_FIELDS:
            out[c] = b[c].to_numpy()
        missing = pdf["multiplicative_terms"].isna().to_numpy()
        out.loc[missing, ["yhat_lower", "yhat_upper"]] = np.nan
        return out

    return rows.groupBy(*group).cogroup(m.groupBy(*group)).applyInPandas(kernel, schema)
