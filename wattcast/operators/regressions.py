"""Per-series least-squares fits computed from grouped moment sums.

Spark aggregates the power sums of each series (one small row per series, with map-side
partial aggregation); the tiny normal-equation solve then runs as a vectorised pandas
UDF over those rows, and the coefficients join back to the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _solve_normal(order: int):
    size = order + 1

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(moments: pd.Series) -> pd.Series:
        out = []
        for m in moments:
            m = np.asarray(m, dtype=float)
            # moments: sum x^0..x^(2*order), then sum x^k * y for k = 0..order
            sx = m[: 2 * order + 1]
            sxy = m[2 * order + 1:]
            a = np.array([[sx[i + j] for j in range(size)] for i in range(size)])
            try:
                out.append(np.linalg.solve(a, sxy).tolist())
            except np.linalg.LinAlgError:
                out.append(None)
        return pd.Series(out)

    return solve


def polynomial_fit(
    df: DataFrame, keys: list[str], x: str, y: str, order: int, prefix: str
) -> DataFrame:
    """OLS of ``y`` on 1, x, .., x^order per key; x is centred per key for conditioning.

    Returns one row per key with raw-basis coefficients ``{prefix}0..{prefix}order``;
    keys with fewer than ``order + 1`` distinct x are left out.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    centre = rows.groupBy(*keys).agg(F.avg(x).alias("_c"), F.count_distinct(x).alias("_nd"))
    cx = F.col(x) - F.col("_c")
    sums = [F.sum(F.pow(cx, k)).alias(f"_sx{k}") for k in range(2 * order + 1)]
    sums += [F.sum(F.pow(cx, k) * F.col(y)).alias(f"_sxy{k}") for k in range(order + 1)]
    mom = (
        rows.join(centre.where(F.col("_nd") >= order + 1), keys)
        .groupBy(*keys, "_c")
        .agg(*sums)
    )
    arr = F.array(*[F.col(f"_sx{k}") for k in range(2 * order + 1)], *[F.col(f"_sxy{k}") for k in range(order + 1)])
    solved = mom.select(*keys, "_c", _solve_normal(order)(arr).alias("_a")).where(F.col("_a").isNotNull())
    # Expand p(x) = sum a_j (x - c)^j into raw powers of x.
    from math import comb

    raw = []
    for k in range(order + 1):
        term = F.lit(0.0)
        for j in range(k, order + 1):
            term = term + F.col("_a")[j] * F.lit(float(comb(j, k))) * F.pow(-F.col("_c"), j - k)
        raw.append(term.alias(f"{prefix}{k}"))
    return solved.select(*keys, *raw)


def polynomial_value(coefs: list[Column], x: Column) -> Column:
    v = F.lit(0.0)
    for k, c in enumerate(coefs):
        v = v + c * F.pow(x, k)
    return v


def hdd_from_temperature(weather_daily: DataFrame, cutoff: float = 18.0) -> DataFrame:
    """Quadratic fit of daily hdd on temperature per area, floored at 0; 0 above ``cutoff``."""
    data = weather_daily.where(F.col("temperature").isNotNull() & F.col("hdd").isNotNull())
    coef = polynomial_fit(data, ["area_code"], "temperature", "hdd", 2, "b")
    j = data.select("ds", "area_code", "temperature").join(coef, "area_code")
    t = F.col("temperature")
    fit = F.when(t > cutoff, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), polynomial_value([F.col("b0"), F.col("b1"), F.col("b2")], t))
    )
    return j.select("ds", "area_code", "temperature", fit.alias("hdd_fit"), "b0", "b1", "b2")


def cdd_from_temperature(weather_daily: DataFrame, cutoff: float = 10.0) -> DataFrame:
    """Cubic fit of daily cdd on temperature per area, floored at 0; 0 below ``cutoff``."""
    data = weather_daily.where(F.col("temperature").isNotNull() & F.col("cdd").isNotNull())
    coef = polynomial_fit(data, ["area_code"], "temperature", "cdd", 3, "c")
    j = data.select("ds", "area_code", "temperature").join(coef, "area_code")
    t = F.col("temperature")
    cs = [F.col(f"c{k}") for k in range(4)]
    fit = F.when(t < cutoff, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), polynomial_value(cs, t)))
    return j.select("ds", "area_code", "temperature", fit.alias("cdd_fit"), *cs)


def effect_regression(df: DataFrame, keys: list[str], regressor: str, effect: str) -> DataFrame:
    """Least-squares line of a regressor's fitted effect on its input per series."""
    rows = df.where(F.col(regressor).isNotNull() & F.col(effect).isNotNull())
    return rows.groupBy(*keys).agg(
        F.lit(regressor).alias("regressor"),
        F.regr_slope(F.col(effect), F.col(regressor)).alias("slope"),
        F.regr_intercept(F.col(effect), F.col(regressor)).alias("intercept"),
        F.regr_r2(F.col(effect), F.col(regressor)).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )
