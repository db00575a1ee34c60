"""Backtests and the tuning log on small made-up monthly series."""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from wattcast.operators import model as MD
from wattcast.operators.intervals import simulate_bounds

SPEC = MD.ModelSpec(grain="M", regressors=("gdp",))
MONTHS = [dt.date(2015 + m // 12, m % 12 + 1, 1) for m in range(54)]


def _frame(spark, changed=lambda ds, y: y):
    rows = [(m, "A", s, changed(m, 100.0 + i + 5 * math.sin(i) + 3 * k), 90.0 + i % 7, 30) for i, m in enumerate(MONTHS) for k, s in enumerate(("Domestic", "Non-domestic"))]
    return spark.createDataFrame(rows, "ds date, area_code string, sector string, y double, gdp double, n_days int")


def test_trials_of_a_series_are_fitted_from_one_copy_of_its_rows(spark):
    frame = _frame(spark)
    keys = ["area_code", "sector"]
    trials = [("A", s, k, {"changepoint_prior_scale": 0.01 * k, "gdp": 0.5}) for s in ("Domestic", "Non-domestic") for k in (1, 2)]
    params = spark.createDataFrame(trials, "area_code string, sector string, trial int, params map<string,double>")
    values = lambda models: [(r.sector, r.params, r.k, r.m, r.objective, r.terms) for r in models.orderBy("sector").collect()]
    together = MD.fit_models(frame, SPEC, [*keys, "trial"], params=params).cache()
    assert together.count() == 4
    for k in (1, 2):
        alone = MD.fit_models(frame, SPEC, keys, params=params.where(F.col("trial") == k))
        assert values(together.where(F.col("trial") == k)) == values(alone)


def test_bounds_of_a_long_history_cost_less_than_one_plain_percentile_per_day():
    days = 3000
    rows = pd.DataFrame({"t": np.linspace(0, 1.2, days), "trend": 100.0, "multiplicative_terms": 0.1})
    rows.loc[5, "multiplicative_terms"] = np.nan
    model = pd.Series({"y_scale": 100.0, "sigma_obs": 0.02, "changepoints": [{"t": 0.1 * i, "delta": 0.01 * i} for i in range(8)]})
    draws = np.random.default_rng(1).normal(0.0, 1.0, (1000, days))

    def seconds(job):
        start = time.process_time()
        job()
        return time.process_time() - start

    plain = min(seconds(lambda: np.nanpercentile(draws, 10, axis=0)) for _ in range(2))
    assert min(seconds(lambda: simulate_bounds(rows, model, 0.8, 1000, 3)) for _ in range(2)) < plain
    got = simulate_bounds(rows, model, 0.8, 1000, 3)
    past = rows["t"] <= 1
    assert got.loc[5, ["yhat_lower", "yhat_upper"]].isna().all() and got.drop(5).notna().all().all()
    assert (got.loc[past, "trend_lower"] == 100).all() and got["trend_lower"].iloc[-1] < 100 < got["trend_upper"].iloc[-1]
    assert got.loc[past, "yhat_lower"].mean() == pytest.approx(110 - 1.2816 * 2, abs=0.1)
