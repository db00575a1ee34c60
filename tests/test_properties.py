"""Properties of weights, bounds and hashed draws over generated inputs."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from wattcast.operators import intervals as IV
from wattcast.operators import reports as R


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(0.5, 2.0), min_size=3, max_size=40))
def test_daily_weights_sum_to_one_per_month(spark, values):
    start = dt.date(2024, 1, 20)
    pdf = pd.DataFrame({
        "area_code": "A", "sector": "Domestic",
        "ds": [start + dt.timedelta(days=i) for i in range(len(values))],
        "yhat_upper": values, "trend_upper": [1.0] * len(values),
    })
    out = R.detrended_weights(spark.createDataFrame(pdf), ["area_code", "sector"]).toPandas()
    out["month"] = pd.to_datetime(out["ds"]).dt.to_period("M")
    assert np.allclose(out.groupby("month")["daily_weighting"].sum(), 1.0)


@settings(max_examples=20, deadline=None)
@given(st.integers(2, 60), st.floats(0.001, 0.2), st.integers(0, 1000))
def test_bounds_are_ordered_and_trend_bounds_collapse_in_history(n, sigma, seed):
    t = np.linspace(0, 1.5, n)
    rows = pd.DataFrame({"t": t, "trend": 10 + t, "multiplicative_terms": np.zeros(n)})
    model = pd.Series({"y_scale": 10.0, "sigma_obs": sigma,
                       "changepoints": [{"t": 0.3, "delta": 0.05}, {"t": 0.6, "delta": -0.02}]})
    b = IV.simulate_bounds(rows, model, 0.8, 200, seed)
    assert (b["yhat_lower"] <= b["yhat_upper"]).all()
    history = t <= 1
    assert np.allclose(b["trend_lower"][history], rows["trend"][history])
    assert np.allclose(b["trend_upper"][history], rows["trend"][history])
