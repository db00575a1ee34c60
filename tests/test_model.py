"""The fit, prediction and intervals on series built inside the tests."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from wattcast.operators import model as MD
from wattcast.operators.solver import changepoint_rows, fit_map, objective


def test_changepoint_rows_known_answer():
    # 104 monthly rows and range 0.8874651793 give rows 4, 7, 11, .., 91.
    rows = changepoint_rows(104, 0.8874651793)
    assert list(rows) == [4, 7, 11, 15, 18, 22, 25, 29, 33, 36, 40, 44, 47, 51, 55, 58, 62, 66, 69, 73, 76, 80, 84, 87, 91]


def test_too_short_history_has_no_changepoints():
    assert len(changepoint_rows(2, 0.8)) == 0


def test_fit_recovers_planted_parameters():
    rng = np.random.default_rng(1)
    n = 800
    d = np.arange(n)
    t = d / (n - 1)
    X = np.column_stack([np.sin(2 * np.pi * d / 365.25), np.cos(2 * np.pi * d / 365.25), np.sin(2 * np.pi * d / 7)])
    beta = np.array([0.08, -0.03, 0.02])
    y = (0.7 + 0.2 * t) * (1 + X @ beta) + rng.normal(0, 0.002, n)
    k, m, delta, b, sigma, f, _, converged = fit_map(y, t, X, t[changepoint_rows(n, 0.8)], 0.05, np.full(3, 10.0))
    assert np.allclose(b, beta, atol=3e-3)
    assert abs(m - 0.7) < 0.01
    assert sigma < 0.005


def test_fit_does_not_raise_the_objective_from_the_start():
    rng = np.random.default_rng(2)
    n = 300
    t = np.linspace(0, 1, n)
    X = rng.normal(size=(n, 4)) * 0.1
    y = 1 + 0.5 * t + rng.normal(0, 0.05, n)
    cp = t[changepoint_rows(n, 0.8)]
    A = np.maximum(0, t[:, None] - cp[None, :])
    start = objective(y, t, X, A, y[-1] - y[0], y[0], np.zeros(len(cp)), np.zeros(4), 1.0, 0.05, np.full(4, 10.0))
    *_, f, _, _ = fit_map(y, t, X, cp, 0.05, np.full(4, 10.0))
    assert f <= start


def _series_frame(spark, n_days=120, seed=0, area="A1", sector="Domestic"):
    rng = np.random.default_rng(seed)
    start = dt.date(2022, 3, 1)
    rows = []
    for i in range(n_days):
        ds = start + dt.timedelta(days=i)
        temp = 10 + 8 * math.sin(i / 20)
        y = (50 + 0.1 * i) * (1 + 0.01 * (temp - 10)) + rng.normal(0, 0.2)
        rows.append((ds, area, sector, float(y), temp, max(0.0, 15.5 - temp), 0.0, 0.0, 0.0))
    pdf = pd.DataFrame(rows, columns=["ds", "area_code", "sector", "y", "temperature", "hdd", "cdd", "sat_reg", "sun_reg"])
    for flag in MD.DAILY_SPEC.flags:
        pdf[flag] = False
    return spark.createDataFrame(pdf)


SPEC = MD.ModelSpec(grain="D", seasonalities=(MD.Seasonality("weekly", 7.0, 3),), regressors=("temperature", "hdd"))


def test_prediction_reproduces_fit_and_does_not_depend_on_other_series(spark):
    one = _series_frame(spark, seed=0)
    two = one.unionByName(_series_frame(spark, seed=5, area="A2"))
    m1 = MD.fit_models(one, SPEC)
    m2 = MD.fit_models(two, SPEC)
    p1 = MD.predict_components(m1, one, SPEC).toPandas().sort_values("ds").reset_index(drop=True)
    p2 = MD.predict_components(m2, two, SPEC).where("area_code = 'A1'").toPandas().sort_values("ds").reset_index(drop=True)
    assert np.allclose(p1["yhat"], p2["yhat"])
    y = one.toPandas().sort_values("ds")["y"].to_numpy()
    assert np.mean(np.abs(p1["yhat"].to_numpy() - y) / y) < 0.02
    assert np.allclose(p1["yhat"], p1["trend"] * (1 + p1["multiplicative_terms"]))


def test_series_with_one_row_gets_a_status(spark):
    frame = _series_frame(spark, n_days=1)
    status = MD.fit_models(frame, SPEC).select("status").first()["status"]
    assert status == "too_few_rows"


def test_missing_regressor_gives_null_prediction(spark):
    frame = _series_frame(spark)
    models = MD.fit_models(frame, SPEC)
    future = frame.drop("y").withColumn("temperature", pytest.importorskip("pyspark.sql.functions").lit(None).cast("double"))
    pred = MD.predict_components(models, future, SPEC).toPandas()
    assert pred["yhat"].isna().all()


def test_inline_prediction_equals_long_design_rows(spark):
    from pyspark.sql import functions as F

    frame = _series_frame(spark, n_days=90)
    # Two invented events inside the frame's dates, one with a window of three days.
    events = spark.createDataFrame(
        [(dt.date(2022, 3, 10), "made_up_fair", 0, "made_up_fair"), (dt.date(2022, 3, 11), "made_up_fair", 1, "made_up_fair_1"),
         (dt.date(2022, 4, 2), "made_up_storm", 0, "made_up_storm")],
        "day date, holiday string, offset bigint, feature string",
    )
    spec = MD.ModelSpec(grain="D", seasonalities=(MD.Seasonality("weekly", 7.0, 3),), regressors=("temperature",),
                        holidays=True)
    models = MD.fit_models(frame, spec, event_days=events)
    inline = MD.predict_components(models, frame, spec, event_days=events).select("ds", "multiplicative_terms")
    terms = models.select(F.explode("terms").alias("x")).select("x.feature", "x.mu", "x.std", "x.beta")
    long = MD.design_rows(frame, spec, MD.SERIES_KEYS, events).join(terms, "feature")
    brute = long.groupBy("ds").agg(F.sum((F.col("value") - F.col("mu")) / F.col("std") * F.col("beta")).alias("b"))
    j = inline.join(brute, "ds").toPandas()
    assert len(j) == 90
    assert np.allclose(j["multiplicative_terms"], j["b"], atol=1e-10)


def test_design_matrix_equals_long_design_rows(spark):
    from pyspark.sql import functions as F

    # Days with and without a switched-on flag; one invented event.
    frame = _series_frame(spark, n_days=40).withColumn("weekly_new_normal", F.col("ds") >= dt.date(2022, 3, 20))
    events = spark.createDataFrame([(dt.date(2022, 3, 10), "made_up_fair", 0, "made_up_fair")],
                                   "day date, holiday string, offset bigint, feature string")
    spec = MD.ModelSpec(grain="D", regressors=("temperature",), holidays=True, seasonalities=(
        MD.Seasonality("weekly", 7.0, 2), MD.Seasonality("weekly_new_normal", 7.0, 1, "weekly_new_normal"),
        MD.Seasonality("never", 30.0, 1, "weekly_covid_addition")))
    long = MD.design_rows(frame, spec, MD.SERIES_KEYS, events).toPandas()
    want = long.pivot(index="ds", columns="feature", values="value").fillna(0.0)
    days = frame.toPandas().sort_values("ds")
    fair = days["ds"] == dt.date(2022, 3, 10)
    days["_features"] = days["_holidays"] = [["made_up_fair"] if f else None for f in fair]
    X, meta = MD._design_matrix(days, spec, ["temperature"])
    assert set(meta.index) == set(want.columns)
    assert np.allclose(pd.DataFrame(X, columns=meta.index)[want.columns], want, atol=1e-12)
    kinds = long.drop_duplicates("feature").set_index("feature")[["kind", "component", "prior_key"]]
    assert meta.loc[kinds.index].equals(kinds)


def test_days_without_a_regressor_or_target_are_left_out_of_the_fit(spark):
    from pyspark.sql import functions as F

    frame = _series_frame(spark, n_days=60)
    gap = F.col("ds") == dt.date(2022, 3, 5)
    frame = frame.withColumn("hdd", F.when(~gap, F.col("hdd"))).withColumn("y", F.when(F.col("ds") != dt.date(2022, 3, 9), F.col("y")))
    assert MD.fit_models(frame.union(frame), SPEC).select("n_obs", "status").first() == (58, "ok")


def test_fit_trades_scale_between_trend_and_month_effects_quickly():
    rng = np.random.default_rng(3)
    n = 72
    t = np.linspace(0, 1, n)
    X = np.eye(12)[np.arange(n) % 12]  # sums to a constant, as month indicators do
    y = (0.6 + 0.2 * t) * (1 + X @ rng.normal(0, 0.1, 12)) + rng.normal(0, 0.004, n)
    cp, priors = t[changepoint_rows(n, 0.8)], np.full(12, 10.0)
    k, m, delta, beta, sigma, f, iterations, converged = fit_map(y, t, X, cp, 0.05, priors)
    assert converged and iterations <= 100
    assert (delta == 0).sum() >= 15
    A = np.maximum(0.0, t[:, None] - cp[None, :])
    for scale in (0.98, 0.999, 1.001, 1.02):  # the same forecast with another split of the scale
        other = objective(y, t, X, A, k * scale, m * scale, delta * scale, (1 + beta) / scale - 1, sigma, 0.05, priors)
        assert other >= f - 1e-6
