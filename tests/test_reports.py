"""Daily reports over one made-up model with round coefficients: known answers, no fit."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.operators import intervals as IV
from wattcast.operators import model as MD
from wattcast.operators import reports as R

KEYS = MD.SERIES_KEYS
SPEC = MD.ModelSpec(grain="D", seasonalities=(MD.Seasonality("weekly", 7.0, 1), MD.Seasonality("yearly", 365.25, 1)), regressors=tuple(MD.WEATHER_REGRESSORS),
                    holidays=True, uncertainty_samples=50)
START = dt.date(2023, 5, 1)  # a Monday
DAYS = [START + dt.timedelta(days=i) for i in range(31)]
EVENTS = [("fair", 3), ("fair", 4), ("bank_day", 4), ("xmas_x", 10), ("curfew", 12)]
EFFECTS = {"fair": 0.2, "bank_day": -0.05, "xmas_x": -0.3, "curfew": -0.1}
INPUTS = {"temperature": (10.0, 2.0, -0.02), "hdd": (5.0, 1.0, 0.01), "cdd": (0.0, 1.0, 0.0), "sat_reg": (0.0, 1.0, 0.03), "sun_reg": (0.0, 1.0, 0.04)}


@pytest.fixture(scope="module")
def tables(spark):
    """The model, its frame, demand (two above the level of 100, none in the last six days) and the events."""
    term = lambda feature, kind, beta, component=None, mu=0.0, std=1.0: (feature, component or feature, kind, mu, std, 10.0, beta)
    terms = [term("weekly_cos1", "seasonality", 0.1, "weekly"), term("weekly_sin1", "seasonality", 0.0, "weekly")]
    terms += [term(n, "regressor", beta, mu=mu, std=std) for n, (mu, std, beta) in INPUTS.items()] + [term(f"{n}_0", "holiday", e, n) for n, e in EFFECTS.items()]
    schema = MD.model_schema([T.StructField(k, T.StringType()) for k in KEYS])
    model = ("A", "Domestic", "D", START, 24, 200.0, 0.0, 0.5, 0.0, 0.5, 0.01, [(DAYS[5], 5 / 24, 0.0), (DAYS[10], 10 / 24, 0.012)], terms,
             [("weekly", 7.0, 1, None), ("yearly", 365.25, 1, None)], {}, 25, 0.0, 1, "ok")
    rows = [("A", "Domestic", d, 10.0 + i % 5, 5.0, 0.0, float(i % 7 == 5), float(i % 7 == 6)) for i, d in enumerate(DAYS)]
    frame = spark.createDataFrame(rows, "area_code string, sector string, ds date, temperature double, hdd double, cdd double, sat_reg double, sun_reg double")
    history = frame.limit(0).select(*KEYS, "ds", F.lit(0.0).alias("y")).unionByName(
        spark.createDataFrame([("A", "Domestic", d, 102.0) for d in DAYS[:25]], "area_code string, sector string, ds date, y double"))
    events = spark.createDataFrame([(DAYS[i], name, 0, f"{name}_0") for name, i in EVENTS], "day date, holiday string, offset int, feature string")
    return spark.createDataFrame([model], schema), frame, history, events


@pytest.fixture(scope="module")
def full(tables):
    models, frame, history, events = tables
    return R.full_forecast_daily(models, history, frame, KEYS, events, ["bank_day", "curfew", "fair"], SPEC).cache()


@pytest.fixture(scope="module")
def expected():
    """The forecast by hand."""
    i = np.arange(31)
    epoch = np.array([(d - dt.date(1970, 1, 1)).days for d in DAYS])
    out = pd.DataFrame({"ds": DAYS, "trend": 100 + 200 * 0.012 * np.maximum(0, i / 24 - 10 / 24), "weekly": 0.1 * np.cos(2 * np.pi * epoch / 7)})
    out["temperature"], out["weekend"] = -0.01 * (i % 5), 0.03 * (i % 7 == 5) + 0.04 * (i % 7 == 6)
    for name in EFFECTS:
        out[name] = sum((EFFECTS[name] * (i == at) for n, at in EVENTS if n == name), np.zeros(31))
    out["holidays"] = out[list(EFFECTS)].sum(axis=1)
    out["yhat"] = out.trend * (1 + out.weekly + out.temperature + out.weekend + out.holidays)
    return out


def test_full_forecast_and_its_totals(full, expected):
    got = full.orderBy("ds").toPandas()
    for column in ("trend", "yhat", "holidays", "temperature", "fair", "bank_day", "curfew"):
        assert np.allclose(got[column], expected[column]), column
    assert np.allclose(got.xmas_ny, expected.xmas_x) and np.allclose(got.weekly_weekend, expected.weekend)
    assert np.allclose(got[["fair", "bank_day", "curfew", "xmas_ny"]].sum(axis=1), got.holidays)
    assert np.allclose(got.total_weekly, expected.weekly + expected.weekend) and np.allclose(got.total_yearly, 0)
    assert got.y.notna().sum() == 25 and np.allclose(got.residual[:25], expected.yhat[:25] - 102) and got.residual[25:].isna().all()
    assert got.daily_weighting.sum() == pytest.approx(1) and (got.yhat_lower <= got.yhat_upper).all()


def test_reduced_forecast_labels_days(spark, full):
    names = spark.createDataFrame([(DAYS[3], "fair"), (DAYS[4], "fair"), (DAYS[4], "bank_day"), (DAYS[4], "fair")], "ds date, holiday_name string")
    got = R.reduced_forecast_daily(full, KEYS, ["bank_day", "curfew", "fair"], names)
    assert not {"fair", "curfew"} & set(got.columns) and got.count() == 32  # a row per name of the day
    assert {r.holiday_name for r in got.where(F.col("ds") == DAYS[4]).collect()} == {"fair", "bank_day"}


def test_error_reports(full, expected):
    error = (expected.yhat[:25] - 102) / 102
    accuracy = R.backcast_accuracy(full, KEYS).first()
    assert (accuracy.mape, accuracy.mdape, accuracy.n) == (pytest.approx(error.abs().mean()), pytest.approx(error.abs().median()), 25)
    bins = {r.bin_start: r.n for r in R.error_histogram(full, KEYS, 5.0).collect()}
    assert bins == (np.floor(error * 100 / 5) * 5).value_counts().to_dict()
    slices = {(r.slice, r.value): r for r in R.residual_slices(full, KEYS, DAYS[7], cold_below=11.0).collect()}
    later = (expected.yhat - 102)[7:25]
    assert slices["all", "all"].n == 18 and slices["all", "all"].mean_residual == pytest.approx(later.mean())
    assert slices["weekday", "0"].mean_residual == pytest.approx(later[[7, 14, 21]].mean()) and slices["month", "5"].n == 18
    assert slices["cold", "below_11"].n == sum(i % 5 == 0 for i in range(7, 25))


def test_effect_reports(full, expected):
    response = R.regressor_response(full, KEYS, MD.WEATHER_REGRESSORS).toPandas()
    warm = response[response.regressor == "temperature"]
    assert len(warm) == 25 and np.allclose(warm.effect, -0.01 * (warm.input - 10))
    line = R.effect_regression(full, KEYS, "nominal_temperature", "temperature").first()
    assert (line.slope, line.intercept, line.n) == (pytest.approx(-0.01), pytest.approx(0.1), 31)
    over_time = R.components_over_time(full, KEYS, ["weekly", "sat_reg"]).toPandas()
    assert len(over_time) == 50 and over_time[over_time.component == "sat_reg"].effect.sum() == pytest.approx(0.03 * 3)
    groups = R.component_groups(full, KEYS, SPEC).orderBy("ds").toPandas()
    assert np.allclose(groups.seasonality, expected.weekly) and np.allclose(groups.weather, expected.temperature)
    assert np.allclose(groups.externalities, expected.weekend) and np.allclose(groups.socio_economic, 0)
    assert np.allclose(groups[["seasonality", "weather", "externalities", "socio_economic", "holidays"]].sum(axis=1), groups.multiplicative_terms)


def test_model_reports(tables, full, expected):
    models, frame, _, events = tables
    changes = R.significant_changepoints(models, full, KEYS).collect()
    assert [(r.ds, r.delta, r.trend) for r in changes] == [(DAYS[10], 0.012, pytest.approx(100.0))]
    profile = R.seasonal_profile(models, KEYS, START).where("seasonality = 'weekly'").orderBy("ds").toPandas()
    assert len(profile) == 7 and np.allclose(profile.effect, expected.weekly[:7])
    trend = MD.predict_trend(models, frame).orderBy("ds").toPandas()
    assert np.allclose(trend.trend, expected.trend) and trend.t.iloc[24] == 1
    effects = MD.predict_components(models, frame, SPEC, KEYS, events, lockdown_pattern=R.LOCKDOWN_PATTERN)
    corrected = R.weather_holiday_correction(effects, KEYS).orderBy("ds").toPandas()
    kept = expected.weekly + expected.weekend + expected.curfew  # closures stay in
    assert np.allclose(corrected.yhat_wc_bh, expected.trend * (1 + kept))


def test_a_series_without_a_model_keeps_its_rows(tables):
    models, frame, history, events = tables
    other = frame.unionByName(frame.withColumn("area_code", F.lit("B")))
    got = R.full_forecast_daily(models, history, other, KEYS, events, ["fair"], SPEC)
    assert got.groupBy("area_code").agg(F.count("*"), F.count("yhat")).orderBy("area_code").collect() == [("A", 31, 31), ("B", 31, 0)]


def test_intervals_cover_four_of_five_days():
    rng = np.random.default_rng(4)
    days = pd.DataFrame({"t": np.linspace(0, 1, 4000), "trend": 100.0, "multiplicative_terms": 0.1 * np.sin(np.arange(4000))})
    bounds = IV.simulate_bounds(days, pd.Series({"y_scale": 120.0, "sigma_obs": 0.05, "changepoints": []}), 0.8, 400, 1)
    seen = days.trend * (1 + days.multiplicative_terms) + rng.normal(0, 0.05 * 120, 4000)
    assert 0.77 < ((seen >= bounds.yhat_lower) & (seen <= bounds.yhat_upper)).mean() < 0.83
