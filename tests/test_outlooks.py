"""Outlook jobs: late deliveries, stored forecasts, whole months, national and long-range forecasts."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from conftest import sf_dir
from oracle import check
from wattcast.operators import frames as FR
from wattcast.operators import model as MD
from wattcast.operators import refresh as RF
from wattcast.plans import calendar_jobs, outlook_jobs
from wattcast.session import materialize
from wattcast.sources import demand as D
from wattcast.sources.tables import read_table

KEY = ["ds", "area_code", "sector"]


@pytest.fixture(scope="module")
def late(spark):
    """All deliveries and the weather of the odd tables."""
    root = sf_dir("odd")
    feats, spliced = FR.weather_features(*(read_table(spark, root, t) for t in ("weather_obs", "weather_normals", "daylight")))
    return root, read_table(spark, root, "area_demand"), (materialize(feats), spliced)


def test_refreshed_table_equals_one_built_from_scratch(spark, tmp_path, late):
    root, deliveries, weather = late
    first, second = dt.datetime(2023, 7, 1), dt.datetime(2023, 8, 15)
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    RF.build_table(spark, whole, deliveries.where(~RF.delivered_from(first)), weather)
    before = {tuple(r[c] for c in KEY): r.y for r in RF.read_table(spark, whole).collect()}
    changes = RF.refresh_table(spark, whole, deliveries, weather, first).collect()
    assert check(RF.read_table(spark, whole), root, FR.DAILY_FEATURE_BUILD_SQL) == []
    after = {tuple(r[c] for c in KEY): r.y for r in RF.read_table(spark, whole).collect()}
    assert {tuple(r[c] for c in KEY): (r.old_y, r.new_y) for r in changes} == {k: (before.get(k), y) for k, y in after.items() if before.get(k) != y}
    assert {r.change for r in changes} == {"new", "changed"} and all((r.change == "new") == (r.old_y is None) for r in changes)
    assert RF.refresh_table(spark, whole, deliveries, weather, first).count() == 0

    RF.build_table(spark, split, deliveries.where(~RF.delivered_from(first)), weather)
    RF.refresh_table(spark, split, deliveries.where(~RF.delivered_from(second)), weather, first)
    RF.refresh_table(spark, split, deliveries, weather, second)
    assert check(RF.read_table(spark, split), root, FR.DAILY_FEATURE_BUILD_SQL) == []


def test_a_stopped_refresh_can_be_run_again(spark, tmp_path, monkeypatch, late):
    root, deliveries, weather = late
    folder, since = str(tmp_path), dt.datetime(2023, 8, 15)
    RF.build_table(spark, folder, deliveries.where(~RF.delivered_from(since)), weather)
    before = RF.read_table(spark, folder).count()
    write = DataFrameWriter.parquet

    def stopped(self, target, *args, **kwargs):
        if "/ledger/" in target:
            raise RuntimeError("stopped")
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(RuntimeError):
        RF.refresh_table(spark, folder, deliveries, weather, since)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert RF.read_table(spark, folder).count() == before
    assert RF.refresh_table(spark, folder, deliveries, weather, since).count() > 0
    assert check(RF.read_table(spark, folder), root, FR.DAILY_FEATURE_BUILD_SQL) == []


def test_stored_forecasts_agree_and_are_replaced_by_sector(spark, tmp_path):
    root, folder = sf_dir("sf0.001"), str(tmp_path)
    stored = outlook_jobs.forecast_sink(spark, root, folder).toPandas()
    key = ["grain", "area_code", "sector", "ds"]
    assert not stored.duplicated([*key, "report"]).any()
    both = stored.pivot(index=key, columns="report", values=["y", "yhat"])
    for value in ("y", "yhat"):
        pd.testing.assert_series_equal(both[value]["full"], both[value]["reduced"], check_names=False)
    frames = {"D": calendar_jobs.future_frame_daily(spark, root), "M": calendar_jobs.future_frame_monthly(spark, root)}
    assert {g: len(rows) // 2 for g, rows in stored.groupby("grain")} == {g: f.count() for g, f in frames.items()}
    for _ in range(2):
        outlook_jobs.write_forecasts(spark, root, folder, "M", ["Domestic"])
    again = outlook_jobs.read_forecast(spark, folder, "M", "full")
    assert again.count() == frames["M"].count()
    assert outlook_jobs.read_forecast(spark, folder, "M", "full", ["Domestic"]).select("sector").distinct().collect() == [("Domestic",)]


def test_steady_demand_is_forecast_whatever_days_are_missing(spark):
    """Two made-up years of 10 a day, with days missing at random, whole months among them."""
    days = pd.date_range("2021-02-20", "2023-03-05")
    kept = pd.Series(days).sample(frac=0.6, random_state=1)
    kept = kept[~kept.dt.strftime("%Y-%m").isin(["2021-07", "2022-02", "2022-11"])]
    months = kept.dt.to_period("M").dt.start_time.dt.date.value_counts()
    series = spark.createDataFrame([("A", s, m, 10.0 * n, int(n)) for m, n in months.items() for s in MD.MONTHLY_REGRESSORS], "area_code string, sector string, ds date, y double, n_days long")
    regressors = calendar_jobs.monthly_regressors(spark, sf_dir("sf0.001"))
    models = MD.fit_models(FR.training_frame_monthly(series, regressors, with_days=True), MD.MONTHLY_SPEC)
    got = MD.predict_components(models, FR.future_frame_monthly(series, regressors), MD.MONTHLY_SPEC).where("yhat is not null").toPandas()
    expected = 10 * pd.to_datetime(got.ds).dt.days_in_month
    assert len(got) > 60 and ((got.yhat / expected - 1).abs() < 0.02).all()


def test_whole_month_forecasts_follow_the_observed_days(spark):
    root = sf_dir("sf0.01")
    got = outlook_jobs.whole_month_forecast(spark, root).toPandas()
    assert not got.duplicated(["area_code", "sector", "ds"]).any() and (got.yhat.dropna() >= 0).all()
    seen = got[got.n_days > 0]
    assert (seen.n_days <= seen.month_days).all() and got[got.n_days == 0].y.isna().all()
    assert ((seen.yhat * seen.n_days / seen.month_days / seen.y - 1).abs().median()) < 0.05


def test_national_forecast_sums_its_areas(spark):
    root = sf_dir("sf0.01")
    got = outlook_jobs.national_forecast_run(spark, root)
    y = got.where("grain = 'D' and n_areas > 0").select("ds", "sector", "y", "n_areas")
    assert check(y, root, D.NATIONAL_DAILY_DEMAND_SQL) == []
    spine = calendar_jobs.date_spine(spark, root).select("grain", "sector", "ds").distinct()
    assert got.count() == spine.count() == got.select("grain", "sector", "ds").distinct().count()
    near = got.where("n_forecasts = 10 and n_areas = 10 and grain = 'D'").select(F.median(F.abs(F.col("yhat_national") / F.col("yhat_areas") - 1))).first()[0]
    assert near < 0.05


def test_a_later_end_leaves_complete_years_of_the_outlook(spark):
    root = sf_dir("sf0.01")
    short = outlook_jobs.long_range_outlook(spark, root, dt.date(2026, 5, 1)).toPandas().set_index(["area_code", "sector", "year"]).sort_index()
    long = outlook_jobs.long_range_outlook(spark, root).toPandas().set_index(["area_code", "sector", "year"]).sort_index()
    years = [i for i in short.index if i[2] < 2026]
    pd.testing.assert_frame_equal(short.loc[years], long.loc[years])
    assert set(short.loc[(slice(None), slice(None), 2026), :].n_forecast) == {5}
    monthly = D.demand_monthly(read_table(spark, root, "settled_demand")).toPandas()
    assert long.observed_gwh.sum() == pytest.approx(monthly.y.sum()) and long.n_observed.sum() == len(monthly)
    assert (long.n_no_input <= long.n_forecast).all() and (long.forecast_gwh >= 0).all()


def test_corrected_demand_keeps_days_without_effects(spark):
    got = outlook_jobs.weather_corrected_demand(spark, sf_dir("odd")).toPandas()
    frame = calendar_jobs.training_frame_daily(spark, sf_dir("odd")).toPandas()
    assert got.n_days.sum() == len(frame) and got.y.sum() == pytest.approx(frame.y.sum())
    assert got.n_uncorrected.sum() == frame[MD.WEATHER_REGRESSORS].isna().any(axis=1).sum()
    only = got[(got.n_uncorrected == got.n_days) & got.corrected.notna()]
    assert (only.corrected - only.y).abs().max() < 1e-9 or only.empty
    assert (got.corrected / got.y).dropna().between(0.5, 2).all()


def test_changes_compare_equal_dates_and_add_up(spark):
    days = [dt.date(2023, 2, 27), dt.date(2023, 2, 28), dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2025, 2, 28), dt.date(2025, 3, 1)]
    rows = [("A", "Domestic", d, 10.0 + i, 5.0 + i, 1.0, 2.0 * i, 0.5) for i, d in enumerate(days)]
    parts = spark.createDataFrame(rows, "area_code string, sector string, ds date, y double, trend double, calendar double, weather double, events double")
    got = {r.ds: r for r in outlook_jobs.changes_by_driver(parts).collect()}
    assert {d: (r.n_days, r.y, r.y_before) for d, r in got.items()} == {dt.date(2024, 2, 1): (2, 25.0, 21.0), dt.date(2025, 2, 1): (1, 15.0, 13.0)}
    first = got[dt.date(2024, 2, 1)]
    assert (first.trend, first.calendar, first.weather, first.events, first.unexplained) == (4.0, 0.0, 8.0, 0.0, -8.0)


def test_drivers_explain_most_of_the_change(spark):
    got = outlook_jobs.demand_change_drivers(spark, sf_dir("sf0.01")).toPandas()
    parts = got[["trend", "calendar", "weather", "events", "unexplained"]]
    assert len(got) and parts.notna().all(axis=None)
    assert ((parts.sum(axis=1) - (got.y - got.y_before)).abs() < 1e-6).all()
    assert got.unexplained.abs().sum() < 0.5 * (got.y - got.y_before).abs().sum()
