"""Forecast report jobs over a folder of raw tables.

Each job fits the models of its grain, writes the model table, predicts over the future
frame (history plus horizon) and derives its report from the full forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import calendars as C
from wattcast.operators import model as MD
from wattcast.operators import reports as R
from wattcast.plans import calendar_jobs, model_jobs
from wattcast.sources.tables import read_table

KEYS = MD.SERIES_KEYS


def calendar_holiday_names(spark: SparkSession, root: str) -> list[str]:
    """Non-festive names of all events in the daily model (bounded by the calendar, not by the data)."""
    events = model_jobs.model_events(spark, root)
    names = events.where(~F.col("holiday").startswith("xmas")).select("holiday").distinct().collect()
    return sorted(r["holiday"] for r in names)


def daily_full(spark: SparkSession, root: str, models: DataFrame | None = None,
               frames: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The full daily forecast; ``frames`` are the training and future frame if the caller has them."""
    history, future = frames or calendar_jobs.daily_frames(spark, root)
    models = models if models is not None else model_jobs.write_daily_models(spark, root, history)
    return R.full_forecast_daily(
        models, history, future, KEYS, model_jobs.model_events(spark, root), calendar_holiday_names(spark, root)
    )


def monthly_full(spark: SparkSession, root: str, models: DataFrame | None = None) -> DataFrame:
    models = models if models is not None else model_jobs.monthly_model_training(spark, root)
    history = model_jobs.monthly_training_frame(spark, root)
    future = calendar_jobs.future_frame_monthly(spark, root)
    return R.full_forecast_monthly(models, history, future, KEYS)


def full_forecast_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_full(spark, root)


def full_forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_full(spark, root)


def reduced_forecast_daily(spark: SparkSession, root: str) -> DataFrame:
    names = calendar_holiday_names(spark, root)
    by_date = C.holidays_by_date(C.holiday_calendar(read_table(spark, root, "event_calendar")))
    return R.reduced_forecast_daily(daily_full(spark, root), KEYS, names, by_date)


def reduced_forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.reduced_forecast_monthly(monthly_full(spark, root))


def component_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_full(spark, root).select(*KEYS, "ds", "xmas_ny", "total_yearly", "weekly_weekend", "total_weekly")


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    return daily_full(spark, root).select(*KEYS, "ds", "y", "yhat", "residual", "error_percentage")


def daily_weighting(spark: SparkSession, root: str) -> DataFrame:
    return daily_full(spark, root).select(*KEYS, "ds", "yhat_upper", "trend_upper", "yhat_detrended", "daily_weighting")


def regressor_response(spark: SparkSession, root: str) -> DataFrame:
    return R.regressor_response(daily_full(spark, root), KEYS, MD.WEATHER_REGRESSORS)


def components_over_time(spark: SparkSession, root: str) -> DataFrame:
    comps = MD.WEATHER_REGRESSORS + MD.DAILY_SPEC.seasonality_names()
    return R.components_over_time(daily_full(spark, root), KEYS, comps)


def component_groups(spark: SparkSession, root: str) -> DataFrame:
    return R.component_groups(daily_full(spark, root), KEYS, MD.DAILY_SPEC)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.seasonal_profile(model_jobs.daily_model_training(spark, root), KEYS)


def significant_changepoints(spark: SparkSession, root: str) -> DataFrame:
    frames = calendar_jobs.daily_frames(spark, root)
    models = model_jobs.write_daily_models(spark, root, frames[0])
    return R.significant_changepoints(models, daily_full(spark, root, models, frames), KEYS)


def residual_slices(spark: SparkSession, root: str, start: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Residual summaries of the days from ``start`` on."""
    return R.residual_slices(daily_full(spark, root), KEYS, start)


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.error_histogram(daily_full(spark, root), KEYS)


def backcast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return R.backcast_accuracy(daily_full(spark, root), KEYS)


def weather_holiday_correction(spark: SparkSession, root: str) -> DataFrame:
    history, future = calendar_jobs.daily_frames(spark, root)
    models = model_jobs.write_daily_models(spark, root, history)
    pred = MD.predict_components(models, future, MD.DAILY_SPEC, KEYS, model_jobs.model_events(spark, root),
                                 lockdown_pattern=R.LOCKDOWN_PATTERN)
    return R.weather_holiday_correction(pred, KEYS)


def effect_regression(spark: SparkSession, root: str) -> DataFrame:
    full = daily_full(spark, root)
    return R.effect_regression(full, KEYS, "nominal_temperature", "temperature")


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    return daily_full(spark, root).select(*KEYS, "ds", "yhat", "yhat_lower", "yhat_upper", "trend", "trend_lower",
                                          "trend_upper")


def daily_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end daily job: features, fit, predict and reports written with a run record."""
    from wattcast.operators import registry as RG
    from wattcast.session import new_run_dir
    from wattcast.sources import store as ST

    run = new_run_dir(spark, "daily_forecast")
    run_id = run.rsplit("-", 1)[-1]
    history, future = calendar_jobs.daily_frames(spark, root)
    features = ST.write_partitioned(history, f"{run}/features", ["sector"])
    ST.append_profile(spark, features, "daily_training", f"{run}/profile")
    models = ST.write_models(
        MD.fit_models(features, MD.DAILY_SPEC, KEYS, model_jobs.model_events(spark, root)), f"{run}/models"
    )
    full = ST.write_partitioned(daily_full(spark, root, models, (features, future)), f"{run}/full_forecast", ["sector"])
    names = calendar_holiday_names(spark, root)
    by_date = C.holidays_by_date(C.holiday_calendar(read_table(spark, root, "event_calendar")))
    reduced = ST.write_partitioned(R.reduced_forecast_daily(full, KEYS, names, by_date), f"{run}/reduced_forecast",
                                   ["sector"])
    log = (
        RG.log_params(spark, run_id, MD.DAILY_SPEC.default_params())
        .unionByName(RG.log_model_metrics(run_id, models, KEYS))
        .unionByName(RG.log_artifacts(spark, run_id, {"features": f"{run}/features", "models": f"{run}/models",
                                                      "full_forecast": f"{run}/full_forecast",
                                                      "reduced_forecast": f"{run}/reduced_forecast"}))
    )
    RG.append_run_log(log, f"{run}/run_log")
    return reduced


def monthly_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end monthly job: features, fit, predict and reports written with a run record."""
    from wattcast.operators import registry as RG
    from wattcast.session import new_run_dir
    from wattcast.sources import store as ST

    run = new_run_dir(spark, "monthly_forecast")
    run_id = run.rsplit("-", 1)[-1]
    features = ST.write_partitioned(model_jobs.monthly_fit_frame(spark, root), f"{run}/features", ["sector"])
    ST.append_profile(spark, features, "monthly_training", f"{run}/profile")
    models = ST.write_models(MD.fit_models(features, MD.MONTHLY_SPEC, KEYS), f"{run}/models")
    full = ST.write_partitioned(monthly_full(spark, root, models), f"{run}/full_forecast", ["sector"])
    reduced = ST.write_partitioned(R.reduced_forecast_monthly(full), f"{run}/reduced_forecast", ["sector"])
    log = (
        RG.log_params(spark, run_id, MD.MONTHLY_SPEC.default_params())
        .unionByName(RG.log_model_metrics(run_id, models, KEYS))
        .unionByName(RG.log_artifacts(spark, run_id, {"features": f"{run}/features", "models": f"{run}/models",
                                                      "full_forecast": f"{run}/full_forecast",
                                                      "reduced_forecast": f"{run}/reduced_forecast"}))
    )
    RG.append_run_log(log, f"{run}/run_log")
    return reduced
