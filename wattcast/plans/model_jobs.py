"""Model jobs over a folder of raw tables: features, fits, predictions and model terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import calendars as C
from wattcast.operators import features as X
from wattcast.operators import frames as FR
from wattcast.operators import model as MD
from wattcast.operators import public_holidays as PH
from wattcast.plans import calendar_jobs
from wattcast.session import new_run_dir
from wattcast.sources import demand as D
from wattcast.sources.tables import read_table
from wattcast.sources import store as ST


def daily_training_frame(spark: SparkSession, root: str) -> DataFrame:
    return calendar_jobs.training_frame_daily(spark, root)


def monthly_training_frame(spark: SparkSession, root: str) -> DataFrame:
    return calendar_jobs.training_frame_monthly(spark, root)


def monthly_fit_frame(spark: SparkSession, root: str) -> DataFrame:
    """The monthly training frame with the number of days that each observation covers."""
    return calendar_jobs.training_frame_monthly(spark, root, with_days=True)


def event_days(spark: SparkSession, root: str) -> DataFrame:
    return C.event_days(C.holiday_calendar(read_table(spark, root, "event_calendar")))


def model_events(spark: SparkSession, root: str) -> DataFrame:
    """All events of the daily model: the event calendar's and the public holidays."""
    return event_days(spark, root).unionByName(PH.public_holiday_days(spark)).distinct()


def daily_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily training table partitioned by sector, profile it, read it back."""
    out = new_run_dir(spark, "daily_features")
    frame = daily_training_frame(spark, root)
    written = ST.write_partitioned(frame, f"{out}/table", ["sector"])
    ST.append_profile(spark, written, "daily_training", f"{out}/profile")
    return written.select(*frame.columns)


def monthly_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly training table partitioned by sector, profile it, read it back."""
    out = new_run_dir(spark, "monthly_features")
    frame = monthly_training_frame(spark, root)
    written = ST.write_partitioned(frame, f"{out}/table", ["sector"])
    ST.append_profile(spark, written, "monthly_training", f"{out}/profile")
    return written.select(*frame.columns)


def scale_series(spark: SparkSession, root: str) -> DataFrame:
    return X.scale_series(daily_training_frame(spark, root))


def standardize_regressors(spark: SparkSession, root: str) -> DataFrame:
    return X.standardize_regressors(daily_training_frame(spark, root), MD.WEATHER_REGRESSORS)


def changepoint_grid(spark: SparkSession, root: str) -> DataFrame:
    daily = X.changepoint_grid(daily_training_frame(spark, root), "D", MD.DAILY_SPEC.changepoint_range)
    monthly = X.changepoint_grid(monthly_training_frame(spark, root), "M", MD.MONTHLY_SPEC.changepoint_range)
    return daily.unionByName(monthly)


def fourier_features(spark: SparkSession, root: str) -> DataFrame:
    days = calendar_jobs.future_frame_daily(spark, root)
    return X.fourier_features(days, MD.DAILY_SEASONALITIES)


def holiday_features(spark: SparkSession, root: str) -> DataFrame:
    days = calendar_jobs.future_frame_daily(spark, root)
    return X.holiday_features(days, event_days(spark, root))


def fit_daily(spark: SparkSession, root: str, frame: DataFrame | None = None) -> DataFrame:
    frame = frame if frame is not None else daily_training_frame(spark, root)
    return MD.fit_models(frame, MD.DAILY_SPEC, event_days=model_events(spark, root))


def fit_monthly(spark: SparkSession, root: str) -> DataFrame:
    return MD.fit_models(monthly_fit_frame(spark, root), MD.MONTHLY_SPEC)


def daily_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit every daily series and write the model table; returns the written table."""
    return write_daily_models(spark, root)


def write_daily_models(spark: SparkSession, root: str, frame: DataFrame | None = None) -> DataFrame:
    """The written daily models, fitted on ``frame`` or on the folder's own training frame."""
    path = f"{new_run_dir(spark, 'daily_models')}/models"
    return ST.write_models(fit_daily(spark, root, frame), path)


def monthly_model_training(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'monthly_models')}/models"
    return ST.write_models(fit_monthly(spark, root), path)


def predict_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the daily and monthly models over history and horizon."""
    dm = daily_model_training(spark, root)
    mm = monthly_model_training(spark, root)
    daily = MD.predict_trend(dm, FR.daily_spine(D.demand_daily(read_table(spark, root, "area_demand"))))
    monthly = MD.predict_trend(mm, FR.monthly_spine(D.demand_monthly(read_table(spark, root, "settled_demand"))))
    return daily.withColumn("grain", F.lit("D")).unionByName(monthly.withColumn("grain", F.lit("M")))


def predict_components(spark: SparkSession, root: str) -> DataFrame:
    history, future = calendar_jobs.daily_frames(spark, root)
    models = write_daily_models(spark, root, history)
    return MD.predict_components(models, future, MD.DAILY_SPEC, event_days=model_events(spark, root))


def regressor_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return X.regressor_coefficients(daily_model_training(spark, root))


def model_terms(spark: SparkSession, root: str) -> DataFrame:
    return X.model_terms(daily_model_training(spark, root))


def public_holiday_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much each public holiday and its neighbouring days move every daily series."""
    frame = ST.write_table(daily_training_frame(spark, root), f"{new_run_dir(spark, 'holiday_effects')}/frame")
    models = MD.fit_models(frame, MD.DAILY_SPEC, event_days=model_events(spark, root))
    return PH.public_holiday_effects(models, frame, PH.public_holiday_days(spark))
