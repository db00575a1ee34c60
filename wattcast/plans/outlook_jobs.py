"""Forecast jobs that answer one planning question each, over a folder of raw tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import calendars as C
from wattcast.operators import frames as FR
from wattcast.operators import model as MD
from wattcast.operators import pooling as P
from wattcast.operators import refresh as RF
from wattcast.operators import reports as R
from wattcast.plans import calendar_jobs, model_jobs, report_jobs
from wattcast.session import materialize, new_run_dir
from wattcast.sources import demand as D
from wattcast.sources import store as ST
from wattcast.sources import versions as V
from wattcast.sources import weather as W
from wattcast.sources.tables import read_table

KEYS = MD.SERIES_KEYS


def whole_month_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Whole-month demand of every series, history included, whatever days of a month were observed."""
    frame = calendar_jobs.future_frame_monthly(spark, root)
    models = model_jobs.monthly_model_training(spark, root)
    forecast = MD.predict_components(models, frame, MD.MONTHLY_SPEC).select(*KEYS, "ds", "yhat")
    observed = D.demand_monthly(read_table(spark, root, "settled_demand"))
    return frame.select(*KEYS, "ds").join(observed, [*KEYS, "ds"], "left").join(forecast, [*KEYS, "ds"], "left").select(
        *KEYS, "ds", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"), F.day(F.last_day("ds")).alias("month_days"), "y", "yhat"
    )


# --- stored forecasts -------------------------------------------------------------------


def write_forecasts(spark: SparkSession, root: str, folder: str, grain: str, sectors: list[str] | None = None) -> None:
    """Forecast all series of a grain, or of some ``sectors``, and replace their stored reports.

    The full and the reduced report of a sector become current together.
    """
    if grain == "D":
        full = report_jobs.full_forecast_daily(spark, root)
    else:
        full = report_jobs.full_forecast_monthly(spark, root)
    if sectors is not None:
        full = full.where(F.col("sector").isin(sectors))
    full = materialize(full)
    if grain == "D":
        by_date = C.holidays_by_date(C.holiday_calendar(read_table(spark, root, "event_calendar")))
        reduced = R.reduced_forecast_daily(full, KEYS, report_jobs.calendar_holiday_names(spark, root), by_date)
    else:
        reduced = R.reduced_forecast_monthly(full)
    V.replace_parts(spark, folder, grain, {"full": full, "reduced": reduced}, "sector", sectors)


def read_forecast(spark: SparkSession, folder: str, grain: str, report: str, sectors: list[str] | None = None) -> DataFrame:
    """A stored report of a grain, or of some of its sectors."""
    return V.read_parts(spark, folder, grain, report, "sector", sectors)


def forecast_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write both reports of both grains to ``folder`` and read demand and forecast back from them."""
    folder = folder or new_run_dir(spark, "forecasts")
    stored = []
    for grain in ("D", "M"):
        write_forecasts(spark, root, folder, grain)
        if not V.current_parts(spark, folder, grain):
            continue
        for report in ("full", "reduced"):
            # A day with several holidays has a row for each of them in the reduced report.
            rows = read_forecast(spark, folder, grain, report).select(
                F.lit(grain).alias("grain"), F.lit(report).alias("report"), *KEYS, "ds", "y", "yhat")
            stored.append(rows.distinct())
    empty = "grain string, report string, area_code string, sector string, ds date, y double, yhat double"
    return reduce(DataFrame.unionByName, stored) if stored else spark.createDataFrame([], empty)


def late_delivery_refresh(spark: SparkSession, root: str, last_build: dt.datetime = dt.datetime(2023, 8, 15), folder: str | None = None) -> DataFrame:
    """Bring the training table up to date with what was delivered since ``last_build``, and list what changed.

    ``folder`` holds the written table. Without one, the table is first built as it stood at ``last_build``.
    """
    deliveries = read_table(spark, root, "area_demand")
    feats, spliced = FR.weather_features(*(read_table(spark, root, t) for t in ("weather_obs", "weather_normals", "daylight")))
    weather = (materialize(feats), spliced)
    if folder is None:
        folder = new_run_dir(spark, "training_table")
        RF.build_table(spark, folder, deliveries.where(~RF.delivered_from(last_build)), weather)
    return RF.refresh_table(spark, folder, deliveries, weather, last_build)


# --- national and long-range forecasts -----------------------------------------------------


NATIONAL = "GB"  # the national weather area; no demand is delivered for it


def _with_national(demand: DataFrame, *more) -> DataFrame:
    """Area demand and, as one more area, its sum per sector; the sum doesn't depend on the areas' order."""
    total = F.sum(F.col("y").cast("decimal(38,12)")).cast("double")
    return demand.unionByName(demand.groupBy("ds", "sector").agg(total.alias("y"), *more).withColumn("area_code", F.lit(NATIONAL)))


def national_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """National demand forecast as one series, beside the sum of the areas' forecasts."""
    daily = D.demand_daily(read_table(spark, root, "area_demand"))
    monthly = materialize(D.demand_monthly(read_table(spark, root, "settled_demand")).withColumn("n_days", F.col("n_days").cast("double")))
    regressors = materialize(calendar_jobs.monthly_regressors(spark, root))
    weather = (read_table(spark, root, t) for t in ("weather_obs", "weather_normals", "daylight"))
    frames = {
        "D": FR.daily_frames(_with_national(daily), *weather),
        # A national month covers as many days as its areas do on average.
        "M": tuple(f(_with_national(monthly, F.avg("n_days").alias("n_days")), regressors, *more)
                   for f, more in ((FR.training_frame_monthly, (True,)), (FR.future_frame_monthly, ()))),
    }
    run, forecasts = new_run_dir(spark, "national_forecast"), []
    for grain, (history, future) in frames.items():
        spec, events = (MD.DAILY_SPEC, model_jobs.model_events(spark, root)) if grain == "D" else (MD.MONTHLY_SPEC, None)
        models = ST.write_models(MD.fit_models(history, spec, event_days=events), f"{run}/models_{grain}")
        national = F.col("area_code") == NATIONAL
        forecasts.append(MD.predict_components(models, future, spec, event_days=events).groupBy("sector", "ds").agg(
            F.max(F.when(national, F.col("yhat"))).alias("yhat_national"), F.sum(F.when(~national, F.col("yhat"))).alias("yhat_areas"),
            F.count(F.when(~national, F.col("yhat"))).alias("n_forecasts"),
        ).withColumn("grain", F.lit(grain)))
    observed = daily.select(F.lit("D").alias("grain"), "sector", "ds", "y").unionByName(monthly.select(F.lit("M").alias("grain"), "sector", "ds", "y"))
    observed = observed.groupBy("grain", "sector", "ds").agg(F.sum("y").alias("y"), F.count("y").alias("n_areas"))
    on = ["grain", "sector", "ds"]
    result = FR.date_spine(daily, monthly).select(*on).distinct().join(observed, on, "left").join(reduce(DataFrame.unionByName, forecasts), on, "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return ST.write_table(result.select(*on, "y", count("n_areas"), "yhat_national", "yhat_areas", count("n_forecasts")), f"{run}/forecast")


def weather_corrected_demand(spark: SparkSession, root: str, lasting: str = "(?i)curfew") -> DataFrame:
    """Monthly sums of observed demand freed of weather and event effects.

    Events whose name matches ``lasting`` shut parts of life down; their effect stays in.
    """
    frame = materialize(model_jobs.daily_training_frame(spark, root))
    events = model_jobs.event_days(spark, root)
    models = materialize(MD.fit_models(frame, MD.DAILY_SPEC, event_days=events))
    effects = MD.predict_components(models, frame, MD.DAILY_SPEC, event_days=events, lockdown_pattern=lasting)
    removed = F.col("temperature") + F.col("hdd") + F.col("cdd") + F.col("holidays") - F.col("lockdown")
    kept = 1 - F.try_divide(removed, 1 + F.col("multiplicative_terms"))
    days = frame.select(*KEYS, "ds", "y").join(effects.select(*KEYS, "ds", kept.alias("kept")), [*KEYS, "ds"], "left")
    fitted = models.select(*KEYS, F.col("k").isNotNull().alias("fitted"))
    lacks_input = reduce(lambda a, b: a | b, [F.col(r).isNull() for r in MD.WEATHER_REGRESSORS])
    days = days.join(frame.select(*KEYS, "ds", lacks_input.alias("lacks_input")), [*KEYS, "ds"]).join(fitted, KEYS, "left")
    result = days.groupBy(F.trunc("ds", "month").alias("ds"), *KEYS).agg(
        F.count("*").alias("n_days"), F.count_if("lacks_input").alias("n_uncorrected"), F.sum("y").alias("y"),
        F.when(F.bool_and("fitted"), F.sum(F.col("y") * F.coalesce("kept", F.lit(1.0)))).alias("corrected"),
    )
    return ST.write_table(result, f"{new_run_dir(spark, 'corrected_demand')}/monthly")


def long_range_outlook(spark: SparkSession, root: str, last: dt.date = dt.date(2031, 3, 1)) -> DataFrame:
    """Yearly demand per series through the month ``last``: observed months, and forecasts for all others."""
    tables = (read_table(spark, root, t) for t in ("gdp_packed", "price_cap", "population_yearly"))
    regressors = materialize(FR.monthly_regressors(spark, *tables, last=max(last, FR.MACRO_LAST)))
    observed = materialize(D.demand_monthly(read_table(spark, root, "settled_demand")))
    models = materialize(MD.fit_models(FR.training_frame_monthly(observed, regressors, with_days=True), MD.MONTHLY_SPEC))
    months = observed.groupBy(*KEYS).agg(F.min("ds").alias("first")).where(F.col("first") <= F.lit(last)).select(
        *KEYS, F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("ds"))
    months = months.join(observed.select(*KEYS, "ds", "y"), [*KEYS, "ds"], "left")
    missing = F.when(F.col("sector") == "Domestic", F.col("energy_cap").isNull() | F.col("population").isNull()).otherwise(F.col("gdp").isNull())
    ahead = months.where("y is null").join(F.broadcast(regressors), ["sector", "ds"], "left").withColumn("missing", missing)
    forecast = MD.predict_components(models, ahead, MD.MONTHLY_SPEC).select(*KEYS, "ds", "yhat")
    ahead = ahead.select(*KEYS, "ds", "missing").join(forecast, [*KEYS, "ds"], "left")
    rows = months.join(ahead, [*KEYS, "ds"], "left").join(models.select(*KEYS, F.col("k").isNotNull().alias("fitted")), KEYS, "left")
    open_months = F.count_if(F.col("y").isNull() & ~F.col("missing"))
    return rows.groupBy(*KEYS, F.year("ds").alias("year")).agg(
        F.count("y").alias("n_observed"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("observed_gwh"),
        F.count_if(F.col("y").isNull()).alias("n_forecast"), F.count_if("missing").alias("n_no_input"),
        F.when((open_months == 0) | F.bool_and("fitted"), F.coalesce(F.sum(F.when(~F.col("missing"), F.col("yhat"))), F.lit(0.0))).alias("forecast_gwh"),
    )


# --- short histories ----------------------------------------------------------------------


def archived_frame(history: DataFrame) -> DataFrame:
    """Training rows of the archived series, without repeats and days without demand."""
    rows = history.where(F.col("consumption_gwh").isNotNull() & ~F.isnan("consumption_gwh") & (F.col("consumption_gwh") >= 0))
    columns = [F.col("date").alias("ds"), *KEYS, F.col("consumption_gwh").alias("y"), *MD.WEATHER_REGRESSORS]
    return rows.select(*columns, *C.regime_columns(F.col("date"))).dropDuplicates([*KEYS, "ds"])


def short_history_forecast(spark: SparkSession, root: str, days_ahead: int = 365) -> DataFrame:
    """The coming year of every series; those with little history borrow their shape from all others."""
    demand = materialize(D.demand_daily(read_table(spark, root, "area_demand")))
    weather = FR.weather_features(*(read_table(spark, root, t) for t in ("weather_obs", "weather_normals", "daylight")))
    own = materialize(FR.training_rows(demand, weather))
    events = model_jobs.model_events(spark, root)
    models = P.fit_with_shared_shapes(own, archived_frame(read_table(spark, root, "demand_history")), MD.DAILY_SPEC, events)
    ahead = FR.future_rows(demand, weather, days_ahead)
    last = demand.groupBy(*KEYS).agg(F.max("ds").alias("last"), F.count("*").alias("n_days"))
    # Days without any weather are no part of the forecast.
    with_weather = weather[1].select(F.col("area_code").alias("weather_area"), "ds")
    ahead = W.with_weather_area(ahead, weather[1]).join(with_weather, ["weather_area", "ds"], "left_semi").drop("weather_area")
    ahead = materialize(ahead.join(last, KEYS).where(F.col("ds") > F.col("last")))
    forecast = MD.predict_components(models, ahead, MD.DAILY_SPEC, event_days=events).select(*KEYS, "ds", "yhat")
    return ahead.select(*KEYS, "ds", "n_days").join(forecast, [*KEYS, "ds"], "left")


# --- what changed demand ------------------------------------------------------------------


def changes_by_driver(parts: DataFrame) -> DataFrame:
    """Monthly change on the same days of the year before, split by driver.

    ``parts`` has a row per series and day: ``y`` and the fitted ``trend, calendar, weather, events`` in its
    units. 29 February has no counterpart and never counts.
    """
    drivers = ["trend", "calendar", "weather", "events"]
    days = parts.where(~((F.month("ds") == 2) & (F.day("ds") == 29)))
    earlier = days.select(*KEYS, F.add_months("ds", 12).alias("ds"), *[F.col(c).alias(f"{c}_before") for c in ("y", *drivers)])
    months = days.join(earlier, [*KEYS, "ds"]).groupBy(F.trunc("ds", "month").alias("month"), *KEYS).agg(
        F.count("*").alias("n_days"), F.sum("y").alias("y"), F.sum("y_before").alias("y_before"),
        *[(F.sum(c) - F.sum(f"{c}_before")).alias(c) for c in drivers])
    explained = reduce(lambda a, b: a + b, [F.col(c) for c in drivers])
    return months.select(*KEYS, F.col("month").alias("ds"), "n_days", "y", "y_before", *drivers, (F.col("y") - F.col("y_before") - explained).alias("unexplained"))


def demand_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why each month's demand differs from the year before: trend, calendar, weather, events or none of these."""
    frame = model_jobs.daily_training_frame(spark, root).unionByName(archived_frame(read_table(spark, root, "demand_history")))
    frame = materialize(frame.dropna(subset=["y", *MD.WEATHER_REGRESSORS]))
    events = model_jobs.event_days(spark, root)
    models = materialize(MD.fit_models(frame, MD.DAILY_SPEC, event_days=events))
    effects = MD.predict_components(models, frame, MD.DAILY_SPEC, event_days=events)
    total = lambda *names: F.col("trend") * reduce(lambda a, b: a + b, [F.col(n) for n in names])
    parts = effects.select(*KEYS, "ds", "trend", total(*MD.DAILY_SPEC.seasonality_names(), "sat_reg", "sun_reg").alias("calendar"),
                           total("temperature", "hdd", "cdd").alias("weather"), total("holidays").alias("events"))
    return changes_by_driver(frame.select(*KEYS, "ds", "y").join(parts, [*KEYS, "ds"], "left"))
