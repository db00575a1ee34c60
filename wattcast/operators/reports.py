"""Forecast reports and diagnostics, each a plain Spark plan over the forecast table.

The full forecast is built once (frame + history + point prediction + intervals); the
reduced forms, totals, errors, weights and diagnostics are projections and grouped sums
of it. Per-holiday columns are a pivot over the calendar's holiday names, whose number is
bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators import intervals as IV
from wattcast.operators import model as MD
from wattcast.operators.calendars import REGIME_COLUMNS

MACRO_REGRESSORS = ["gdp", "energy_cap", "population"]
WEATHER = ["temperature", "hdd", "cdd"]
LOCKDOWN_PATTERN = "lockdown|curfew"  # closures, in normalised event names: they belong to the baseline


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def base_forecast(models: DataFrame, history: DataFrame, future: DataFrame, spec: MD.ModelSpec,
                  keys: list[str], event_days: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Every frame row with y, nominal inputs, point prediction and interval bounds; null without a fitted model."""
    pred = MD.predict_components(models, future, spec, keys, event_days)
    bounds = IV.prediction_intervals(models, pred, keys, spec.interval_width, spec.uncertainty_samples, seed)
    y = history.select(*keys, "ds", "y")
    regs = spec.all_regressors()
    nominal = future.select(
        *keys, "ds", *[F.col(r).alias(f"nominal_{r}") for r in regs],
        *[F.col(f).alias(f"flag_{f}") for f in spec.flags],
    )
    return (
        nominal.join(y, [*keys, "ds"], "left")
        .join(pred, [*keys, "ds"], "left")
        .join(bounds, [*keys, "ds"], "left")
    )


def errors(df: DataFrame) -> DataFrame:
    residual = F.col("yhat") - F.col("y")
    return df.withColumn("residual", residual).withColumn("error_percentage", F.try_divide(residual, F.col("y")))


def detrended_weights(df: DataFrame, keys: list[str]) -> DataFrame:
    """yhat_upper / trend_upper and its share of the calendar month's total per series."""
    det = F.try_divide(F.col("yhat_upper"), F.col("trend_upper"))
    w = Window.partitionBy(*keys, F.trunc("ds", "month"))
    return df.withColumn("yhat_detrended", det).withColumn(
        "daily_weighting", F.try_divide(F.col("yhat_detrended"), F.sum("yhat_detrended").over(w))
    )


def full_forecast_daily(models: DataFrame, history: DataFrame, future: DataFrame, keys: list[str],
                        event_days: DataFrame, holiday_names: list[str], spec: MD.ModelSpec = MD.DAILY_SPEC,
                        seed: int = 0) -> DataFrame:
    """Wide daily report; ``holiday_names`` are the non-festive names that get their own column."""
    df = base_forecast(models, history, future, spec, keys, event_days, seed)
    hol = MD.holiday_effects(models, future, spec, keys, event_days)
    festive = hol.where(F.col("holiday").startswith("xmas")).groupBy(*keys, "ds").agg(F.sum("effect").alias("xmas_ny"))
    per_name = (
        hol.where(~F.col("holiday").startswith("xmas"))
        .groupBy(*keys, "ds").pivot("holiday", holiday_names).agg(F.sum("effect"))
    )
    df = df.join(festive, [*keys, "ds"], "left").join(per_name, [*keys, "ds"], "left")
    for name in holiday_names:
        df = df.withColumn(name, _zero(name))
    df = component_totals(df.withColumn("xmas_ny", _zero("xmas_ny")), spec)
    df = detrended_weights(errors(df), keys)
    return df.withColumn("training_datetime", F.current_timestamp())


def component_totals(df: DataFrame, spec: MD.ModelSpec) -> DataFrame:
    """total_yearly, weekly_weekend and total_weekly (xmas_ny is summed by the caller)."""
    seas = spec.seasonality_names()
    yearly = [s for s in seas if s.startswith("yearly")]
    weekly = [s for s in seas if s.startswith("weekly")]
    weekend = [r for r in spec.all_regressors() if r.startswith("sat") or r.startswith("sun")]

    def total(cols):
        e = F.lit(0.0)
        for c in cols:
            e = e + _zero(c)
        return e

    return (
        df.withColumn("total_yearly", total(yearly))
        .withColumn("weekly_weekend", total(weekend))
        .withColumn("total_weekly", total(weekly) + F.col("weekly_weekend"))
    )


def reduced_forecast_daily(full: DataFrame, keys: list[str], holiday_names: list[str],
                           holidays_by_date: DataFrame) -> DataFrame:
    """Drop the per-holiday columns; label anchor dates with their holiday name (one row each)."""
    labels = holidays_by_date.select("ds", "holiday_name").distinct()
    return full.drop(*holiday_names).join(F.broadcast(labels), "ds", "left")


def full_forecast_monthly(models: DataFrame, history: DataFrame, future: DataFrame, keys: list[str],
                          spec: MD.ModelSpec = MD.MONTHLY_SPEC, seed: int = 0) -> DataFrame:
    """Wide monthly report: yearly (dummies, leap, weekdays), externalities, errors, detrended level."""
    df = base_forecast(models, history, future, spec, keys, None, seed)
    calendar = MD.CALENDAR_REGRESSORS
    extern = [r for r in spec.all_regressors() if r not in calendar and r not in MACRO_REGRESSORS]
    yearly = F.lit(0.0)
    for c in calendar:
        yearly = yearly + _zero(c)
    ext = F.lit(0.0)
    for c in extern:
        ext = ext + _zero(c)
    df = df.withColumn("yearly", yearly).withColumn("externalities", ext)
    df = errors(df).withColumn("yhat_detrended", F.try_divide(F.col("yhat_upper"), F.col("trend_upper")))
    return df.withColumn("training_datetime", F.current_timestamp())


def reduced_forecast_monthly(full: DataFrame, spec: MD.ModelSpec = MD.MONTHLY_SPEC) -> DataFrame:
    calendar_dummies = MD.MONTH_COLUMNS
    extern = [r for r in spec.all_regressors() if r not in MD.CALENDAR_REGRESSORS and r not in MACRO_REGRESSORS]
    drop = calendar_dummies + extern
    drop += [f"nominal_{c}" for c in drop if f"nominal_{c}" in full.columns]
    return full.drop(*drop)


# --- diagnostics ----------------------------------------------------------------------


def complete_rows(full: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return full.where(cond)


def regressor_response(full: DataFrame, keys: list[str], regressors: list[str]) -> DataFrame:
    """Long (input, effect) pairs per regressor, plus total_temperature, over complete rows."""
    rows = complete_rows(full, ["y", "yhat"] + [f"nominal_{r}" for r in regressors])
    items = [F.struct(F.lit(r).alias("regressor"), F.col(f"nominal_{r}").alias("input"), F.col(r).alias("effect"))
             for r in regressors]
    weather = [r for r in WEATHER if r in regressors]
    if weather:
        total = F.lit(0.0)
        for r in weather:
            total = total + F.col(r)
        items.append(F.struct(F.lit("total_temperature").alias("regressor"),
                              F.col("nominal_temperature").alias("input"), total.alias("effect")))
    return rows.select(*keys, "ds", F.explode(F.array(*items)).alias("p")).select(*keys, "ds", "p.*")


def components_over_time(full: DataFrame, keys: list[str], components: list[str]) -> DataFrame:
    rows = complete_rows(full, ["y", "yhat"])
    items = [F.struct(F.lit(c).alias("component"), F.col(c).alias("effect")) for c in components]
    return rows.select(*keys, "ds", F.explode(F.array(*items)).alias("p")).select(*keys, "ds", "p.*")


def component_groups(full: DataFrame, keys: list[str], spec: MD.ModelSpec) -> DataFrame:
    """Trend, holidays and effects grouped into seasonality, socio-economic, weather, externalities."""
    def total(cols):
        e = F.lit(0.0)
        for c in cols:
            e = e + _zero(c)
        return e

    regs = spec.all_regressors()
    seas = spec.seasonality_names() + [c for c in MD.CALENDAR_REGRESSORS if c in regs]
    macro = [r for r in regs if r in MACRO_REGRESSORS]
    weather = [r for r in regs if r in WEATHER]
    rest = [r for r in regs if r not in macro and r not in weather and r not in seas]
    return full.select(
        *keys, "ds", "trend", _zero("holidays").alias("holidays"), total(seas).alias("seasonality"),
        total(macro).alias("socio_economic"), total(weather).alias("weather"), total(rest).alias("externalities"),
        "multiplicative_terms", "yhat",
    )


def seasonal_profile(models: DataFrame, keys: list[str], start: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """Each fitted seasonality over one period from ``start`` (a week for 7 days, else a year or its period)."""
    terms = models.where(F.col("k").isNotNull()).select(*keys, F.explode("terms").alias("x")).where(
        F.col("x.kind") == "seasonality"
    )
    seas = models.select(*keys, F.explode("seasonalities").alias("s")).select(
        *keys, F.col("s.name").alias("seasonality"), F.col("s.period").alias("period")
    )
    n_days = F.when(F.col("period") <= 7, F.lit(7)).otherwise(F.ceil(F.col("period")).cast("int"))
    days = seas.select(*keys, "seasonality", "period",
                       F.explode(F.sequence(F.lit(0), n_days - 1)).alias("day_index"))
    days = days.withColumn("ds", F.date_add(F.lit(start), F.col("day_index")))
    parsed = terms.select(
        *keys, F.col("x.component").alias("seasonality"),
        F.regexp_extract("x.feature", r"_(sin|cos)(\d+)$", 1).alias("fn"),
        F.regexp_extract("x.feature", r"_(sin|cos)(\d+)$", 2).cast("int").alias("n"),
        F.col("x.beta").alias("beta"),
    )
    j = days.join(parsed, [*keys, "seasonality"])
    arg = F.lit(2.0 * 3.141592653589793) * F.col("n") * MD.days_since_epoch(F.col("ds")) / F.col("period")
    val = F.when(F.col("fn") == "sin", F.sin(arg)).otherwise(F.cos(arg)) * F.col("beta")
    return j.groupBy(*keys, "seasonality", "day_index", "ds").agg(F.sum(val).alias("effect"))


def significant_changepoints(models: DataFrame, full: DataFrame, keys: list[str], threshold: float = 0.01) -> DataFrame:
    cps = models.select(*keys, F.explode("changepoints").alias("c")).select(
        *keys, F.col("c.ds").alias("ds"), F.col("c.t").alias("t_changepoint"), F.col("c.delta").alias("delta")
    ).where(F.abs(F.col("delta")) >= threshold)
    return cps.join(full.select(*keys, "ds", "trend", "yhat", "y"), [*keys, "ds"], "left")


def residual_slices(full: DataFrame, keys: list[str], start: dt.date | None = None, cold_below: float = 5.0) -> DataFrame:
    """Residual summaries: all, per weekday, per month of year, and on cold days."""
    rows = full.where(F.col("residual").isNotNull())
    if start is not None:
        rows = rows.where(F.col("ds") >= F.lit(start))
    slices = [F.struct(F.lit("all").alias("slice"), F.lit("all").alias("value")),
              F.struct(F.lit("weekday").alias("slice"), F.weekday("ds").cast("string").alias("value")),
              F.struct(F.lit("month").alias("slice"), F.month("ds").cast("string").alias("value"))]
    if "nominal_temperature" in full.columns:
        slices.append(F.when(F.col("nominal_temperature") < cold_below,
                             F.struct(F.lit("cold").alias("slice"), F.lit(f"below_{cold_below:g}").alias("value"))))
    x = rows.select(*keys, "residual", "error_percentage", F.explode(F.array(*slices)).alias("s")).where(
        F.col("s").isNotNull()
    )
    return x.groupBy(*keys, F.col("s.slice").alias("slice"), F.col("s.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"), F.avg(F.abs("residual")).alias("mean_abs_residual"),
        F.avg("error_percentage").alias("mean_error_percentage"),
    )


def error_histogram(full: DataFrame, keys: list[str], bin_width: float = 1.0) -> DataFrame:
    """Counts of 100 * error_percentage in bins [k*w, (k+1)*w)."""
    pct = F.col("error_percentage") * 100
    b = F.floor(pct / bin_width)
    rows = full.where(F.col("error_percentage").isNotNull())
    return rows.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, (F.col("bin") * bin_width).alias("bin_start"), ((F.col("bin") + 1) * bin_width).alias("bin_end"), "n"
    )


def backcast_accuracy(full: DataFrame, keys: list[str]) -> DataFrame:
    ape = F.abs(F.col("error_percentage"))
    return full.where(F.col("error_percentage").isNotNull()).groupBy(*keys).agg(
        F.avg(ape).alias("mape"), F.median(ape).alias("mdape"), F.count(F.lit(1)).alias("n")
    )


def weather_holiday_correction(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Daily prediction without weather and holiday effects; lockdown-like events stay in.

    ``pred`` is a point prediction with its ``lockdown`` effect (holidays whose name
    contains the lockdown pattern).
    """
    w = _zero("temperature") + _zero("cdd") + _zero("hdd") + _zero("holidays") - _zero("lockdown")
    corrected = F.lit(1.0) + F.col("multiplicative_terms") - w
    return pred.select(
        *keys, "ds", "trend", "multiplicative_terms", "yhat", w.alias("weather_holiday_effect"),
        corrected.alias("corrected"), (F.col("trend") * corrected).alias("yhat_wc_bh"),
    )


def effect_regression(df: DataFrame, keys: list[str], regressor: str, effect: str) -> DataFrame:
    rows = df.where(F.col(regressor).isNotNull() & F.col(effect).isNotNull())
    return rows.groupBy(*keys).agg(
        F.lit(effect).alias("regressor"),
        F.regr_slope(F.col(effect), F.col(regressor)).alias("slope"),
        F.regr_intercept(F.col(effect), F.col(regressor)).alias("intercept"),
        F.regr_r2(F.col(effect), F.col(regressor)).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )


REGIME_FLAG_COLUMNS = [f"flag_{c}" for c in REGIME_COLUMNS]
