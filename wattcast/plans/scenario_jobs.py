"""Scenario jobs over a folder of raw tables: ensembles, grid, inputs and evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import frames as FR
from wattcast.operators import model as MD
from wattcast.operators import scenario_runs as SR
from wattcast.operators import scenarios as S
from wattcast.operators.calendars import regime_columns
from wattcast.plans import calendar_jobs, model_jobs
from wattcast.session import materialize, new_run_dir
from wattcast.sources import demand as D
from wattcast.sources import macro as M
from wattcast.sources import store as ST
from wattcast.sources import weather as W
from wattcast.sources.tables import read_table

KEYS = MD.SERIES_KEYS
ANCHOR = dt.date(2023, 8, 31)


def _members(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "weather_members"), read_table(spark, root, "gdp_members")


def _daily_series(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_daily(read_table(spark, root, "area_demand")).select(*KEYS).distinct()


def _monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_monthly(read_table(spark, root, "settled_demand")).select(*KEYS).distinct()


def _weekend(spark: SparkSession, root: str) -> DataFrame:
    return W.weekend_daylight(read_table(spark, root, "weather_obs"), read_table(spark, root, "weather_normals"),
                              read_table(spark, root, "daylight"))


def scenario_variable(spark: SparkSession, root: str) -> DataFrame:
    return S.scenario_variable(*_members(spark, root))


def perturb_paths(spark: SparkSession, root: str, n_members: int = 20, seed: int = 7) -> DataFrame:
    normals = W.weather_normal_daily(read_table(spark, root, "weather_normals"))
    gdp = M.gdp_monthly(read_table(spark, root, "gdp_packed"))
    return S.perturb_paths(normals, gdp, ANCHOR, n_members, seed)


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.scenario_grid(*_members(spark, root))


def scenario_inputs(spark: SparkSession, root: str) -> DataFrame:
    return S.scenario_inputs(*_members(spark, root))


def scenario_future_frame(spark: SparkSession, root: str) -> DataFrame:
    wm, gm = _members(spark, root)
    return S.scenario_future_frame(_daily_series(spark, root), wm, gm, _weekend(spark, root))


def _daily_shape(spark: SparkSession, root: str, models: DataFrame | None = None) -> DataFrame:
    models = models if models is not None else model_jobs.daily_model_training(spark, root)
    wm, _ = _members(spark, root)
    frame = S.member_daily_frame(_daily_series(spark, root), wm, _weekend(spark, root))
    return S.scenario_daily_shape(models, frame, MD.DAILY_SPEC, KEYS, model_jobs.model_events(spark, root))


def _monthly_level(spark: SparkSession, root: str, models: DataFrame | None = None) -> DataFrame:
    models = models if models is not None else model_jobs.monthly_model_training(spark, root)
    _, gm = _members(spark, root)
    frame = S.member_monthly_frame(_monthly_series(spark, root), gm, calendar_jobs.monthly_regressors(spark, root))
    return S.scenario_monthly_level(models, frame, MD.MONTHLY_SPEC, KEYS)


def scenario_daily_shape(spark: SparkSession, root: str) -> DataFrame:
    return _daily_shape(spark, root)


def scenario_monthly_level(spark: SparkSession, root: str) -> DataFrame:
    return _monthly_level(spark, root)


def scenario_disaggregate(spark: SparkSession, root: str) -> DataFrame:
    wm, gm = _members(spark, root)
    return S.scenario_disaggregate(S.scenario_grid(wm, gm), _daily_shape(spark, root), _monthly_level(spark, root), KEYS)


def run_all_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Fit both models, evaluate every scenario in one plan and write the stacked result by sector."""
    out = new_run_dir(spark, "scenarios")
    daily_models = model_jobs.daily_model_training(spark, root)
    monthly_models = model_jobs.monthly_model_training(spark, root)
    if monthly_models.where(F.col("grain") != "M").limit(1).count():
        raise ValueError("the level model must be monthly")
    wm, gm = _members(spark, root)
    shape = _daily_shape(spark, root, daily_models)
    level = ST.write_table(_monthly_level(spark, root, monthly_models), f"{out}/monthly_level")
    # Ordered by sector as days, the rows need no sort when they are written by sector.
    result = S.scenario_disaggregate(S.scenario_grid(wm, gm), shape, level, KEYS, order=("sector",))
    return ST.write_partitioned(result, f"{out}/result", ["sector"]).select(*result.columns)


def scenario_pivot(spark: SparkSession, root: str) -> DataFrame:
    wm, gm = _members(spark, root)
    numbers = [r["scenario_number"] for r in S.scenario_grid(wm, gm).select("scenario_number").collect()]
    return S.scenario_pivot(run_all_scenarios(spark, root), KEYS, sorted(numbers))


def macro_scenario_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand under paths of GDP and the price cap that move together, written by sector.

    The k-th path of the price cap is the published one times ``0.9 + 0.01 k``. Weather is as observed,
    then normal.
    """
    gdp = S.gdp_member_rows(read_table(spark, root, "gdp_members")).withColumnRenamed("gdp", "value")
    cap = M.price_cap_monthly(read_table(spark, root, "price_cap")).join(F.broadcast(gdp.select("member").distinct())).select(
        "member", "ds", (F.col("energy_cap") * (0.9 + 0.01 * F.col("member"))).alias("value"))
    variables = [SR.variable("gdp", gdp), SR.variable("energy_cap", cap)]

    demand = materialize(D.demand_daily(read_table(spark, root, "area_demand")))
    weather = FR.weather_features(*(read_table(spark, root, t) for t in ("weather_obs", "weather_normals", "daylight")))
    series = materialize(demand.select(*KEYS).distinct().join(_monthly_series(spark, root), KEYS))
    months = series.join(F.broadcast(gdp.select("ds").distinct()))  # a row per month of the calendar
    days = W.with_weather_area(months.select(*KEYS, F.explode(F.sequence("ds", F.last_day("ds"))).alias("ds")), weather[1])
    days = days.join(weather[0], ["weather_area", "ds"]).select(*KEYS, "ds", *MD.WEATHER_REGRESSORS, *regime_columns(F.col("ds")))
    months = months.join(F.broadcast(calendar_jobs.monthly_regressors(spark, root)), ["sector", "ds"], "left")

    daily_models = model_jobs.write_daily_models(spark, root, FR.training_rows(demand, weather))
    monthly_models = model_jobs.monthly_model_training(spark, root)
    events = model_jobs.model_events(spark, root)
    result = SR.run_scenarios(variables, [("gdp", "energy_cap")], daily_models, days, monthly_models, months, events)
    result = result.select("scenario_number", *KEYS, "ds", "gdp", "energy_cap", "scenario_yhat")
    return ST.write_partitioned(result, f"{new_run_dir(spark, 'macro_scenarios')}/result", ["sector"]).select(*result.columns)


def scenario_demand_bands(spark: SparkSession, root: str) -> DataFrame:
    """Yearly demand bands over all weather and GDP scenarios, per area and nationally."""
    return SR.demand_bands(run_all_scenarios(spark, root).withColumnRenamed("granular_ds", "ds"))
