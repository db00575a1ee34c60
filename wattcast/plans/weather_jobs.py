"""Weather regressors and weather analytics over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators import regressions as R
from wattcast.sources import demand as D
from wattcast.sources import weather as W
from wattcast.sources.tables import read_table


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return W.weather_daily(read_table(spark, root, "weather_obs"))


def weather_normal_daily(spark: SparkSession, root: str) -> DataFrame:
    return W.weather_normal_daily(read_table(spark, root, "weather_normals"))


def weather_splice(spark: SparkSession, root: str) -> DataFrame:
    return W.weather_splice(read_table(spark, root, "weather_obs"), read_table(spark, root, "weather_normals"))


def daylight_index(spark: SparkSession, root: str) -> DataFrame:
    return W.daylight_index(read_table(spark, root, "daylight"))


def weekend_daylight(spark: SparkSession, root: str) -> DataFrame:
    return W.weekend_daylight(
        read_table(spark, root, "weather_obs"), read_table(spark, root, "weather_normals"),
        read_table(spark, root, "daylight"),
    )


def area_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    demand = D.demand_daily(read_table(spark, root, "area_demand"))
    return W.area_weather_daily(
        demand, read_table(spark, root, "weather_obs"), read_table(spark, root, "weather_normals")
    )


def weather_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return W.weather_anomaly(read_table(spark, root, "weather_obs"), read_table(spark, root, "weather_normals"))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return W.station_coverage(read_table(spark, root, "weather_obs"), read_table(spark, root, "stations"))


def station_hours_approx(spark: SparkSession, root: str) -> DataFrame:
    return W.station_hours_approx(read_table(spark, root, "weather_obs"))


def hdd_from_temperature(spark: SparkSession, root: str) -> DataFrame:
    return R.hdd_from_temperature(weather_daily(spark, root))


def cdd_from_temperature(spark: SparkSession, root: str) -> DataFrame:
    return R.cdd_from_temperature(weather_daily(spark, root))


def demand_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    from wattcast.operators import analytics as A
    from wattcast.plans import calendar_jobs

    return A.demand_weather_sensitivity(calendar_jobs.training_frame_daily(spark, root))
