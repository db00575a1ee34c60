"""Calendar, macro and holiday tables over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import calendars as C
from wattcast.operators import frames as FR
from wattcast.operators import public_holidays as PH
from wattcast.sources import demand as D
from wattcast.sources import macro as M
from wattcast.sources.tables import read_table


def gdp_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.gdp_monthly(read_table(spark, root, "gdp_packed"))


def price_cap_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.price_cap_monthly(read_table(spark, root, "price_cap"))


def population_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.population_monthly(read_table(spark, root, "population_yearly"))


def month_dummies(spark: SparkSession, root: str) -> DataFrame:
    return C.month_dummies(read_table(spark, root, "price_cap"))


def business_days(spark: SparkSession, root: str) -> DataFrame:
    return C.business_days(read_table(spark, root, "price_cap"))


def outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.outlier_flags(D.demand_monthly(read_table(spark, root, "settled_demand")))


def regime_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.regime_flags(read_table(spark, root, "daylight"))


def festive_days(spark: SparkSession, root: str) -> DataFrame:
    """The festive part of the calendar job over the delivered event calendar."""
    cal = C.holiday_calendar(read_table(spark, root, "event_calendar"), with_source=True)
    return cal.where(F.col("source") == "festive").drop("source")


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_names(read_table(spark, root, "event_calendar"))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return C.holiday_calendar(read_table(spark, root, "event_calendar"))


def holiday_names(spark: SparkSession, root: str) -> DataFrame:
    return C.holiday_names(holiday_calendar(spark, root))


def festive_groups(spark: SparkSession, root: str) -> DataFrame:
    return C.festive_groups(holiday_calendar(spark, root))


def holidays_by_date(spark: SparkSession, root: str) -> DataFrame:
    return C.holidays_by_date(holiday_calendar(spark, root))


def event_days(spark: SparkSession, root: str) -> DataFrame:
    return C.event_days(holiday_calendar(spark, root))


def bank_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Public holidays over the years the demand history spans, and the year after it."""
    demand = D.demand_daily(read_table(spark, root, "area_demand"))
    span = demand.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    years = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.year("lo"), F.year("hi") + 1)).alias("year")
    )
    return PH.public_holidays(years)


def monthly_regressors(spark: SparkSession, root: str) -> DataFrame:
    return FR.monthly_regressors(
        spark, read_table(spark, root, "gdp_packed"), read_table(spark, root, "price_cap"),
        read_table(spark, root, "population_yearly"),
    )


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return FR.date_spine(
        D.demand_daily(read_table(spark, root, "area_demand")),
        D.demand_monthly(read_table(spark, root, "settled_demand")),
    )


def future_frame_monthly(spark: SparkSession, root: str) -> DataFrame:
    return FR.future_frame_monthly(
        D.demand_monthly(read_table(spark, root, "settled_demand")), monthly_regressors(spark, root)
    )


def training_frame_monthly(spark: SparkSession, root: str, with_days: bool = False) -> DataFrame:
    return FR.training_frame_monthly(
        D.demand_monthly(read_table(spark, root, "settled_demand")), monthly_regressors(spark, root), with_days
    )


def training_frame_daily(spark: SparkSession, root: str) -> DataFrame:
    return FR.training_frame_daily(
        D.demand_daily(read_table(spark, root, "area_demand")), read_table(spark, root, "weather_obs"),
        read_table(spark, root, "weather_normals"), read_table(spark, root, "daylight"),
    )


def future_frame_daily(spark: SparkSession, root: str) -> DataFrame:
    return FR.future_frame_daily(
        D.demand_daily(read_table(spark, root, "area_demand")), read_table(spark, root, "weather_obs"),
        read_table(spark, root, "weather_normals"), read_table(spark, root, "daylight"),
    )


def daily_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Training and future frame of one daily job; the raw tables are scanned once for both."""
    return FR.daily_frames(
        D.demand_daily(read_table(spark, root, "area_demand")), read_table(spark, root, "weather_obs"),
        read_table(spark, root, "weather_normals"), read_table(spark, root, "daylight"),
    )
