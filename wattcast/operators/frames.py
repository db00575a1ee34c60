"""Date spines and the training and future frames of both grains.

Series are identified by ``SERIES_KEYS`` (area_code, sector). Spines are generated per
series with ``explode(sequence())`` so they partition with the series; calendar and
macro tables join by broadcast because their size is bounded by the calendar span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.dates import business_days as business_days_expr
from wattcast.functions.dates import day_sequence
from wattcast.operators.calendars import (
    FLAG_COLUMNS,
    MONTH_COLUMNS,
    REGIME_COLUMNS,
    month_dummy_columns,
    outlier_flag_columns,
    regime_columns,
)
from wattcast.session import materialize
from wattcast.sources import weather as W
from wattcast.sources.demand import DEMAND_DAILY_SQL, DEMAND_MONTHLY_SQL
from wattcast.sources.macro import GDP_MONTHLY_SQL, POPULATION_MONTHLY_SQL, PRICE_CAP_MONTHLY_SQL
from wattcast.sources.macro import gdp_monthly, population_monthly, price_cap_monthly
from wattcast.sources.weather import DAYLIGHT_INDEX_SQL, WEATHER_SPLICE_SQL

SERIES_KEYS = ["area_code", "sector"]
DAILY_HORIZON_DAYS = 30
MONTHLY_HORIZON_DAYS = 365
SECTORS = ("Domestic", "Non-domestic")
MACRO_FIRST = dt.date(2015, 1, 1)
MACRO_LAST = dt.date(2031, 3, 1)
WEATHER_REGRESSORS = ["temperature", "hdd", "cdd", "sat_reg", "sun_reg"]
MACRO_COLUMNS = ["gdp", "energy_cap", "population"]
MONTHLY_COLUMNS = MACRO_COLUMNS + FLAG_COLUMNS + MONTH_COLUMNS + ["is_leap", "weekdays"]
# Regressors each sector's monthly model uses.
MONTHLY_REGRESSORS = {
    "Non-domestic": ["gdp", "abnormal", "covid_1", "covid_2", "covid_3"] + MONTH_COLUMNS + ["is_leap", "weekdays"],
    "Domestic": ["energy_cap", "population", "covid_1", "covid_2", "covid_3", "covid_4", "covid_5"]
    + MONTH_COLUMNS + ["is_leap", "weekdays"],
}


def daily_spine(series: DataFrame, horizon_days: int = DAILY_HORIZON_DAYS, keys=SERIES_KEYS) -> DataFrame:
    """Every day from each series' first ds to its last ds + horizon."""
    b = series.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    return b.select(
        F.lit("D").alias("grain"), *keys,
        F.explode(day_sequence(F.col("_lo"), F.date_add("_hi", horizon_days))).alias("ds"),
        F.col("_hi").alias("_hi"),
    ).select("grain", *keys, "ds", (F.col("ds") <= F.col("_hi")).alias("is_history"))


def monthly_spine(series: DataFrame, horizon_days: int = MONTHLY_HORIZON_DAYS, keys=SERIES_KEYS) -> DataFrame:
    """Month starts from each series' first month to the last start not after last + horizon."""
    b = series.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    seq = F.sequence(
        F.trunc("_lo", "month"), F.trunc(F.date_add("_hi", horizon_days), "month"), F.expr("interval 1 month")
    )
    return b.select(F.lit("M").alias("grain"), *keys, F.explode(seq).alias("ds"), "_hi").select(
        "grain", *keys, "ds", (F.col("ds") <= F.col("_hi")).alias("is_history")
    )


def date_spine(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    return daily_spine(daily).unionByName(monthly_spine(monthly))


def monthly_regressors(
    spark: SparkSession,
    gdp_packed: DataFrame,
    price_cap: DataFrame,
    population_yearly: DataFrame,
    first: dt.date = MACRO_FIRST,
    last: dt.date = MACRO_LAST,
) -> DataFrame:
    """Sector x month spine with macro regressors, outlier flags, dummies and weekdays."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("ds")
    )
    sectors = spark.createDataFrame([(s,) for s in SECTORS], "sector string")
    grid = sectors.crossJoin(months)
    gdp = gdp_monthly(gdp_packed).withColumn("sector", F.lit("Non-domestic"))
    cap = price_cap_monthly(price_cap).withColumn("sector", F.lit("Domestic"))
    pop = population_monthly(population_yearly).withColumn("sector", F.lit("Domestic"))
    j = (
        grid.join(F.broadcast(gdp), ["sector", "ds"], "left")
        .join(F.broadcast(cap), ["sector", "ds"], "left")
        .join(F.broadcast(pop), ["sector", "ds"], "left")
    )
    ds, sector = F.col("ds"), F.col("sector")
    return j.select(
        "ds", "sector", "gdp", "energy_cap", "population",
        *outlier_flag_columns(ds, sector),
        *month_dummy_columns(ds),
        business_days_expr(ds).alias("weekdays"),
    )


def training_frame_monthly(monthly: DataFrame, regressors: DataFrame, with_days: bool = False) -> DataFrame:
    """Monthly demand left-joined with its sector's regressors; the fit also wants the days that y covers."""
    columns = ["ds", "area_code", "sector", "y", *(["n_days"] if with_days else [])]
    return monthly.select(*columns).join(F.broadcast(regressors), ["sector", "ds"], "left").select(*columns, *MONTHLY_COLUMNS)


def future_frame_monthly(monthly: DataFrame, regressors: DataFrame, horizon_days: int = MONTHLY_HORIZON_DAYS) -> DataFrame:
    spine = monthly_spine(monthly, horizon_days)
    return spine.join(F.broadcast(regressors), ["sector", "ds"], "left").select(
        "ds", "area_code", "sector", *MONTHLY_COLUMNS
    )


def weather_features(weather_obs: DataFrame, weather_normals: DataFrame, daylight: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spliced daily weather with weekend daylight per weather area, and the spliced table itself.

    The spliced weather is small (area x day) and read by two branches, so it is written
    once and the large readings table is scanned once.
    """
    spliced = materialize(W.weather_splice(weather_obs, weather_normals))
    idx = W.daylight_index(daylight).withColumnRenamed("area_code", "weather_area")
    feats = spliced.withColumnRenamed("area_code", "weather_area").join(idx, ["weather_area", "ds"], "left").select(
        "weather_area", "ds", "temperature", "hdd", "cdd", "source",
        *W.weekend_columns(F.col("ds"), F.col("daylight_index")),
    )
    return feats, spliced


def training_frame_daily(
    demand: DataFrame, weather_obs: DataFrame, weather_normals: DataFrame, daylight: DataFrame,
    with_regimes: bool = True,
) -> DataFrame:
    """Daily demand inner-joined with observed weather of its area, weekend daylight, regimes."""
    return training_rows(demand, weather_features(weather_obs, weather_normals, daylight), with_regimes)


def training_rows(demand: DataFrame, weather: tuple[DataFrame, DataFrame], with_regimes: bool = True) -> DataFrame:
    feats, spliced = weather
    rows = W.with_weather_area(demand.select("ds", "area_code", "sector", "y"), spliced)
    j = rows.join(feats.where(F.col("source") == "observed"), ["weather_area", "ds"])
    extra = regime_columns(F.col("ds")) if with_regimes else []
    return j.select("ds", "area_code", "sector", "y", *WEATHER_REGRESSORS, *extra)


def future_frame_daily(
    demand: DataFrame, weather_obs: DataFrame, weather_normals: DataFrame, daylight: DataFrame,
    horizon_days: int = DAILY_HORIZON_DAYS, with_regimes: bool = True,
) -> DataFrame:
    """Daily spine over history and horizon with spliced weather, weekend daylight, regimes."""
    return future_rows(demand, weather_features(weather_obs, weather_normals, daylight), horizon_days, with_regimes)


def future_rows(
    demand: DataFrame, weather: tuple[DataFrame, DataFrame], horizon_days: int = DAILY_HORIZON_DAYS, with_regimes: bool = True
) -> DataFrame:
    feats, spliced = weather
    spine = W.with_weather_area(daily_spine(demand, horizon_days).select("ds", "area_code", "sector"), spliced)
    j = spine.join(feats.drop("source"), ["weather_area", "ds"], "left")
    extra = regime_columns(F.col("ds")) if with_regimes else []
    return j.select("ds", "area_code", "sector", *WEATHER_REGRESSORS, *extra)


def daily_frames(
    demand: DataFrame, weather_obs: DataFrame, weather_normals: DataFrame, daylight: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The daily training and future frames over one cleaned demand table and one weather table.

    Both inputs are written once, so a job that fits and predicts scans the raw tables once.
    """
    demand = materialize(demand.select("ds", "area_code", "sector", "y"))
    weather = weather_features(weather_obs, weather_normals, daylight)
    return training_rows(demand, weather), future_rows(demand, weather)


# DuckDB statements over the raw tables stating what the frames above return.


_REGIME_FLAGS_OF_DS = """
  ds >= DATE '2020-03-21' AND ds < DATE '2021-03-21' AS weekly_covid_addition,
  ds >= DATE '2020-03-21' AND ds < DATE '2022-02-20' AS yearly_covid_addition,
  ds >= DATE '2021-03-21' AND ds < DATE '2022-02-20' AS weekly_post_covid_addition,
  ds >= DATE '2022-02-20' AS weekly_new_normal,
  ds >= DATE '2022-02-20' AS yearly_post_covid_addition"""

MONTHLY_REGRESSORS_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2031-03-01', INTERVAL 1 MONTH)) AS DATE) AS ds
), g AS (SELECT s.sector, m.ds FROM (VALUES ('Domestic'), ('Non-domestic')) s(sector) CROSS JOIN months m),
gdp AS ({GDP_MONTHLY_SQL}), cap AS ({PRICE_CAP_MONTHLY_SQL}), pop AS ({POPULATION_MONTHLY_SQL}),
j AS (
  SELECT g.ds, g.sector, gdp.gdp, cap.energy_cap, pop.population, strftime(g.ds, '%Y-%m') AS ym
  FROM g
  LEFT JOIN gdp ON gdp.ds = g.ds AND g.sector = 'Non-domestic'
  LEFT JOIN cap ON cap.ds = g.ds AND g.sector = 'Domestic'
  LEFT JOIN pop ON pop.ds = g.ds AND g.sector = 'Domestic'
)
SELECT ds, sector, gdp, energy_cap, population,
  CAST(sector = 'Non-domestic' AND ym IN ('2016-01', '2019-09') AS BIGINT) AS abnormal,
  CAST((sector = 'Non-domestic' AND ym IN ('2021-03', '2021-04'))
       OR (sector = 'Domestic' AND ym BETWEEN '2020-03' AND '2020-05') AS BIGINT) AS covid_1,
  CAST((sector = 'Non-domestic' AND ym IN ('2020-09', '2020-10', '2021-12'))
       OR (sector = 'Domestic' AND ym BETWEEN '2020-06' AND '2020-08') AS BIGINT) AS covid_2,
  CAST((sector = 'Non-domestic' AND ym IN ('2020-12', '2021-11'))
       OR (sector = 'Domestic' AND ym BETWEEN '2020-09' AND '2020-11') AS BIGINT) AS covid_3,
  CAST(sector = 'Domestic' AND ym BETWEEN '2020-12' AND '2021-07' AS BIGINT) AS covid_4,
  CAST(sector = 'Domestic' AND ym BETWEEN '2021-08' AND '2021-09' AS BIGINT) AS covid_5,
  CAST(month(ds) = 1 AS BIGINT) AS is_jan, CAST(month(ds) = 2 AS BIGINT) AS is_feb,
  CAST(month(ds) = 3 AS BIGINT) AS is_mar, CAST(month(ds) = 4 AS BIGINT) AS is_apr,
  CAST(month(ds) = 5 AS BIGINT) AS is_may, CAST(month(ds) = 6 AS BIGINT) AS is_jun,
  CAST(month(ds) = 7 AS BIGINT) AS is_jul, CAST(month(ds) = 8 AS BIGINT) AS is_aug,
  CAST(month(ds) = 9 AS BIGINT) AS is_sep, CAST(month(ds) = 10 AS BIGINT) AS is_oct,
  CAST(month(ds) = 11 AS BIGINT) AS is_nov, CAST(month(ds) = 12 AS BIGINT) AS is_dec,
  CAST(month(ds) = 2 AND day(last_day(ds)) = 29 AS BIGINT) AS is_leap,
  CAST((SELECT count(*) FROM generate_series(ds, last_day(ds), INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5) AS BIGINT)
    AS weekdays
FROM j
"""

_MONTHLY_COLS = """gdp, energy_cap, population, abnormal, covid_1, covid_2, covid_3, covid_4, covid_5,
  is_jan, is_feb, is_mar, is_apr, is_may, is_jun, is_jul, is_aug, is_sep, is_oct, is_nov, is_dec, is_leap, weekdays"""

MONTHLY_FEATURE_BUILD_SQL = f"""
SELECT d.ds, d.area_code, d.sector, d.y, {_MONTHLY_COLS}
FROM ({DEMAND_MONTHLY_SQL}) d LEFT JOIN ({MONTHLY_REGRESSORS_SQL}) r USING (sector, ds)
"""

_MONTHLY_SPINE_SQL = f"""
SELECT area_code, sector, CAST(unnest(generate_series(date_trunc('month', min(ds)),
       date_trunc('month', max(ds) + INTERVAL 365 DAY), INTERVAL 1 MONTH)) AS DATE) AS ds, max(ds) AS last_ds
FROM ({DEMAND_MONTHLY_SQL}) GROUP BY area_code, sector
"""

FUTURE_FRAME_MONTHLY_SQL = f"""
SELECT s.ds, s.area_code, s.sector, {_MONTHLY_COLS}
FROM ({_MONTHLY_SPINE_SQL}) s LEFT JOIN ({MONTHLY_REGRESSORS_SQL}) r USING (sector, ds)
"""

_DAILY_SPINE_SQL = f"""
SELECT area_code, sector, CAST(unnest(generate_series(min(ds), max(ds) + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS DATE) AS ds,
       max(ds) AS last_ds
FROM ({DEMAND_DAILY_SQL}) GROUP BY area_code, sector
"""

DATE_SPINE_SQL = f"""
SELECT 'D' AS grain, area_code, sector, ds, ds <= last_ds AS is_history FROM ({_DAILY_SPINE_SQL})
UNION ALL
SELECT 'M' AS grain, area_code, sector, ds, ds <= last_ds AS is_history FROM ({_MONTHLY_SPINE_SQL})
"""

_AREA_FEATURES_SQL = f"""
WITH dd AS ({DEMAND_DAILY_SQL}), s AS ({WEATHER_SPLICE_SQL}), i AS ({DAYLIGHT_INDEX_SQL}),
m AS (
  SELECT a.area_code, CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.area_code = a.area_code)
                           THEN a.area_code ELSE 'GB' END AS weather_area
  FROM (SELECT DISTINCT area_code FROM dd) a
)
SELECT m.area_code, s.ds, s.source, s.temperature, s.hdd, s.cdd,
       CASE WHEN isodow(s.ds) = 6 THEN i.daylight_index ELSE 0.0 END AS sat_reg,
       CASE WHEN isodow(s.ds) = 7 THEN i.daylight_index ELSE 0.0 END AS sun_reg
FROM m JOIN s ON s.area_code = m.weather_area
LEFT JOIN i ON i.area_code = m.weather_area AND i.ds = s.ds
"""

DAILY_FEATURE_BUILD_SQL = f"""
SELECT d.ds, d.area_code, d.sector, d.y, f.temperature, f.hdd, f.cdd, f.sat_reg, f.sun_reg, {_REGIME_FLAGS_OF_DS.replace('ds ', 'd.ds ')}
FROM ({DEMAND_DAILY_SQL}) d JOIN ({_AREA_FEATURES_SQL}) f
  ON f.area_code = d.area_code AND f.ds = d.ds AND f.source = 'observed'
"""

FUTURE_FRAME_DAILY_SQL = f"""
SELECT s.ds, s.area_code, s.sector, f.temperature, f.hdd, f.cdd, f.sat_reg, f.sun_reg, {_REGIME_FLAGS_OF_DS.replace('ds ', 's.ds ')}
FROM ({_DAILY_SPINE_SQL}) s LEFT JOIN ({_AREA_FEATURES_SQL}) f ON f.area_code = s.area_code AND f.ds = s.ds
"""
