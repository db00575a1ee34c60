"""Hourly station weather, normals and daylight rolled up to daily area regressors.

A valid reading is on the hour with a temperature that is neither null nor the fault
code -99.9; repeated deliveries of a (station_id, date) are identical and count once.
Shuffles go by station and hour, or by area and day: by area alone, the national one would
land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.dates import SATURDAY, SUNDAY, ntz_micros

FAULT_TEMPERATURE = -99.9
NATIONAL_AREA = "GB"


def is_on_the_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts) == ts


def is_valid_reading() -> Column:
    t = F.col("temperature")
    return is_on_the_hour(F.col("date")) & t.isNotNull() & (t != F.lit(FAULT_TEMPERATURE))


def valid_readings(weather_obs: DataFrame) -> DataFrame:
    """Valid on-the-hour readings, one row per (station_id, date).

    Deliveries of a station-hour are exact copies, so removing repeated rows keeps one row
    per key; as a hash aggregate over fixed-width keys it combines map-side before the
    shuffle, unlike a keep-first aggregate over strings, which needs a sort.
    """
    return weather_obs.where(is_valid_reading()).select("station_id", "date", "area_code", "temperature", "hdd", "cdd").distinct()


def weather_hourly(weather_obs: DataFrame) -> DataFrame:
    """One row per (area_code, hour): station means; hdd/cdd over readings that have them."""
    return (
        valid_readings(weather_obs)
        .groupBy("area_code", F.col("date").alias("hour"))
        .agg(
            F.avg("temperature").alias("temperature"),
            F.avg("hdd").alias("hdd"),
            F.avg("cdd").alias("cdd"),
            F.count(F.lit(1)).alias("n_stations"),
        )
    )


def weather_daily(weather_obs: DataFrame) -> DataFrame:
    """Daily area weather: mean temperature, summed hdd and cdd; each area's last day dropped.

    The readings are brought together by area and day, so repeats, hours and days are all settled after
    one shuffle. The last day is found with a window over the area's days (a few thousand rows per area).
    """
    readings = weather_obs.where(is_valid_reading()).select(
        "area_code", F.to_date("date").alias("ds"), "station_id", "date", "temperature", "hdd", "cdd")
    hourly = readings.repartition("area_code", "ds").distinct().groupBy("area_code", "ds", "date").agg(
        *[F.avg(c).alias(c) for c in ("temperature", "hdd", "cdd")])
    daily = hourly.groupBy("area_code", "ds").agg(
        F.avg("temperature").alias("temperature"), F.sum("hdd").alias("hdd"), F.sum("cdd").alias("cdd"), F.count(F.lit(1)).alias("n_hours"))
    last = F.max("ds").over(Window.partitionBy("area_code"))
    return daily.withColumn("_last", last).where(F.col("ds") < F.col("_last")).select(
        "ds", "area_code", "temperature", "hdd", "cdd", "n_hours"
    )


def weather_normal_daily(weather_normals: DataFrame) -> DataFrame:
    """Daily normals per area; every day kept, the last included."""
    return weather_normals.groupBy(F.to_date("date").alias("ds"), "area_code").agg(
        F.avg("temperature").alias("temperature"),
        F.sum("hdd").alias("hdd"),
        F.sum("cdd").alias("cdd"),
    )


def weather_splice(weather_obs: DataFrame, weather_normals: DataFrame) -> DataFrame:
    """Observed days, then normals strictly after each area's last observed day."""
    obs = weather_daily(weather_obs).select(
        "ds", "area_code", "temperature", "hdd", "cdd", F.lit("observed").alias("source")
    )
    normal = weather_normal_daily(weather_normals).select(
        "ds", "area_code", "temperature", "hdd", "cdd", F.lit("normal").alias("source")
    )
    last_obs = F.max(F.when(F.col("source") == "observed", F.col("ds"))).over(Window.partitionBy("area_code"))
    keep = (F.col("source") == "observed") | F.col("_last_obs").isNull() | (F.col("ds") > F.col("_last_obs"))
    return (
        obs.unionByName(normal)
        .withColumn("_last_obs", last_obs)
        .where(keep)
        .select("ds", "area_code", "temperature", "hdd", "cdd", "source")
    )


def daylight_index(daylight: DataFrame) -> DataFrame:
    """Darkness index per (area, day): area minimum of raw readings minus the day's mean."""
    per_day = daylight.groupBy("area_code", F.col("date").alias("ds")).agg(
        F.avg("daylight_duration").alias("_mean"), F.min("daylight_duration").alias("_day_min")
    )
    area_min = F.min("_day_min").over(Window.partitionBy("area_code"))
    return per_day.select("ds", "area_code", (area_min - F.col("_mean")).alias("daylight_index"))


def weekend_columns(ds: Column, index: Column) -> list[Column]:
    """sat_reg / sun_reg: the index on that weekday (null if missing), else 0."""
    wd = F.weekday(ds)
    return [
        F.when(wd == SATURDAY, index).otherwise(F.lit(0.0)).alias("sat_reg"),
        F.when(wd == SUNDAY, index).otherwise(F.lit(0.0)).alias("sun_reg"),
    ]


def weekend_daylight(weather_obs: DataFrame, weather_normals: DataFrame, daylight: DataFrame) -> DataFrame:
    """Weekend daylight regressors on every spliced weather day of each area."""
    days = weather_splice(weather_obs, weather_normals).select("ds", "area_code")
    idx = daylight_index(daylight)
    return days.join(idx, ["ds", "area_code"], "left").select(
        "ds", "area_code", *weekend_columns(F.col("ds"), F.col("daylight_index"))
    )


def weather_area_map(demand_areas: DataFrame, spliced: DataFrame) -> DataFrame:
    """Each demand area's weather area: itself when it has spliced weather, else national."""
    return with_weather_area(demand_areas.select("area_code").distinct(), spliced)


def with_weather_area(df: DataFrame, spliced: DataFrame) -> DataFrame:
    """Add ``weather_area`` to rows keyed by ``area_code``: the area when it has weather, else national.

    The areas with weather are one row per area, a broadcast-sized side.
    """
    have = spliced.select(F.col("area_code").alias("_wa")).distinct()
    return df.join(F.broadcast(have), F.col("area_code") == F.col("_wa"), "left").withColumn(
        "weather_area", F.coalesce(F.col("_wa"), F.lit(NATIONAL_AREA))
    ).drop("_wa")


def area_weather_daily(demand_areas: DataFrame, weather_obs: DataFrame, weather_normals: DataFrame) -> DataFrame:
    """Spliced daily weather for every demand area (local, else national)."""
    spliced = weather_splice(weather_obs, weather_normals)
    amap = weather_area_map(demand_areas, spliced)
    return amap.join(spliced.withColumnRenamed("area_code", "weather_area"), "weather_area").select(
        "ds", "area_code", "weather_area", "temperature", "hdd", "cdd", "source"
    )


def weather_anomaly(weather_obs: DataFrame, weather_normals: DataFrame) -> DataFrame:
    obs = weather_daily(weather_obs)
    nrm = weather_normal_daily(weather_normals)
    j = obs.alias("o").join(nrm.alias("n"), ["ds", "area_code"])
    return j.select(
        "ds", "area_code",
        (F.col("o.temperature") - F.col("n.temperature")).alias("temp_anomaly"),
        (F.col("o.hdd") - F.col("n.hdd")).alias("hdd_anomaly"),
        (F.col("o.cdd") - F.col("n.cdd")).alias("cdd_anomaly"),
    )


def station_coverage(weather_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid hourly readings of each station against the hours between its first and last."""
    v = valid_readings(weather_obs).groupBy("station_id").agg(
        F.min("date").alias("first_hour"),
        F.max("date").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    j = stations.select("station_id", "area_code").join(v, "station_id", "left")
    expected = F.coalesce(
        ((ntz_micros("last_hour") - ntz_micros("first_hour")) / F.lit(3_600_000_000)).cast("long") + 1,
        F.lit(0).cast("long"),
    )
    return j.select(
        "station_id", "area_code", "first_hour", "last_hour",
        F.coalesce("n_hours", F.lit(0).cast("long")).alias("n_hours"),
        expected.alias("expected_hours"),
        F.try_divide(F.col("n_hours").cast("double"), expected.cast("double")).alias("coverage"),
    )


def station_hours_approx(weather_obs: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Approximate distinct station-hours per area and month (HyperLogLog++), exact stations.

    ``rsd`` 0.008 keeps the 95% error (about 2 standard errors) under 2%. Stations are counted apart:
    beside an exact distinct count there would be a sketch per station and month, not per area and month.
    """
    t = F.col("temperature")
    ok = is_on_the_hour(F.col("date")) & t.isNotNull() & (t != F.lit(FAULT_TEMPERATURE))
    valid = weather_obs.where(ok).select("area_code", F.trunc(F.to_date("date"), "month").alias("month"), "station_id", "date")
    hours = valid.groupBy("area_code", "month").agg(F.approx_count_distinct(F.struct("station_id", "date"), rsd).alias("station_hours"))
    stations = valid.select("area_code", "month", "station_id").distinct().groupBy("area_code", "month").agg(
        F.count("station_id").alias("n_stations"))
    same = F.col("h.area_code").eqNullSafe(F.col("s.area_code")) & F.col("h.month").eqNullSafe(F.col("s.month"))
    return hours.alias("h").join(stations.alias("s"), same).select("h.area_code", "h.month", "station_hours", "n_stations")


VALID_READINGS_SQL = """
SELECT station_id, date, any_value(area_code) AS area_code, any_value(temperature) AS temperature,
       any_value(hdd) AS hdd, any_value(cdd) AS cdd
FROM weather_obs
WHERE date_trunc('hour', date) = date AND temperature IS NOT NULL AND temperature <> -99.9
GROUP BY station_id, date
"""

WEATHER_HOURLY_SQL = f"""
SELECT area_code, date AS hour, avg(temperature) AS temperature, avg(hdd) AS hdd, avg(cdd) AS cdd,
       CAST(count(*) AS BIGINT) AS n_stations
FROM ({VALID_READINGS_SQL}) GROUP BY ALL
"""

WEATHER_DAILY_SQL = f"""
WITH d AS (
  SELECT CAST(hour AS DATE) AS ds, area_code, avg(temperature) AS temperature,
         sum(hdd) AS hdd, sum(cdd) AS cdd, CAST(count(*) AS BIGINT) AS n_hours
  FROM ({WEATHER_HOURLY_SQL}) GROUP BY ALL
)
SELECT ds, area_code, temperature, hdd, cdd, n_hours FROM d
WHERE ds < (SELECT max(ds) FROM d AS d2 WHERE d2.area_code = d.area_code)
"""

WEATHER_NORMAL_DAILY_SQL = """
SELECT CAST(date AS DATE) AS ds, area_code, avg(temperature) AS temperature, sum(hdd) AS hdd, sum(cdd) AS cdd
FROM weather_normals GROUP BY ALL
"""

WEATHER_SPLICE_SQL = f"""
WITH o AS (SELECT ds, area_code, temperature, hdd, cdd FROM ({WEATHER_DAILY_SQL})),
     n AS ({WEATHER_NORMAL_DAILY_SQL}),
     l AS (SELECT area_code, max(ds) AS last_obs FROM o GROUP BY 1)
SELECT ds, area_code, temperature, hdd, cdd, 'observed' AS source FROM o
UNION ALL
SELECT n.ds, n.area_code, n.temperature, n.hdd, n.cdd, 'normal' AS source
FROM n LEFT JOIN l USING (area_code) WHERE l.last_obs IS NULL OR n.ds > l.last_obs
"""

DAYLIGHT_INDEX_SQL = """
SELECT date AS ds, area_code,
       (SELECT min(daylight_duration) FROM daylight d2 WHERE d2.area_code = d.area_code)
         - avg(daylight_duration) AS daylight_index
FROM daylight d GROUP BY date, area_code
"""

WEEKEND_DAYLIGHT_SQL = f"""
SELECT s.ds, s.area_code,
       CASE WHEN isodow(s.ds) = 6 THEN i.daylight_index ELSE 0.0 END AS sat_reg,
       CASE WHEN isodow(s.ds) = 7 THEN i.daylight_index ELSE 0.0 END AS sun_reg
FROM ({WEATHER_SPLICE_SQL}) s LEFT JOIN ({DAYLIGHT_INDEX_SQL}) i USING (ds, area_code)
"""

AREA_WEATHER_DAILY_SQL = f"""
WITH s AS ({WEATHER_SPLICE_SQL}),
     a AS (SELECT DISTINCT area_code FROM area_demand
           WHERE lower(trim(sector)) IN ('domestic', 'non-domestic')
             AND consumption_gwh IS NOT NULL AND NOT isnan(consumption_gwh) AND consumption_gwh >= 0),
     m AS (SELECT a.area_code,
                  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.area_code = a.area_code)
                       THEN a.area_code ELSE 'GB' END AS weather_area FROM a)
SELECT s.ds, m.area_code, m.weather_area, s.temperature, s.hdd, s.cdd, s.source
FROM m JOIN s ON s.area_code = m.weather_area
"""

WEATHER_ANOMALY_SQL = f"""
SELECT o.ds, o.area_code, o.temperature - n.temperature AS temp_anomaly,
       o.hdd - n.hdd AS hdd_anomaly, o.cdd - n.cdd AS cdd_anomaly
FROM ({WEATHER_DAILY_SQL}) o JOIN ({WEATHER_NORMAL_DAILY_SQL}) n USING (ds, area_code)
"""

STATION_COVERAGE_SQL = f"""
WITH v AS (
  SELECT station_id, min(date) AS first_hour, max(date) AS last_hour, CAST(count(*) AS BIGINT) AS n_hours
  FROM ({VALID_READINGS_SQL}) GROUP BY 1
)
SELECT s.station_id, s.area_code, v.first_hour, v.last_hour, coalesce(v.n_hours, 0) AS n_hours,
       CAST(coalesce((epoch_us(v.last_hour) - epoch_us(v.first_hour)) // 3600000000 + 1, 0) AS BIGINT) AS expected_hours,
       v.n_hours / ((epoch_us(v.last_hour) - epoch_us(v.first_hour)) // 3600000000 + 1) AS coverage
FROM stations s LEFT JOIN v USING (station_id)
"""
