"""Demand and weather analytics over the cleaned series.

Top-k reports use ``row_number`` over a partitioned window followed by a rank filter,
which Spark plans as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.operators.calendars import normalized_events


def annual_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("area_code", "sector", F.year("ds").alias("year")).agg(
        F.sum("y").alias("total"), F.sum("n_days").cast("long").alias("n_days")
    )


def annual_demand_growth(monthly: DataFrame) -> DataFrame:
    """Yearly settled totals per series and the change on the year before."""
    cur = annual_totals(monthly)
    prev = cur.select(
        "area_code", "sector", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total")
    )
    j = cur.join(prev, ["area_code", "sector", "year"], "left")
    growth = F.try_divide(F.col("total"), F.when(F.col("prev_total") != 0, F.col("prev_total"))) - 1
    return j.select("area_code", "sector", "year", "total", "n_days", "prev_total", growth.alias("growth"))


def top_demand_areas(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with the highest yearly settled demand per sector and year."""
    t = annual_totals(monthly)
    w = Window.partitionBy("sector", "year").orderBy(F.col("total").desc(), F.col("area_code").asc())
    return (
        t.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sector", "year", "rank", "area_code", "total")
    )


def peak_demand_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-demand days of each series (ties to the earlier day)."""
    w = Window.partitionBy("area_code", "sector").orderBy(F.col("y").desc(), F.col("ds").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("area_code", "sector", "rank", "ds", "y")
    )


def event_impact(national: DataFrame, event_calendar: DataFrame, base_days: int = 28) -> DataFrame:
    """National demand on each event's window against the ``base_days`` before it."""
    ev = normalized_events(event_calendar).distinct()
    start = F.date_add("ds", F.col("lower_window").cast("int"))
    inside = ev.select(
        "holiday", F.col("ds").alias("event_ds"),
        F.explode(F.sequence(start, F.date_add("ds", F.col("upper_window").cast("int")))).alias("day"),
    )
    before = ev.select(
        "holiday", F.col("ds").alias("event_ds"),
        F.explode(F.sequence(F.date_sub(start, base_days), F.date_sub(start, 1))).alias("day"),
    )
    nat = national.select(F.col("ds").alias("day"), "sector", "y")
    ev_stats = inside.join(nat, "day").groupBy("holiday", "event_ds", "sector").agg(
        F.avg("y").alias("event_mean"), F.count(F.lit(1)).alias("n_event_days")
    )
    base_stats = before.join(nat, "day").groupBy("holiday", "event_ds", "sector").agg(
        F.avg("y").alias("base_mean")
    )
    j = ev_stats.join(base_stats, ["holiday", "event_ds", "sector"], "left")
    return j.select(
        "holiday", F.col("event_ds").alias("ds"), "sector", "event_mean", "base_mean",
        F.try_divide(F.col("event_mean"), F.col("base_mean")).alias("ratio"), "n_event_days",
    )


def demand_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per series (rank error about n/accuracy)."""
    q = F.percentile_approx("y", [0.1, 0.5, 0.9], accuracy)
    return daily.groupBy("area_code", "sector").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "area_code", "sector",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"), "n",
    )


def demand_weather_sensitivity(training: DataFrame) -> DataFrame:
    """Least-squares slope of daily demand on heating degree days per series."""
    rows = training.where(F.col("y").isNotNull() & F.col("hdd").isNotNull())
    g = rows.groupBy("area_code", "sector").agg(
        F.covar_pop("hdd", "y").alias("_cxy"),
        F.var_pop("hdd").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("hdd").alias("_mx"),
        F.avg("y").alias("_my"),
        F.count_distinct("hdd").alias("_nx"),
        F.count(F.lit(1)).alias("n"),
    )
    ok = F.col("_nx") >= 2
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select(
        "area_code", "sector", slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"), "n",
    )


ANNUAL_TOTALS_SQL_TEMPLATE = """
SELECT area_code, sector, CAST(year(ds) AS INTEGER) AS year, sum(y) AS total, CAST(sum(n_days) AS BIGINT) AS n_days
FROM ({monthly}) GROUP BY ALL
"""


def demand_weather_sensitivity_sql(daily_frame_sql: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({daily_frame_sql}) WHERE y IS NOT NULL AND hdd IS NOT NULL),
g AS (SELECT area_code, sector, regr_slope(y, hdd) AS slope, regr_intercept(y, hdd) AS intercept,
             regr_r2(y, hdd) AS r2, count(DISTINCT hdd) AS nx, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY ALL)
SELECT area_code, sector, CASE WHEN nx >= 2 THEN slope END AS slope, CASE WHEN nx >= 2 THEN intercept END AS intercept,
       CASE WHEN nx >= 2 THEN r2 END AS r2, n FROM g
"""
