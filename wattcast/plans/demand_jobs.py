"""Demand series and demand analytics over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators import analytics as A
from wattcast.sources import demand as D
from wattcast.sources.tables import read_table


def demand_daily(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_daily(read_table(spark, root, "area_demand"))


def demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_monthly(read_table(spark, root, "settled_demand"))


def national_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return D.national_daily_demand(read_table(spark, root, "area_demand"))


def demand_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_quarantine(read_table(spark, root, "area_demand"))


def demand_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_revision_audit(read_table(spark, root, "area_demand"))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return D.arrival_lag_profile(read_table(spark, root, "area_demand"))


def settlement_gap(spark: SparkSession, root: str) -> DataFrame:
    return D.settlement_gap(read_table(spark, root, "area_demand"), read_table(spark, root, "settled_demand"))


def annual_demand_growth(spark: SparkSession, root: str) -> DataFrame:
    return A.annual_demand_growth(demand_monthly(spark, root))


def top_demand_areas(spark: SparkSession, root: str) -> DataFrame:
    return A.top_demand_areas(demand_monthly(spark, root))


def peak_demand_days(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_demand_days(demand_daily(spark, root))


def event_impact(spark: SparkSession, root: str) -> DataFrame:
    return A.event_impact(national_daily_demand(spark, root), read_table(spark, root, "event_calendar"))


def demand_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.demand_quantiles_approx(demand_daily(spark, root))


_MONTHLY = D.DEMAND_MONTHLY_SQL
_DAILY = D.DEMAND_DAILY_SQL
_TOTALS = A.ANNUAL_TOTALS_SQL_TEMPLATE.format(monthly=_MONTHLY)

ANNUAL_DEMAND_GROWTH_SQL = f"""
WITH t AS ({_TOTALS})
SELECT t.area_code, t.sector, t.year, t.total, t.n_days, p.total AS prev_total,
       CASE WHEN p.total <> 0 THEN t.total / p.total - 1 END AS growth
FROM t LEFT JOIN t p ON p.area_code = t.area_code AND p.sector = t.sector AND p.year = t.year - 1
"""

TOP_DEMAND_AREAS_SQL = f"""
SELECT sector, year, rank, area_code, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sector, year ORDER BY total DESC, area_code) AS INTEGER) AS rank
  FROM ({_TOTALS})
) WHERE rank <= 10
"""

PEAK_DEMAND_DAYS_SQL = f"""
SELECT area_code, sector, rank, ds, y FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_code, sector ORDER BY y DESC, ds) AS INTEGER) AS rank
  FROM ({_DAILY})
) WHERE rank <= 5
"""

EVENT_IMPACT_SQL = f"""
WITH ev AS (
  SELECT DISTINCT translate(lower(holiday), ' /''.()[]', '__') AS holiday, ds, lower_window, upper_window
  FROM event_calendar
), nat AS (SELECT ds AS day, sector, sum(y) AS y FROM ({_DAILY}) GROUP BY ALL),
ins AS (
  SELECT ev.holiday, ev.ds, nat.sector, avg(nat.y) AS event_mean, CAST(count(*) AS BIGINT) AS n_event_days
  FROM ev JOIN nat ON nat.day BETWEEN ev.ds + CAST(ev.lower_window AS INTEGER) AND ev.ds + CAST(ev.upper_window AS INTEGER)
  GROUP BY ALL
), bas AS (
  SELECT ev.holiday, ev.ds, nat.sector, avg(nat.y) AS base_mean
  FROM ev JOIN nat ON nat.day BETWEEN ev.ds + CAST(ev.lower_window AS INTEGER) - 28
                                  AND ev.ds + CAST(ev.lower_window AS INTEGER) - 1
  GROUP BY ALL
)
SELECT ins.holiday, ins.ds, ins.sector, event_mean, base_mean, event_mean / base_mean AS ratio, n_event_days
FROM ins LEFT JOIN bas USING (holiday, ds, sector)
"""
