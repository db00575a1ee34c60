"""Metered and settled demand: validation, current values and monthly totals.

Delivered meter rows arrive dirty (sector spellings, null/NaN/negative values, exact
re-sends, later resubmissions). The current value of a (date, area, sector) reading is
the valid row with the latest ``received_at``; ties go to the larger value, then the
smaller ``source_file``. All reductions are grouped aggregates with map-side partial
aggregation (``min_by`` over an ordering struct), so no key is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions.dates import ntz_micros

SERIES_KEYS = ["area_code", "sector"]


def canonical_sector(col: Column | str = "sector") -> Column:
    """'Domestic' / 'Non-domestic' after trimming spaces and ignoring case, else null."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c == "domestic", F.lit("Domestic")).when(c == "non-domestic", F.lit("Non-domestic"))


def invalid_reason(sector: Column, value: Column) -> Column:
    """First failing check of a delivered demand row, or null for a valid row."""
    return (
        F.when(canonical_sector(sector).isNull(), F.lit("unknown_sector"))
        .when(value.isNull() | F.isnan(value), F.lit("missing_value"))
        .when(value < 0, F.lit("negative_value"))
    )


def valid_demand_rows(area_demand: DataFrame) -> DataFrame:
    """Valid delivered rows with the canonical sector."""
    v = F.col("consumption_gwh")
    return (
        area_demand.where(invalid_reason(F.col("sector"), v).isNull())
        .withColumn("sector", canonical_sector("sector"))
    )


def _latest_order() -> Column:
    # min_by ordering: latest received_at, then larger value, then smaller source_file.
    return F.struct(
        (-ntz_micros("received_at")).alias("r"),
        (-F.col("consumption_gwh")).alias("v"),
        F.col("source_file").alias("f"),
    )


def current_demand(area_demand: DataFrame) -> DataFrame:
    """One current row per (date, area_code, canonical sector) with a valid delivery."""
    chosen = F.min_by(
        F.struct("consumption_gwh", "received_at", "source_file"), _latest_order()
    )
    return (
        valid_demand_rows(area_demand)
        .groupBy("date", "area_code", "sector")
        .agg(chosen.alias("c"))
        .select(
            "date", "area_code", "sector",
            F.col("c.consumption_gwh").alias("consumption_gwh"),
            F.col("c.received_at").alias("received_at"),
            F.col("c.source_file").alias("source_file"),
        )
    )


def demand_daily(area_demand: DataFrame) -> DataFrame:
    """Current clean daily series ``(ds, area_code, sector, y)``, the daily model input."""
    return current_demand(area_demand).select(
        F.col("date").alias("ds"), "area_code", "sector", F.col("consumption_gwh").alias("y")
    )


def latest_settlement(settled_demand: DataFrame) -> DataFrame:
    """Highest settlement run with a value per (settlement_date, area_code, sector)."""
    chosen = F.max_by(
        F.struct("total_corrected_consumption_gwh", "settlement_run", "received_at"),
        F.col("settlement_run"),
    )
    return (
        settled_demand.where(F.col("total_corrected_consumption_gwh").isNotNull())
        .groupBy("settlement_date", "area_code", "sector")
        .agg(chosen.alias("c"))
        .select(
            "settlement_date", "area_code", "sector",
            F.col("c.total_corrected_consumption_gwh").alias("total_corrected_consumption_gwh"),
            F.col("c.settlement_run").alias("settlement_run"),
            F.col("c.received_at").alias("received_at"),
        )
    )


def demand_monthly(settled_demand: DataFrame) -> DataFrame:
    """Monthly settled demand ``(ds, area_code, sector, y, n_days)``; partial months kept."""
    return (
        latest_settlement(settled_demand)
        .groupBy(F.trunc("settlement_date", "month").alias("ds"), "area_code", "sector")
        .agg(
            F.sum("total_corrected_consumption_gwh").alias("y"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


def national_daily_demand(area_demand: DataFrame) -> DataFrame:
    """National daily demand per sector and the number of areas reporting."""
    return (
        demand_daily(area_demand)
        .groupBy("ds", "sector")
        .agg(F.sum("y").alias("y"), F.count(F.lit(1)).alias("n_areas"))
    )


def demand_quarantine(area_demand: DataFrame) -> DataFrame:
    """Distinct invalid delivered rows with their reason and how many copies arrived."""
    cols = ["date", "area_code", "sector", "consumption_gwh", "source_file", "received_at"]
    flagged = area_demand.select(*cols).withColumn(
        "reason", invalid_reason(F.col("sector"), F.col("consumption_gwh"))
    )
    # NaN groups with NaN in Spark's grouping, so identical NaN copies collapse.
    return (
        flagged.where(F.col("reason").isNotNull())
        .groupBy(*cols, "reason")
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )


def demand_revision_audit(area_demand: DataFrame) -> DataFrame:
    """Readings whose valid deliveries disagree: first and current value, versions, change."""
    v = valid_demand_rows(area_demand)
    first = F.min_by(
        F.struct("consumption_gwh", "received_at"),
        F.struct(ntz_micros("received_at").alias("r"), F.col("consumption_gwh").alias("v")),
    )
    last = F.min_by(
        F.struct("consumption_gwh", "received_at"),
        F.struct((-ntz_micros("received_at")).alias("r"), (-F.col("consumption_gwh")).alias("v")),
    )
    agg = v.groupBy("date", "area_code", "sector").agg(
        first.alias("f"),
        last.alias("l"),
        F.count_distinct("received_at", "consumption_gwh").alias("n_versions"),
        F.count_distinct("consumption_gwh").alias("n_values"),
    )
    return agg.where(F.col("n_values") >= 2).select(
        "date", "area_code", "sector",
        F.col("f.consumption_gwh").alias("first_value"),
        F.col("l.consumption_gwh").alias("current_value"),
        "n_versions",
        (F.col("l.consumption_gwh") - F.col("f.consumption_gwh")).alias("change"),
        F.col("f.received_at").alias("first_received"),
        F.col("l.received_at").alias("last_received"),
    )


def arrival_lag_profile(area_demand: DataFrame) -> DataFrame:
    """Rows by whole days between reading day and delivery day, per area (every row)."""
    lag = F.datediff(F.to_date("received_at"), F.col("date")).alias("lag_days")
    return area_demand.groupBy("area_code", lag).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date", "sector").alias("n_keys"),
    )


def settlement_gap(area_demand: DataFrame, settled_demand: DataFrame) -> DataFrame:
    """Metered against settled demand per area, sector and month (full outer)."""
    metered = (
        demand_daily(area_demand)
        .groupBy(F.trunc("ds", "month").alias("ds"), "area_code", "sector")
        .agg(F.sum("y").alias("metered"))
    )
    settled = demand_monthly(settled_demand).select(
        "ds", "area_code", "sector", F.col("y").alias("settled")
    )
    j = metered.join(settled, ["ds", "area_code", "sector"], "full_outer")
    return j.select(
        "ds", "area_code", "sector", "metered", "settled",
        (F.col("settled") - F.col("metered")).alias("gap"),
        F.try_divide(F.col("settled"), F.when(F.col("metered") != 0, F.col("metered"))).alias("ratio"),
    )


# DuckDB statements over the raw tables stating what the functions above return.

CLEAN_DEMAND_SQL = """
WITH v AS (
  SELECT date, area_code,
         CASE lower(trim(sector)) WHEN 'domestic' THEN 'Domestic'
                                  WHEN 'non-domestic' THEN 'Non-domestic' END AS sector,
         consumption_gwh, received_at, source_file
  FROM area_demand
  WHERE lower(trim(sector)) IN ('domestic', 'non-domestic')
    AND consumption_gwh IS NOT NULL AND NOT isnan(consumption_gwh) AND consumption_gwh >= 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, area_code, sector
                               ORDER BY received_at DESC, consumption_gwh DESC, source_file) AS rn
  FROM v
)
SELECT date, area_code, sector, consumption_gwh, received_at, source_file FROM r WHERE rn = 1
"""

DEMAND_DAILY_SQL = f"""
SELECT date AS ds, area_code, sector, consumption_gwh AS y FROM ({CLEAN_DEMAND_SQL})
"""

LATEST_SETTLEMENT_SQL = """
SELECT settlement_date, area_code, sector, total_corrected_consumption_gwh, settlement_run, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY settlement_date, area_code, sector
                               ORDER BY settlement_run DESC) AS rn
  FROM settled_demand WHERE total_corrected_consumption_gwh IS NOT NULL
) WHERE rn = 1
"""

DEMAND_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', settlement_date) AS DATE) AS ds, area_code, sector,
       sum(total_corrected_consumption_gwh) AS y, CAST(count(*) AS BIGINT) AS n_days
FROM ({LATEST_SETTLEMENT_SQL}) GROUP BY ALL
"""

NATIONAL_DAILY_DEMAND_SQL = f"""
SELECT ds, sector, sum(y) AS y, CAST(count(*) AS BIGINT) AS n_areas
FROM ({DEMAND_DAILY_SQL}) GROUP BY ALL
"""

DEMAND_QUARANTINE_SQL = """
WITH f AS (
  SELECT date, area_code, sector, consumption_gwh, source_file, received_at,
         CASE WHEN lower(trim(sector)) NOT IN ('domestic', 'non-domestic') THEN 'unknown_sector'
              WHEN consumption_gwh IS NULL OR isnan(consumption_gwh) THEN 'missing_value'
              WHEN consumption_gwh < 0 THEN 'negative_value' END AS reason
  FROM area_demand
)
SELECT date, area_code, sector, consumption_gwh, source_file, received_at, reason,
       CAST(count(*) AS BIGINT) AS n_copies
FROM f WHERE reason IS NOT NULL GROUP BY ALL
"""

DEMAND_REVISION_AUDIT_SQL = """
WITH v AS (
  SELECT date, area_code,
         CASE lower(trim(sector)) WHEN 'domestic' THEN 'Domestic' ELSE 'Non-domestic' END AS sector,
         consumption_gwh, received_at
  FROM area_demand
  WHERE lower(trim(sector)) IN ('domestic', 'non-domestic')
    AND consumption_gwh IS NOT NULL AND NOT isnan(consumption_gwh) AND consumption_gwh >= 0
), g AS (
  SELECT date, area_code, sector,
         arg_min(consumption_gwh, (epoch_us(received_at), consumption_gwh)) AS first_value,
         arg_max(consumption_gwh, (epoch_us(received_at), consumption_gwh)) AS current_value,
         CAST(count(DISTINCT (received_at, consumption_gwh)) AS BIGINT) AS n_versions,
         count(DISTINCT consumption_gwh) AS n_values,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM v GROUP BY ALL
)
SELECT date, area_code, sector, first_value, current_value, n_versions,
       current_value - first_value AS change, first_received, last_received
FROM g WHERE n_values >= 2
"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT area_code, CAST(CAST(received_at AS DATE) - date AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (date, sector)) AS BIGINT) AS n_keys
FROM area_demand GROUP BY ALL
"""

SETTLEMENT_GAP_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', ds) AS DATE) AS ds, area_code, sector, sum(y) AS metered
  FROM ({DEMAND_DAILY_SQL}) GROUP BY ALL
), s AS (SELECT ds, area_code, sector, y AS settled FROM ({DEMAND_MONTHLY_SQL}))
SELECT coalesce(m.ds, s.ds) AS ds, coalesce(m.area_code, s.area_code) AS area_code,
       coalesce(m.sector, s.sector) AS sector, metered, settled, settled - metered AS gap,
       CASE WHEN metered <> 0 THEN settled / metered END AS ratio
FROM m FULL OUTER JOIN s ON m.ds = s.ds AND m.area_code = s.area_code AND m.sector = s.sector
"""
