"""Macro regressors: GDP index, regulated price cap and population, parsed to month starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.dates import packed_year_month, text_year_month


def gdp_monthly(gdp_packed: DataFrame) -> DataFrame:
    """Packed ``YYYYM``/``YYYYMM`` integers to month starts; missing months stay missing."""
    return gdp_packed.select(packed_year_month("ds").alias("ds"), "gdp")


def price_cap_monthly(price_cap: DataFrame) -> DataFrame:
    """``'YYYY-M'`` text to month starts as the ``energy_cap`` regressor; nulls kept."""
    return price_cap.select(text_year_month("date").alias("ds"), F.col("cap").alias("energy_cap"))


def population_monthly(population_yearly: DataFrame) -> DataFrame:
    """Yearly population spread linearly over months from the previous year.

    Month m of year Y is ``p[Y-1] + (p[Y] - p[Y-1]) * (m - 1) / 12``. A self-join on
    ``year - 1`` (not ``lag``, which would bridge a missing year) drops years whose
    predecessor is absent.
    """
    cur = population_yearly.select("year", F.col("population").alias("_p"))
    prev = population_yearly.select((F.col("year") + 1).alias("year"), F.col("population").alias("_q"))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m")
    return (
        cur.join(prev, "year")
        .select("year", "_p", "_q", months)
        .select(
            F.make_date("year", "_m", F.lit(1)).alias("ds"),
            (F.col("_q") + (F.col("_p") - F.col("_q")) * (F.col("_m") - 1) / F.lit(12.0)).alias("population"),
        )
    )


GDP_MONTHLY_SQL = """
SELECT make_date(CAST(substr(CAST(ds AS VARCHAR), 1, 4) AS INTEGER),
                 CAST(substr(CAST(ds AS VARCHAR), 5) AS INTEGER), 1) AS ds, gdp
FROM gdp_packed
"""

PRICE_CAP_MONTHLY_SQL = """
SELECT make_date(CAST(split_part(date, '-', 1) AS INTEGER), CAST(split_part(date, '-', 2) AS INTEGER), 1) AS ds,
       cap AS energy_cap
FROM price_cap
"""

POPULATION_MONTHLY_SQL = """
SELECT make_date(c.year, m.m, 1) AS ds, p.population + (c.population - p.population) * (m.m - 1) / 12.0 AS population
FROM population_yearly c JOIN population_yearly p ON p.year = c.year - 1
CROSS JOIN (SELECT unnest(range(1, 13)) AS m) m
"""
