"""Keeping the written daily training table up to date with late deliveries.

The table is stored by month. Only keys that a late delivery names are looked at again, and only months
in which such a key's demand really changed are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.dates import ntz_micros
from wattcast.operators import frames as FR
from wattcast.session import materialize
from wattcast.sources import demand as D
from wattcast.sources import versions as V

SCOPE, BY = "daily_training", "month"
KEY = ["ds", "area_code", "sector"]


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BY, F.date_format("ds", "yyyy-MM"))


def delivered_from(time: dt.datetime) -> Column:
    """Whether a delivery arrived at ``time`` or later."""
    return ntz_micros("received_at") >= int((time - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))


def build_table(spark: SparkSession, folder: str, deliveries: DataFrame, weather: tuple[DataFrame, DataFrame]) -> None:
    """Write the training table of all ``deliveries`` to ``folder``."""
    V.replace_parts(spark, folder, SCOPE, {"rows": _with_month(FR.training_rows(D.demand_daily(deliveries), weather))}, BY)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    return V.read_parts(spark, folder, SCOPE, "rows", BY).drop(BY)


def refresh_table(spark: SparkSession, folder: str, deliveries: DataFrame, weather: tuple[DataFrame, DataFrame], since: dt.datetime) -> DataFrame:
    """Bring the table in ``folder`` up to date with what arrived from ``since`` on; returns the changed keys.

    ``deliveries`` holds all deliveries so far. Values are compared with the written ones, so a second
    run, or one that starts earlier than needed, finds nothing more. A stopped run is simply run again.
    """
    named = D.valid_demand_rows(deliveries.where(delivered_from(since))).select("date", "area_code", "sector").distinct()
    affected = D.valid_demand_rows(deliveries).join(named, ["date", "area_code", "sector"], "left_semi")
    fresh = _with_month(FR.training_rows(D.demand_daily(affected), weather))
    held = V.current_parts(spark, folder, SCOPE)
    columns = [*KEY, F.col("y").alias("old_y")]
    old = V.read_parts(spark, folder, SCOPE, "rows", BY).select(*columns) if held else fresh.limit(0).select(*columns)
    compared = fresh.join(old, KEY, "left")
    changed = materialize(compared.where(F.col("old_y").isNull() | (F.col("old_y") != F.col("y"))))
    months = [row[0] for row in changed.select(BY).distinct().collect()]  # one row per month of the calendar
    if months:
        rows = changed.drop("old_y")
        known = [m for m in months if m in held]
        if known:
            rows = rows.unionByName(V.read_parts(spark, folder, SCOPE, "rows", BY, known).join(changed.select(*KEY), KEY, "left_anti"))
        V.replace_parts(spark, folder, SCOPE, {"rows": rows}, BY)
    return changed.select(*KEY, F.when(F.col("old_y").isNull(), "new").otherwise("changed").alias("change"), "old_y", F.col("y").alias("new_y"))
