"""Date expressions: packed months, month spines, weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SATURDAY = 5  # ``weekday`` counts Monday = 0, like pandas
SUNDAY = 6


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), c)


def packed_year_month(col: Column | str) -> Column:
    """Integer ``YYYYM`` or ``YYYYMM`` (20151, 201510) to the month's first day."""
    s = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.make_date(F.substring(s, 1, 4).cast("int"), F.substring(s, 5, 2).cast("int"), F.lit(1))


def text_year_month(col: Column | str) -> Column:
    """``'YYYY-M'`` (month unpadded, ``'2015-1'``) to the month's first day; other text to null."""
    s = F.col(col) if isinstance(col, str) else col
    ok = s.rlike(r"^[0-9]{4}-(0?[1-9]|1[0-2])$")
    parts = F.split(s, "-")
    return F.when(ok, F.make_date(parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), F.lit(1)))


def month_sequence(start: Column, end: Column) -> Column:
    """Month starts from ``start``'s month through ``end``'s month (both inclusive)."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))


def day_sequence(start: Column, end: Column) -> Column:
    return F.sequence(start, end, F.expr("interval 1 day"))


def is_leap_february(ds: Column) -> Column:
    return (F.month(ds) == 2) & (F.dayofmonth(F.last_day(ds)) == 29)


def business_days(month_start: Column) -> Column:
    """Monday-to-Friday days of the month; public holidays still count."""
    days = F.sequence(month_start, F.last_day(month_start), F.expr("interval 1 day"))
    return F.size(F.filter(days, lambda d: F.weekday(d) < 5)).cast("long")


def calendar_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day ``first..last``; bounded by the calendar range, not by data."""
    return spark.range(1).select(
        F.explode(day_sequence(F.lit(first), F.lit(last))).alias("ds")
    )


def calendar_months(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(month_sequence(F.lit(first), F.lit(last))).alias("ds")
    )
