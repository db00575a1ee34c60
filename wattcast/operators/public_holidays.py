"""Public holidays as model events, and what the fitted models say they do to demand."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import model as MD
from wattcast.operators.calendars import easter_sunday, event_days


def _day(month: int, day: int) -> Column:
    return F.make_date(F.col("year"), F.lit(month), F.lit(day))


def _first_monday(month: int) -> Column:
    return F.next_day(F.date_sub(_day(month, 1), 1), "Mon")


def _last_monday(month: int) -> Column:
    return F.date_sub(F.next_day(F.last_day(_day(month, 1)), "Mon"), 7)


def _on_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def _in(year: int, day: Column) -> Column:
    return F.when(F.col("year") == year, day)


def holiday_dates() -> dict[str, Column]:
    """Each public holiday's date in ``year``; null in years without it."""
    easter = easter_sunday(F.col("year"))
    st_andrews, christmas, new_year = _day(11, 30), _day(12, 25), _day(1, 1)
    return {
        "good_friday": F.date_sub(easter, 2),
        "easter_monday": F.date_add(easter, 1),
        "may_day": F.coalesce(_in(2020, _day(5, 8)), _first_monday(5)),
        "spring_bank_holiday": F.coalesce(_in(2022, _day(6, 2)), _last_monday(5)),
        "late_summer_bank_holiday": _last_monday(8),
        "summer_bank_holiday_scotland": _first_monday(8),
        "st_andrews_day_scotland": F.when(_on_weekend(st_andrews), F.next_day(st_andrews, "Mon")).otherwise(st_andrews),
        "platinum_jubilee": _in(2022, _day(6, 3)),
        "state_funeral": _in(2022, _day(9, 19)),
        "coronation": _in(2023, _day(5, 8)),
        "christmas_day_observed": F.when(_on_weekend(christmas), _day(12, 27)),
        "new_years_day_observed": F.when(_on_weekend(new_year), F.next_day(new_year, "Mon")),
    }


def public_holidays(years: DataFrame, excluded: Collection[str] = ()) -> DataFrame:
    """``ds, holiday, lower_window, upper_window`` of the public holidays in ``years`` (a ``year`` column).

    Each reaches from the day before to the day after. Names in ``excluded`` are left out. Christmas, Boxing
    Day and New Year themselves are events of the festive calendar, so only their substitute days are here.
    """
    named = [F.struct(day.alias("ds"), F.lit(name).alias("holiday")) for name, day in holiday_dates().items() if name not in excluded]
    days = years.select("year").distinct().select(F.inline(F.array(*named))).where("ds is not null")
    return days.select("ds", "holiday", F.lit(-1).cast("long").alias("lower_window"), F.lit(1).cast("long").alias("upper_window"))


def public_holiday_days(spark: SparkSession, first_year: int = 1970, last_year: int = 2100) -> DataFrame:
    """Every public holiday with the day before and after it, in the form the models take events in."""
    return event_days(public_holidays(spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))))


def public_holiday_effects(models: DataFrame, frame: DataFrame, holidays: DataFrame, keys: list[str] = MD.SERIES_KEYS) -> DataFrame:
    """``keys.., holiday, offset, n_days, effect`` of every holiday that meets a training day.

    The effect is the fitted change as a share of the trend; null where the series has no fit.
    """
    met = frame.where("y is not null").select(*keys, F.col("ds").alias("day")).join(F.broadcast(holidays), "day")
    days = met.groupBy(*keys, "holiday", F.col("offset").cast("long").alias("offset"), "feature").agg(F.count_distinct("day").alias("n_days"))
    fitted = models.select(*keys, F.explode("terms").alias("term")).select(*keys, "term.feature", F.col("term.beta").alias("effect"))
    return days.join(fitted, [*keys, "feature"], "left").select(*keys, "holiday", "offset", "n_days", "effect")
