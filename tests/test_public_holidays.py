"""Public holidays: published dates, and a planted effect that the fit must find."""

import datetime as dt
import math

import numpy as np

from wattcast.operators import model as MD
from wattcast.operators import public_holidays as PH

SPEC = MD.ModelSpec(grain="D", seasonalities=(MD.Seasonality("weekly", 7.0, 3),), regressors=("temperature",), holidays=True)


def test_published_dates(spark):
    days = PH.public_holiday_days(spark, 2020, 2023).where("offset = 0").select("holiday", "day").collect()
    found = {(r["holiday"], r["day"]) for r in days}
    assert {d for h, d in found if h == "good_friday"} == {dt.date(2020, 4, 10), dt.date(2021, 4, 2), dt.date(2022, 4, 15), dt.date(2023, 4, 7)}
    assert {d for h, d in found if h == "may_day"} == {dt.date(2020, 5, 8), dt.date(2021, 5, 3), dt.date(2022, 5, 2), dt.date(2023, 5, 1)}
    assert ("spring_bank_holiday", dt.date(2022, 6, 2)) in found
    assert ("late_summer_bank_holiday", dt.date(2021, 8, 30)) in found
    assert ("st_andrews_day_scotland", dt.date(2020, 11, 30)) in found
    assert {d for h, d in found if h == "christmas_day_observed"} == {dt.date(2021, 12, 27), dt.date(2022, 12, 27)}
    assert {d for h, d in found if h == "new_years_day_observed"} == {dt.date(2022, 1, 3), dt.date(2023, 1, 2)}


def test_years_and_excluded_names(spark):
    years = spark.createDataFrame([(2022,), (2023,), (2022,)], "year int")
    found = PH.public_holidays(years, excluded=("may_day",)).collect()
    assert len(found) == len({(r["holiday"], r["ds"]) for r in found}) == 18
    assert {r["ds"].year for r in found} == {2022, 2023} and "may_day" not in {r["holiday"] for r in found}
    assert {(r["lower_window"], r["upper_window"]) for r in found} == {(-1, 1)}
    assert PH.public_holidays(years.limit(0)).count() == 0


def test_planted_effect_is_recovered(spark):
    rng = np.random.default_rng(4)
    good_fridays = {dt.date(2020, 4, 10), dt.date(2021, 4, 2), dt.date(2022, 4, 15)}
    rows = []
    for i in range(1000):
        ds = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        temperature = 10 + 8 * math.sin(i / 58)
        y = 100 * (1 + 0.01 * (temperature - 10) - 0.1 * (ds in good_fridays)) + rng.normal(0, 0.1)
        rows.append((ds, "A1", "Domestic", float(y), temperature))
    rows.append((dt.date(2020, 4, 10), "short", "Domestic", 5.0, 9.0))  # one day: no fit
    frame = spark.createDataFrame(rows, "ds date, area_code string, sector string, y double, temperature double")
    holidays = PH.public_holiday_days(spark)
    models = MD.fit_models(frame, SPEC, event_days=holidays)
    effects = {(r["area_code"], r["holiday"], r["offset"]): r for r in PH.public_holiday_effects(models, frame, holidays).collect()}
    planted = effects["A1", "good_friday", 0]
    assert planted["n_days"] == 3 and abs(planted["effect"] + 0.1) < 0.01
    assert abs(effects["A1", "good_friday", -1]["effect"]) < 0.01
    assert abs(effects["A1", "late_summer_bank_holiday", 0]["effect"]) < 0.01
    assert effects["short", "good_friday", 0]["effect"] is None
