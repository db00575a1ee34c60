"""Known answers on small tables built here, including gaps and boundary days."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from wattcast.operators import frames as FR
from wattcast.operators import reports as R
from wattcast.sources import macro as M
from wattcast.sources import weather as W


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_population_interpolates_from_previous_year_and_skips_gaps(spark):
    pop = spark.createDataFrame([(2019, 50.0), (2020, 60.0), (2021, 72.0), (2023, 80.0)], "year int, population double")
    got = {r["ds"]: r["population"] for r in M.population_monthly(pop).collect()}
    assert got[dt.date(2021, 1, 1)] == 60.0
    assert got[dt.date(2021, 7, 1)] == 66.0
    assert got[dt.date(2020, 1, 1)] == 50.0
    assert not any(d.year in (2019, 2023) for d in got)


def test_packed_and_text_months(spark):
    gdp = spark.createDataFrame([(20151, 1.0), (201510, 2.0)], "ds int, gdp double")
    assert sorted(r["ds"] for r in M.gdp_monthly(gdp).collect()) == [dt.date(2015, 1, 1), dt.date(2015, 10, 1)]
    cap = spark.createDataFrame([("2015-1", 1.0), ("2019-10", None)], "date string, cap double")
    got = {r["ds"]: r["energy_cap"] for r in M.price_cap_monthly(cap).collect()}
    assert got == {dt.date(2015, 1, 1): 1.0, dt.date(2019, 10, 1): None}


def test_error_sign(spark):
    df = spark.createDataFrame([(100.0, 110.0)], "y double, yhat double")
    row = R.errors(df).first()
    assert row["residual"] == 10.0 and abs(row["error_percentage"] - 0.1) < 1e-12


def test_monthly_horizon_stops_at_last_month_start_within_365_days(spark):
    months = pd.date_range("2015-01-01", "2023-08-01", freq="MS").date
    monthly = spark.createDataFrame(pd.DataFrame({"area_code": "A", "sector": "Domestic", "ds": months, "y": 1.0}))
    spine = FR.monthly_spine(monthly)
    assert spine.agg(F.max("ds")).first()[0] == dt.date(2024, 7, 1)
    assert spine.where(~F.col("is_history")).count() == 11


def test_station_hours_keep_one_sketch_per_area_and_month(spark):
    hour = lambda d, h: dt.datetime(2023, 1, d, h)
    rows = [(s, hour(d, h), "A", 5.0, 1.0, 0.0) for s in (1, 2, 3) for d in (1, 2) for h in (0, 1)]
    rows += [rows[0], (4, hour(1, 0), "A", -99.9, 1.0, 0.0), (5, dt.datetime(2023, 2, 1, 0), "B", 5.0, 1.0, 0.0)]
    obs = spark.createDataFrame(rows, "station_id long, date timestamp_ntz, area_code string, temperature double, hdd double, cdd double")
    out = W.station_hours_approx(obs)
    assert sorted(tuple(r) for r in out.collect()) == [("A", dt.date(2023, 1, 1), 12, 3), ("B", dt.date(2023, 2, 1), 1, 1)]
    sketches = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketches and all("station_id" not in line.split("functions=")[0] for line in sketches)


def test_daily_weather_shuffles_its_readings_once(spark):
    from wattcast.sources import weather as W

    hours = spark.sql("""SELECT s AS station_id, 'A' AS area_code, t AS date, IF(s = 'x', 4D, 8D) AS temperature, 1D AS hdd, 0D AS cdd
                         FROM (SELECT explode(array('x', 'y')) AS s),
                              (SELECT explode(sequence(timestamp_ntz'2024-01-01 00:00:00', timestamp_ntz'2024-01-02 23:00:00', interval 1 hour)) AS t)""")
    daily = W.weather_daily(hours.unionByName(hours.where("station_id = 'x'")))  # every reading of x arrives twice
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the readings, then the days for each area's last one
    assert [(r["ds"].day, r["temperature"], r["hdd"], r["n_hours"]) for r in daily.collect()] == [(1, 6.0, 24.0, 24)]
