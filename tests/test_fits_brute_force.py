"""Per-area degree-day fits against numpy least squares on the same daily weather."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from conftest import sf_dir
from oracle import duckdb_frame
from wattcast.plans import store_jobs, weather_jobs
from wattcast.sources.tables import RAW_TABLES
from wattcast.sources.weather import WEATHER_DAILY_SQL


def _expected(root, target, order, cutoff, above):
    daily = duckdb_frame(root, WEATHER_DAILY_SQL).dropna(subset=["temperature", target])
    out = []
    for area, g in daily.groupby("area_code"):
        if g["temperature"].nunique() < order + 1:
            continue
        coef = np.polynomial.polynomial.polyfit(g["temperature"], g[target], order)
        fit = np.maximum(np.polynomial.polynomial.polyval(g["temperature"].to_numpy(), coef), 0.0)
        temp = g["temperature"].to_numpy()
        off = temp > cutoff if above else temp < cutoff
        fit = np.where(off, 0.0, fit)
        out.append(pd.DataFrame({"area_code": area, "ds": g["ds"].to_numpy(), "fit": fit}))
    return pd.concat(out)


def _compare(got, want, col):
    got = got.rename(columns={col: "fit"})[["area_code", "ds", "fit"]]
    got["ds"] = pd.to_datetime(got["ds"])
    want["ds"] = pd.to_datetime(want["ds"])
    m = got.merge(want, on=["area_code", "ds"], suffixes=("_got", "_want"))
    assert len(m) == len(got) == len(want)
    assert np.allclose(m["fit_got"], m["fit_want"], rtol=1e-6, atol=1e-6)


def test_hdd_quadratic_matches_numpy(spark):
    root = sf_dir("sf0.01")
    got = weather_jobs.hdd_from_temperature(spark, root).toPandas()
    _compare(got, _expected(root, "hdd", 2, 18.0, True), "hdd_fit")


def test_cdd_cubic_matches_numpy(spark):
    root = sf_dir("sf0.01")
    got = weather_jobs.cdd_from_temperature(spark, root).toPandas()
    _compare(got, _expected(root, "cdd", 3, 10.0, False), "cdd_fit")


def test_dataset_profile_counts_match_arrow(spark):
    root = sf_dir("odd")
    got = store_jobs.dataset_profile(spark, root).toPandas().set_index("table_name")
    for name in RAW_TABLES:
        table = pq.read_table(f"{root}/{name}.parquet")
        assert got.at[name, "n_rows"] == table.num_rows
        assert got.at[name, "n_columns"] == table.num_columns
        assert got.at[name, "n_cells"] == table.num_rows * table.num_columns
        assert got.at[name, "n_null_cells"] == sum(c.null_count for c in table.columns)
