"""Trial sampling, proposals and perturbed members: ranges, repeatability and spread."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import sf_dir
from wattcast.plans import scenario_jobs


def test_perturbed_members_spread_grows_with_lead_time(spark):
    root = sf_dir("sf0.01")
    paths = scenario_jobs.perturb_paths(spark, root).where(F.col("variable") == "temperature")
    from wattcast.sources import weather as W
    from wattcast.sources.tables import read_table

    base = W.weather_normal_daily(read_table(spark, root, "weather_normals")).select(
        F.col("area_code").alias("series"), "ds", F.col("temperature").alias("base"))
    j = paths.join(base, ["series", "ds"]).where(F.col("base") != 0).toPandas()
    anchor = pd.Timestamp("2023-08-31").date()
    before = j[j["ds"] <= anchor]
    assert np.allclose(before["value"], before["base"])
    after = j[j["ds"] > anchor].copy()
    after["f"] = after["value"] / after["base"]
    after["i"] = after.groupby(["series", "member"])["ds"].rank(method="first") - 1
    n = after.groupby("series")["ds"].nunique().max()
    late = after[after["i"] >= n * 0.8]
    per_step = late.groupby("i")["f"].agg(["mean", "std", "count"])
    enough = per_step[per_step["count"] >= 200]
    assert len(enough) > 0
    se = enough["std"] / np.sqrt(enough["count"])
    assert (np.abs(enough["mean"] - 1) <= 4 * se + 1e-12).mean() > 0.95
    expected = 0.5 * enough.index.to_numpy() / n
    assert np.median(np.abs(enough["std"].to_numpy() / expected - 1)) < 0.2
