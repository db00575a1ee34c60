"""Versions, aliases and signatures of stored models, on a small series made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattcast.operators import model as MD
from wattcast.operators import registry as RG
from wattcast.session import new_run_dir
from wattcast.sources import store as ST

SPEC = MD.ModelSpec(grain="D", seasonalities=(MD.Seasonality("weekly", 7.0, 3),), regressors=("temperature",))


def test_release_keeps_versions_and_checks_inputs(spark):
    rows = [(dt.date(2022, 1, 1) + dt.timedelta(days=i), "A1", "Domestic", 50.0 + i % 7 + 0.1 * i, float(i % 11)) for i in range(90)]
    frame = spark.createDataFrame(rows, "ds date, area_code string, sector string, y double, temperature double")
    folder = new_run_dir(spark, "registry-test")
    fitted = MD.fit_models(frame, SPEC)
    before = MD.predict_components(fitted, frame, SPEC).select("ds", "yhat").toPandas().sort_values("ds")
    for run in ("first", "second"):
        ST.write_models(fitted, f"{folder}/{run}")
        RG.release(spark, folder, {"demand": f"{folder}/{run}"}, run, "D", frame)
    assert [(r["version"], r["run_id"]) for r in RG.releases(spark, folder).orderBy("version").collect()] == [(1, "first"), (2, "second")]
    assert RG.resolve(spark, folder, "demand", version=1).first()["run_id"] == "first"
    model = RG.load(spark, folder, "demand")
    assert model.version == 2

    after = model.score(frame.select(*reversed(frame.columns)).withColumn("more", F.lit(1)), SPEC, MD.SERIES_KEYS)
    assert after.toPandas().sort_values("ds")["yhat"].to_list() == pytest.approx(before["yhat"].to_list(), abs=0)
    unknown = frame.withColumn("area_code", F.lit("elsewhere"))
    assert model.score(unknown, SPEC, MD.SERIES_KEYS).where("yhat is null").count() == 90
    assert list(model.problems(frame.drop("temperature"))) == ["temperature"]
    with pytest.raises(ValueError, match="temperature is string"):
        model.score(frame.withColumn("temperature", F.lit("warm")), SPEC, MD.SERIES_KEYS)
    with pytest.raises(ValueError, match="no version"):
        RG.load(spark, folder, "demand", alias="best")
