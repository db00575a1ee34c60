"""Model, run and input tables over a folder of raw tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import model as MD
from wattcast.operators import registry as RG
from wattcast.plans import calendar_jobs, model_jobs
from wattcast.session import new_run_dir, shared_dir
from wattcast.sources import store as ST
from wattcast.sources.tables import RAW_TABLES, read_table

KEYS = MD.SERIES_KEYS


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return ST.dataset_profile({t: read_table(spark, root, t) for t in RAW_TABLES})


def infer_granularity(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        ("weather_obs", RG.granularity(read_table(spark, root, "weather_obs").select(
            F.col("station_id").cast("string").alias("series_key"), "date"), ["series_key"], "date")),
        ("weather_normals", RG.granularity(read_table(spark, root, "weather_normals").select(
            F.col("area_code").alias("series_key"), "date"), ["series_key"], "date")),
        ("weather_members", RG.granularity(read_table(spark, root, "weather_members").select(
            F.col("area_code").alias("series_key"), "date"), ["series_key"], "date")),
        ("gdp_members", RG.granularity(read_table(spark, root, "gdp_members").select(
            F.lit("all").alias("series_key"), "date"), ["series_key"], "date")),
    ]
    out = None
    for name, g in parts:
        g = g.select(F.lit(name).alias("table_name"), "series_key", "grain", "n_distinct_steps")
        out = g if out is None else out.unionByName(g)
    return out


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save all fitted models as Parquet and as JSON text, reload both and compare predictions."""
    run, compared = new_run_dir(spark, "roundtrip"), []
    history, future = calendar_jobs.daily_frames(spark, root)
    parts = {
        "D": (model_jobs.fit_daily(spark, root, history), future),
        "M": (model_jobs.fit_monthly(spark, root), calendar_jobs.future_frame_monthly(spark, root)),
    }
    for grain, (fitted, frame) in parts.items():
        saved = ST.write_models(fitted, f"{run}/{grain}/parquet")
        saved.select(F.to_json(F.struct(*saved.columns)).alias("model")).write.mode("errorifexists").text(f"{run}/{grain}/json")
        reloaded = spark.read.text(f"{run}/{grain}/json").select(F.from_json("value", saved.schema).alias("m")).select("m.*")
        spec, events = GRAINS[grain][1], _events(spark, root, grain)
        a, b = (MD.predict_components(m, frame, spec, KEYS, events).select(*KEYS, "ds", F.col("yhat").alias(c)) for m, c in ((saved, "a"), (reloaded, "b")))
        diff = F.abs(F.col("a") - F.col("b"))
        compared.append(a.join(b, [*KEYS, "ds"], "full_outer").groupBy(F.lit(grain).alias("grain"), *KEYS).agg(
            F.count(F.lit(1)).alias("n_rows"), F.max(diff).alias("max_abs_diff"),
            F.sum((F.col("a").isNull() != F.col("b").isNull()).cast("int")).alias("n_mismatched_nulls"),
        ))
    return reduce(DataFrame.unionByName, compared).withColumn(
        "unchanged", (F.coalesce(F.col("max_abs_diff"), F.lit(0.0)) == 0) & (F.col("n_mismatched_nulls") == 0))


def run_log(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Record a monthly and a daily fit as one run (params, per-series metrics, outputs) and read it back.

    ``log`` names a log that outlasts the session; without it, the session's runs share one.
    ``registry.list_runs`` lists a log's runs.
    """
    base = new_run_dir(spark, "runs")
    run_id = uuid.uuid4().hex[:12]
    log_path = log or f"{shared_dir(spark)}/run_log"
    daily = ST.write_models(model_jobs.fit_daily(spark, root), f"{base}/{run_id}/daily_models")
    monthly = ST.write_models(model_jobs.fit_monthly(spark, root), f"{base}/{run_id}/monthly_models")
    params = {f"daily.{k}": v for k, v in MD.DAILY_SPEC.default_params().items()}
    params.update({f"monthly.{k}": v for k, v in MD.MONTHLY_SPEC.default_params().items()})
    rows = (
        RG.log_params(spark, run_id, params)
        .unionByName(RG.log_model_metrics(run_id, daily.withColumn("area_code", F.concat(F.lit("D/"), "area_code")), KEYS))
        .unionByName(RG.log_model_metrics(run_id, monthly.withColumn("area_code", F.concat(F.lit("M/"), "area_code")), KEYS))
        .unionByName(RG.log_artifacts(spark, run_id, {"daily_models": f"{base}/{run_id}/daily_models",
                                                      "monthly_models": f"{base}/{run_id}/monthly_models"}))
    )
    RG.append_run_log(rows, log_path)
    return RG.read_run(spark, log_path, run_id)


GRAINS = {"D": ("demand_daily", MD.DAILY_SPEC), "M": ("demand_monthly", MD.MONTHLY_SPEC)}


def _events(spark: SparkSession, root: str, grain: str) -> DataFrame | None:
    return model_jobs.model_events(spark, root) if GRAINS[grain][1].holidays else None


def train_and_release(spark: SparkSession, root: str, grain: str, folder: str) -> tuple[DataFrame, list[str], str]:
    """Fit all series of a grain and register one model per sector; returns the training table, the sectors and the run."""
    run = new_run_dir(spark, "releases")
    run_id = run.rsplit("-", 1)[-1]
    name, spec = GRAINS[grain]
    frames = {"D": model_jobs.daily_training_frame, "M": model_jobs.monthly_fit_frame}
    training = ST.write_table(frames[grain](spark, root), f"{run}/training")
    fitted = ST.write_models(MD.fit_models(training, spec, KEYS, _events(spark, root, grain)), f"{run}/models")
    sectors = sorted(r[0] for r in fitted.select("sector").distinct().collect())  # two kinds of customers
    paths = {f"{name}/{sector}": f"{run}/sectors/{i}" for i, sector in enumerate(sectors)}
    for sector, path in zip(sectors, paths.values(), strict=True):
        ST.write_models(fitted.where(F.col("sector") == sector), path)
    if paths:
        RG.release(spark, folder, paths, run_id, grain, training)
    return training, sectors, run_id


def registry_dir(spark: SparkSession) -> str:
    """The lasting registry below the shared folder."""
    return f"{shared_dir(spark)}/model_registry"


def resolve_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Resolve newly registered models by run, by name and version, and by alias."""
    folder = folder or registry_dir(spark)
    _, sectors, run_id = train_and_release(spark, root, "M", folder)
    found = RG.resolve(spark, folder, run_id=run_id)
    for sector in sectors:
        name = f"demand_monthly/{sector}"
        found = found.unionByName(RG.resolve(spark, folder, name, version=1)).unionByName(RG.resolve(spark, folder, name, alias="last"))
    return found.drop("signature")


def batch_score(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score the daily future frame with the registered models after checking it against their signatures."""
    folder = folder or registry_dir(spark)
    _, sectors, _ = train_and_release(spark, root, "D", folder)
    inputs = calendar_jobs.future_frame_daily(spark, root)
    events = _events(spark, root, "D")
    scored = [
        RG.load(spark, folder, f"demand_daily/{sector}").score(inputs.where(F.col("sector") == sector), MD.DAILY_SPEC, KEYS, events)
        for sector in sectors
    ]
    return reduce(DataFrame.unionByName, scored) if scored else inputs.withColumn("yhat", F.lit(None).cast("double"))


RELEASE_CHECK = "grain string, sector string, candidate string, version int, n_rows long, accepted boolean, n_scored long, problem string"


def model_release(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Release new versions of all models and show which input tables they accept.

    Each model is loaded by its alias and offered its own training rows as they are, with the columns
    reversed, with one more column, without a regressor, and with that regressor as text.
    """
    folder = folder or registry_dir(spark)
    checks = []
    for grain, (name, spec) in GRAINS.items():
        training, sectors, _ = train_and_release(spark, root, grain, folder)
        column, events = {"D": "temperature", "M": "weekdays"}[grain], _events(spark, root, grain)
        for sector in sectors:
            rows = training.where(F.col("sector") == sector)
            model = RG.load(spark, folder, f"{name}/{sector}")
            candidates = {
                "same": rows,
                "reordered": rows.select(*reversed(rows.columns)),
                "extra": rows.withColumn("remark", F.lit("")),
                "missing": rows.drop(column),
                "text": rows.withColumn(column, F.col(column).cast("string")),
            }
            for candidate, table in candidates.items():
                problems = model.problems(table)
                counted = table.agg(F.count("*").alias("n_rows"))
                scored = F.lit(0).cast("long")
                if not problems:
                    counted = model.score(table, spec, KEYS, events).agg(F.count("*").alias("n_scored"), F.count("yhat")).join(counted)
                    scored = F.col("n_scored")
                checks.append(counted.select(
                    F.lit(grain).alias("grain"), F.lit(sector).alias("sector"), F.lit(candidate).alias("candidate"),
                    F.lit(model.version).alias("version"), "n_rows", F.lit(not problems).alias("accepted"), scored.alias("n_scored"),
                    F.lit(next(iter(problems), None)).cast("string").alias("problem"),
                ))
    return reduce(DataFrame.unionByName, checks) if checks else spark.createDataFrame([], RELEASE_CHECK)
