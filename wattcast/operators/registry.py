"""Model registry, run log, signatures and batch scoring over plain Parquet tables.

The registry is an append-only table of versions, each with its model table's path and input
signature, plus a table of alias moves; resolving a model never scans folders. The run log is an
append-only long table of parameters, metrics and output paths, partitioned by run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.functions.dates import ntz_micros
from wattcast.operators import model as MD
from wattcast.session import path_exists


def granularity(ts_rows: DataFrame, series_cols: list[str], ts: str) -> DataFrame:
    """Grain per series from the steps between its distinct timestamps.

    More than four distinct steps, or none, give 'unknown'; otherwise the smallest step
    decides: 600-770 hours month, 24 hours day, 1 hour hour, under an hour minute.
    """
    from pyspark.sql import Window

    d = ts_rows.select(*series_cols, F.col(ts).cast("timestamp_ntz").alias("_ts")).distinct()
    w = Window.partitionBy(*series_cols).orderBy("_ts")
    micros = ntz_micros("_ts")
    steps = d.select(*series_cols, (micros - F.lag(micros).over(w)).alias("_step")).where(F.col("_step").isNotNull())
    g = steps.groupBy(*series_cols).agg(F.count_distinct("_step").alias("n_distinct_steps"), F.min("_step").alias("_min"))
    hours = F.col("_min") / F.lit(3_600_000_000)
    grain = (
        F.when(F.col("n_distinct_steps") > 4, F.lit("unknown"))
        .when((hours >= 600) & (hours <= 770), F.lit("month"))
        .when(hours == 24, F.lit("day"))
        .when(hours == 1, F.lit("hour"))
        .when(hours < 1, F.lit("minute"))
        .otherwise(F.lit("unknown"))
    )
    series = ts_rows.select(*series_cols).distinct()
    return series.join(g, series_cols, "left").select(
        *series_cols, F.coalesce(grain, F.lit("unknown")).alias("grain"),
        F.coalesce(F.col("n_distinct_steps"), F.lit(0)).cast("long").alias("n_distinct_steps"),
    )


def signature(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def check_signature(df: DataFrame, expected: list[tuple[str, str]]) -> dict[str, str]:
    """Columns of ``df`` that are missing or retyped against a saved signature, with the reason."""
    have = dict(signature(df))
    out = {}
    for name, dtype in expected:
        if name not in have:
            out[name] = f"missing {name}"
        elif have[name] != dtype:
            out[name] = f"{name} is {have[name]}, expected {dtype}"
    return out


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("scope", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType()),
])


def log_params(spark: SparkSession, run_id: str, params: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(run_id, "param", "run", k, float(v), None) for k, v in params.items()], RUN_LOG_SCHEMA)


def log_artifacts(spark: SparkSession, run_id: str, paths: dict[str, str]) -> DataFrame:
    return spark.createDataFrame([(run_id, "artifact", "run", k, None, v) for k, v in paths.items()], RUN_LOG_SCHEMA)


def log_model_metrics(run_id: str, models: DataFrame, keys: list[str]) -> DataFrame:
    """Per-series fit metrics of a model table as long run-log rows."""
    scope = F.concat_ws("/", *[F.col(k) for k in keys])
    items = F.array(
        F.struct(F.lit("objective").alias("name"), F.col("objective").alias("value")),
        F.struct(F.lit("n_obs").alias("name"), F.col("n_obs").cast("double").alias("value")),
        F.struct(F.lit("sigma_obs").alias("name"), F.col("sigma_obs").alias("value")),
    )
    return models.select(scope.alias("scope"), "status", F.explode(items).alias("m")).select(
        F.lit(run_id).alias("run_id"), F.lit("metric").alias("kind"), "scope", F.col("m.name").alias("name"),
        F.col("m.value").alias("value"), F.col("status").alias("text"),
    )


def series_scope(*columns: str) -> F.Column:
    """The scope of records about a series, a trial or a fold; :func:`scoped` gives its columns back."""
    return F.to_json(F.struct(*columns))


def scoped(records: DataFrame, schema: str) -> DataFrame:
    """Run-log records with the columns of their scope."""
    return records.select("run_id", "name", "value", "text", F.from_json("scope", schema).alias("s")).select("run_id", "s.*", "name", "value", "text")


def log_values(run_id: str, kind: str, scope: F.Column, rows: DataFrame, names: list[str]) -> DataFrame:
    """One record per row of ``rows`` and column in ``names``."""
    items = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
    return rows.select(F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"), scope.alias("scope"), F.inline(items), F.lit(None).cast("string").alias("text"))


def log_inputs(run_id: str, profiles: DataFrame) -> DataFrame:
    """The tables a run read: rows and schema of each."""
    return profiles.select(F.lit(run_id).alias("run_id"), F.lit("input").alias("kind"), F.lit("run").alias("scope"), F.col("table_name").alias("name"),
                           F.col("n_rows").cast("double").alias("value"), F.col("schema").alias("text"))


def append_run_log(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("run_id").parquet(path)


def list_runs(spark: SparkSession, path: str) -> DataFrame:
    """``run_id``, the name it was given, if any, and number of records of every run in the log."""
    title = F.max(F.when((F.col("kind") == "param") & (F.col("name") == "run_name"), F.col("text")))
    return spark.read.parquet(path).groupBy("run_id").agg(title.alias("run_name"), F.count("*").alias("n_records"))


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """One run's records; the run_id partition is pruned at the scan."""
    return spark.read.parquet(path).where(F.col("run_id") == run_id)


RELEASE_SCHEMA = "name string, version int, run_id string, grain string, model_path string, signature array<struct<name:string,type:string>>"
MOVE_SCHEMA = "name string, alias string, version int, moved_at timestamp"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first row is written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """All registered versions of all models."""
    return _stored(spark, f"{folder}/releases", RELEASE_SCHEMA)


def release(spark: SparkSession, folder: str, models: dict[str, str], run_id: str, grain: str, training: DataFrame, alias: str = "last") -> None:
    """Register stored model tables (name to path) as new versions and move ``alias`` to them.

    The signature is the training table's columns and types. Earlier versions and alias moves
    stay as they were written; an alias stands where it was moved last.
    """
    known = releases(spark, folder).where(F.col("name").isin(list(models))).groupBy("name").agg(F.max("version")).collect()
    versions = {name: 1 for name in models} | {r[0]: r[1] + 1 for r in known}  # a row per model name
    rows = [(name, versions[name], run_id, grain, path, signature(training)) for name, path in models.items()]
    spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/releases")
    # The alias moves only once the versions are there.
    now = dt.datetime.now(dt.timezone.utc)
    moves = spark.createDataFrame([(name, alias, versions[name], now) for name in models], MOVE_SCHEMA)
    moves.coalesce(1).write.mode("append").parquet(f"{folder}/aliases")


def resolve(spark: SparkSession, folder: str, name: str | None = None, version: int | None = None,
            alias: str | None = None, run_id: str | None = None) -> DataFrame:
    """Registered versions matching a run, a name and version, or a name and an alias."""
    known = releases(spark, folder)
    if run_id is not None:
        return known.where(F.col("run_id") == run_id).withColumn("resolved_by", F.lit("run"))
    known = known.where(F.col("name") == name)
    if alias is None:
        return known.where(F.col("version") == version).withColumn("resolved_by", F.lit("version"))
    moves = _stored(spark, f"{folder}/aliases", MOVE_SCHEMA).where((F.col("name") == name) & (F.col("alias") == alias))
    last = moves.agg(F.max_by("version", F.struct("moved_at", "version")).alias("version"))
    return known.join(last, "version", "left_semi").withColumn("resolved_by", F.lit(f"alias:{alias}"))


@dataclass(frozen=True)
class StoredModel:
    """A registered version, loaded: its model table and the input it accepts."""

    name: str
    version: int
    models: DataFrame
    signature: list[tuple[str, str]]

    def problems(self, inputs: DataFrame, optional: tuple[str, ...] = ("y", "n_days")) -> dict[str, str]:
        """What is wrong with a table, by column; it may have more columns, in any order."""
        return check_signature(inputs, [c for c in self.signature if c[0] not in optional])

    def score(self, inputs: DataFrame, spec: MD.ModelSpec, keys: list[str], event_days: DataFrame | None = None) -> DataFrame:
        """Every input row once with its ``yhat``; null where it cannot be predicted."""
        problems = self.problems(inputs)
        if problems:
            raise ValueError(f"input does not match the signature of {self.name}: " + "; ".join(problems.values()))
        predicted = MD.predict_components(self.models, inputs, spec, keys, event_days)
        return inputs.join(predicted.select(*keys, "ds", "yhat").dropDuplicates([*keys, "ds"]), [*keys, "ds"], "left")


def load(spark: SparkSession, folder: str, name: str, alias: str = "last") -> StoredModel:
    """The version of ``name`` that ``alias`` stands for."""
    found = resolve(spark, folder, name, alias=alias).first()
    if found is None:
        raise ValueError(f"no version of {name} has the alias {alias}")
    return StoredModel(name, found["version"], spark.read.parquet(found["model_path"]), [tuple(c) for c in found["signature"]])


INFER_GRANULARITY_SQL = """
WITH s AS (
  SELECT 'weather_obs' AS table_name, CAST(station_id AS VARCHAR) AS series_key, CAST(date AS TIMESTAMP) AS ts
  FROM weather_obs
  UNION ALL SELECT 'weather_normals', area_code, CAST(date AS TIMESTAMP) FROM weather_normals
  UNION ALL SELECT 'weather_members', area_code, CAST(date AS TIMESTAMP) FROM weather_members
  UNION ALL SELECT 'gdp_members', 'all', CAST(date AS TIMESTAMP) FROM gdp_members
), d AS (SELECT DISTINCT table_name, series_key, ts FROM s),
st AS (
  SELECT table_name, series_key,
         epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY table_name, series_key ORDER BY ts) AS step
  FROM d
), g AS (SELECT table_name, series_key, count(DISTINCT step) AS n, min(step) AS mn FROM st GROUP BY ALL)
SELECT table_name, series_key,
       CASE WHEN n > 4 OR n = 0 THEN 'unknown'
            WHEN mn / 3600000000.0 BETWEEN 600 AND 770 THEN 'month'
            WHEN mn = 86400000000 THEN 'day'
            WHEN mn = 3600000000 THEN 'hour'
            WHEN mn < 3600000000 THEN 'minute'
            ELSE 'unknown' END AS grain,
       CAST(n AS BIGINT) AS n_distinct_steps
FROM g
"""
