"""Stored tables whose parts are replaced whole.

A change writes new parts beside the old ones and then one ledger entry that makes them current. A
stop before that entry leaves everything as it was, so nothing is lost, doubled or left over, and several
tables of one change become current together. Superseded parts stay on disk::

    <folder>/<table>/commit=<id>/<by>=<part>/...
    <folder>/ledger/<id>
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.session import path_exists

LEDGER = "commit string, position long, scope string, part string, schemas map<string,string>"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, f"{folder}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{folder}/ledger/*")


def replace_parts(spark: SparkSession, folder: str, scope: str, tables: dict[str, DataFrame], by: str, parts: list[str] | None = None) -> None:
    """Replace the parts of ``scope`` that ``tables`` have rows for, and any others named in ``parts``.

    ``by`` is a text column of every table. A named part without rows becomes empty.
    """
    commit, found = uuid.uuid4().hex, set(parts or [])
    schemas = {}
    for name, table in tables.items():
        target = f"{folder}/{scope}-{name}/commit={commit}"
        table.write.partitionBy(by).parquet(target)
        schemas[name] = table.schema.json()
        written = spark.read.schema(table.schema).parquet(target)
        found |= {row[0] for row in written.select(by).distinct().collect()}  # one row per part
    if found:
        last = _ledger(spark, folder).agg(F.max("position")).first()[0] or 0
        rows = [(commit, last + 1, scope, part, schemas) for part in sorted(found)]
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.parquet(f"{folder}/ledger/{commit}")


def current_parts(spark: SparkSession, folder: str, scope: str) -> dict[str, tuple[str, dict[str, str]]]:
    """The commit that holds each part, and its tables' schemas."""
    latest = _ledger(spark, folder).where(F.col("scope") == scope).groupBy("part").agg(F.max_by(F.struct("commit", "schemas"), "position").alias("at"))
    return {row["part"]: (row["at"]["commit"], row["at"]["schemas"]) for row in latest.collect()}  # one row per part


def read_parts(spark: SparkSession, folder: str, scope: str, table: str, by: str, parts: list[str] | None = None) -> DataFrame:
    """The current rows of a table, or of some ``parts`` of it; only their files are read."""
    held = current_parts(spark, folder, scope)
    if not held:
        raise ValueError(f"nothing is stored for {scope} in {folder}")
    schema = T.StructType.fromJson(json.loads(max(held.values())[1][table]))
    wanted = {part: commit for part, (commit, _) in held.items() if parts is None or part in parts}
    if not wanted:
        return spark.createDataFrame([], schema)
    base = f"{folder}/{scope}-{table}"
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("commit", T.StringType())])).option("basePath", base).parquet(
        *[f"{base}/commit={commit}" for commit in sorted(set(wanted.values()))])
    by_commit: dict[str, list[str]] = {}
    for part, commit in wanted.items():
        by_commit.setdefault(commit, []).append(part)
    live = [(F.col("commit") == commit) & F.col(by).isin(held_parts) for commit, held_parts in by_commit.items()]
    return rows.where(reduce(or_, live)).select(*schema.names)
