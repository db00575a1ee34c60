"""Tables the jobs write: partitioned outputs, model tables, dataset profiles and run records.

Every write goes to a folder the run made for itself under the shared folder
(``spark.checkpoint.dir``), so a re-run never mixes with or deletes earlier output; jobs
read what they wrote back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["table_name", "n_rows", "n_columns", "n_cells", "n_null_cells", "schema"]


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_models(models: DataFrame, path: str) -> DataFrame:
    """Write a model table (one row per fitted group) and read it back."""
    return write_table(models, path)


def schema_text(df: DataFrame) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def profile(df: DataFrame, name: str) -> DataFrame:
    """One profile row: rows, columns, cells and null cells (NaN is not null) and the schema."""
    cols = df.columns
    nulls = [F.sum(F.col(c).isNull().cast("long")) for c in cols]
    total_nulls = nulls[0] if nulls else F.lit(0).cast("long")
    for n in nulls[1:]:
        total_nulls = total_nulls + n
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), total_nulls.alias("n_null_cells"))
    return agg.select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        (F.col("n_rows") * F.lit(len(cols))).cast("long").alias("n_cells"),
        F.coalesce(F.col("n_null_cells"), F.lit(0)).cast("long").alias("n_null_cells"),
        F.lit(schema_text(df)).alias("schema"),
    )


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def append_profile(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Append the profile of ``df`` to the profile table at ``path``."""
    profile(df, name).withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# DuckDB statement of the profiles of the raw tables (registered as views under their names).
# Column types are written with Spark's simple type names; every cell is cast to text so
# the null count covers all columns at once (NaN is text, not null).

_SPARK_TYPE_NAMES = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
  WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"""


def profile_sql(table: str) -> str:
    cols = f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{table}')"
    return f"""
SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS n_rows,
       CAST({cols} AS INTEGER) AS n_columns,
       CAST((SELECT count(*) FROM {table}) * {cols} AS BIGINT) AS n_cells,
       (SELECT CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))) AS n_null_cells,
       (SELECT string_agg(column_name || ':' || {_SPARK_TYPE_NAMES}, ',' ORDER BY ordinal_position)
        FROM information_schema.columns WHERE table_name = '{table}') AS schema
"""


def dataset_profile_sql(tables) -> str:
    return "\nUNION ALL\n".join(profile_sql(t) for t in tables)
