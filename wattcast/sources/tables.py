"""Reading and checking input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables of the workload and the columns each job relies on.
RAW_TABLES = (
    "area_demand",
    "settled_demand",
    "stations",
    "weather_obs",
    "weather_normals",
    "daylight",
    "weather_members",
    "gdp_packed",
    "gdp_members",
    "population_yearly",
    "price_cap",
    "event_calendar",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table ``{root}/{name}.parquet``; pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class SchemaMismatch(ValueError):
    pass


def require_columns(df: DataFrame, expected: dict[str, T.DataType], what: str) -> DataFrame:
    """Fail early when a delivered table lacks a column or carries it with another type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in expected.items():
        if name not in fields:
            problems.append(f"missing {name}")
        elif fields[name] != dtype:
            problems.append(f"{name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df
