"""URL rules by a sorted sweep over reversed host names.

A host written back to front (``example.net`` is ``net.example.``) turns "this host and all its
subdomains" into one interval of sorted keys. The distinct hosts and the rules are sorted
together; each rule carries the stack of rules whose intervals hold its start, so the last rule
before a host brings every rule that can still be open there. Hosts, not urls, are swept: a host
with a third of all urls is one row. The urls then pick the longest rule on their host's stack
whose path begins theirs.

Nulls and odd rows: a null url, or one without ``://``, has an empty host and path and fits no
rule. Repeated rows are judged row by row. If two rules tie in length, the one with the longer
host wins, then block before allow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.session import materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``: a host's subdomains sort right behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host its key and all rules on it and on the hosts it is nested in."""
    entries = rules.select(
        host_key(F.col("host")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("path"),
            host_key(F.col("host")).alias("key"),
        ).alias("entry"),
    ).distinct()
    labels = F.split("key", r"\.")
    opens = entries.select("key").distinct().select(
        F.col("key").alias("start"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
        ).alias("key"),
    )
    return opens.join(entries, "key").groupBy("start").agg(F.collect_list("entry").alias("stack"))


def sweep(hosts: DataFrame, stacks: DataFrame) -> DataFrame:
    """The open rules of every host that has any: ``host, stack``."""
    events = hosts.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), "host").unionByName(
        stacks.select(F.col("start").alias("key"), F.lit(0).alias("kind"), "stack"), allowMissingColumns=True
    )
    # Sorted ranges of keys; a range starts with the last rule of the ranges before it.
    ranged = materialize(events.repartitionByRange("key", "kind").withColumn("range", F.spark_partition_id()))
    last = ranged.where("kind = 0").groupBy("range").agg(F.max_by("stack", "key").alias("last_stack"))
    ranges = ranged.select("range").distinct().join(last, "range", "left")  # as many rows as partitions
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range", F.last("last_stack", ignorenulls=True).over(before).alias("carried"))
    upto = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.withColumn("last_stack", F.last("stack", ignorenulls=True).over(upto)).where("kind = 1")
    return (
        swept.join(F.broadcast(carried), "range")
        .select(
            "host",
            F.filter(F.coalesce("last_stack", "carried"), lambda e: F.startswith(F.col("key"), e["key"])).alias("stack"),
        )
        .where(F.size("stack") > 0)
    )


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` of every url; ``default`` where no rule fits."""
    url = F.col(url_column)
    parts = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    open_rules = sweep(parts.select("host").distinct(), rule_stacks(rules))
    fitting = F.filter("stack", lambda e: F.startswith(F.col("path"), e["path"]))
    best = F.array_max(fitting)  # longest rule, then longest host, then block
    return parts.join(open_rules, "host", "left").select(id_column, "host", "path", best.alias("best")).select(
        id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """The rules as a table of ``host, path, verdict``."""
    rows = [F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), r, strict=True)]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))
