"""Prepares a text corpus for training: filter, clean, deduplicate, decontaminate, pack.

Each stage is a function of ``(spark, docs, folder)``. :func:`run` writes every stage's result as
Parquet below the shared folder of the session and reads it again for the next stage, so a stopped
executor or a failed stage repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import decontamination, host_rules, line_templates, near_duplicates, packing
from wattcast.llm.queries import word_vocabulary
from wattcast.session import broadcast_if_small, materialize, new_run_dir
from wattcast.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return host_rules.keep_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without recurring lines; only those left without words go."""
    cleaned = line_templates.remove_recurring_lines(docs).where(F.col("text").rlike(r"\S"))
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_questions(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(materialize(leaks)), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, word_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    out = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
