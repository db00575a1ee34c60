"""Queries of the corpus operators: functions of ``(spark, folder)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import (
    collocations,
    decontamination,
    host_rules,
    line_templates,
    main_text,
    near_duplicates,
    packing,
    quality_model,
    shards,
    url_rules,
)
from wattcast.sources.tables import read_table


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with their hosts' failure rates taken into account."""
    return host_rules.judge(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page urls the host and path rules allow or block."""
    return url_rules.judge(read_table(spark, root, "pages"), url_rules.rule_table(spark))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal size."""
    placed = shards.shard_by_bytes(read_table(spark, root, "documents"), n_shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def word_vocabulary(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens.

    ``vocabulary_dir`` holds ``word_bpe_49k.json``; by default the folder that TOKENIZER_DIR names.
    """
    return packing.pack(read_table(spark, root, "documents"), word_vocabulary(vocabulary_dir))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read_table(spark, root, "pages"))


def trusted_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like the ones labelled good and not toxic."""
    trusted = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return quality_model.classify(read_table(spark, root, "documents"), trusted)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold a benchmark item, word for word or with other names and numbers."""
    return decontamination.find_questions(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicates_by_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(read_table(spark, root, "documents"))


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.find_collocations(read_table(spark, root, "documents"))
