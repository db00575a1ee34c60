"""Dropping lines that recur across documents as templates with variable fields.

Lines are parsed into a tree of fixed depth: first by their number of words, then by their
leading words. Words with digits are variable from the start. Within a leaf a line's
template is its most widely shared words: as many as a template needs, and all others about as
frequent at their places. Rarer words are values of variable fields, however often they occur in
a large leaf. Templates found in ``min_documents`` different texts are dropped
everywhere but in the document with the lowest id, so no content leaves the corpus altogether.

Only lines of leaves with enough lines are taken apart, each word being a field of its own.

Nulls and odd rows: a null text stays null; lines with fewer than ``min_words`` words are too short
to be a template and stay; rows with equal texts count as one document and are treated alike. Other columns
pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.words import batch_slices, mix, span_hashes, text_bytes, word_spans
from wattcast.session import broadcast_if_small, materialize

LEADING = 3
LINES = "doc_id long, text_hash long, line int, n_words int, leaf long, words array<long>"


def _parse(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, word count and leaf of every line that is long enough, and all their words."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    words[digits[ends] > digits[starts]] = 1  # a number, date or code
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    number = breaks[starts] - breaks[offsets[text]]
    begins = np.ones(len(words), bool)
    begins[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1])
    head = np.flatnonzero(begins)
    count = np.diff(np.append(head, len(words)))
    line = np.cumsum(begins) - 1
    leaf = count.astype(np.uint64)
    for k in range(LEADING):
        leaf = mix(leaf + np.where(count > k, words[np.minimum(head + k, len(words) - 1)], 0)) if len(words) else leaf
    long = count >= min_words
    return text[head][long], number[head][long], count[long], leaf[long], words[long[line]]


def _leaves(docs: DataFrame, min_words: int) -> DataFrame:
    """``leaf, n``: how many lines fall into each leaf, added up per slice of the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text"):
                leaves, counts = np.unique(_parse(batch.column(0), min_words)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaves.view(np.int64)), pa.array(counts)], ["leaf", "n"])

    return docs.select("text").mapInArrow(run, "leaf long, n long")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text"):
                text, number, count, leaf, words = _parse(batch.column(2), min_words)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(count))).astype(np.int32), words.view(np.int64))
                columns = [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text))]
                columns += [pa.array(number, pa.int32()), pa.array(count, pa.int32()), pa.array(leaf.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "line", "n_words", "leaf", "words"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(run, LINES)


def recurring_lines(docs: DataFrame, min_documents: int, min_words: int, min_constant: float) -> DataFrame:
    """``text_hash, line`` of every line to drop; ``docs`` has ``doc_id, text_hash, text``."""
    busy = _leaves(docs, min_words).groupBy("leaf").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    # Few lines are in busy leaves; only they are taken apart.
    lines = materialize(_lines(docs, min_words).join(broadcast_if_small(materialize(busy)), "leaf", "left_semi"))
    fields = lines.select("doc_id", "text_hash", "line", "n_words", "leaf", F.posexplode("words").alias("field", "value"))
    level = F.floor(F.log2("count")).cast("int").alias("level")  # words of one level are about as frequent
    shared = fields.groupBy("leaf", "field", "value").count().where(F.col("count") >= min_documents).select("leaf", "field", "value", level)
    parsed = fields.join(shared, ["leaf", "field", "value"]).groupBy("text_hash", "line", "leaf", "n_words").agg(
        F.min("doc_id").alias("doc_id"), F.sort_array(F.collect_set(F.struct("field", "value", "level"))).alias("shared")
    )
    # Most of a template is constant: two lines that merely begin alike are not one.
    needed = F.greatest(F.ceil(F.col("n_words") * min_constant), F.lit(1)).cast("int")
    parsed = parsed.where(F.size("shared") >= needed).withColumn("least", F.sort_array("shared.level", asc=False)[needed - 1])
    constants = F.filter("shared", lambda w: w["level"] >= F.col("least"))
    parsed = materialize(parsed.select("doc_id", "text_hash", "line", F.xxhash64("leaf", constants).alias("template")))
    texts = parsed.groupBy("template", "text_hash").agg(F.min("doc_id").alias("doc_id"))
    templates = texts.groupBy("template").agg(
        F.count("*").alias("documents"), F.min(F.struct("doc_id", "text_hash"))["text_hash"].alias("keeper")
    ).where(F.col("documents") >= min_documents)
    return parsed.join(templates, "template").where("text_hash <> keeper").select("text_hash", "line").distinct()


def _cleaned(docs: DataFrame, min_documents: int, min_words: int, min_constant: float, id_column: str, text_column: str) -> tuple[DataFrame, list[Column], dict[str, Column]]:
    """The rows of ``docs`` beside their lines to drop, the cleaned columns of ``docs``, and figures of each row."""
    text = F.col(text_column)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    dropped = recurring_lines(source, min_documents, min_words, min_constant).groupBy("text_hash").agg(F.collect_list("line").alias("dropped"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("__dropped.dropped", i))
    found = F.col("__dropped.dropped").isNotNull()
    joined = docs.join(dropped.alias("__dropped"), F.xxhash64(text) == F.col("__dropped.text_hash"), "left")
    cleaned = F.when(found, F.array_join(kept, "\n")).otherwise(text)
    return joined, [cleaned.alias(c) if c == text_column else docs[c] for c in docs.columns], {
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_dropped_lines": F.when(found, F.size("__dropped.dropped")).otherwise(0),
        "kept_share": F.when(found, F.length(cleaned) / F.length(text)).otherwise(1.0),
    }


def remove_recurring_lines(
    docs: DataFrame, min_documents: int = 5, min_words: int = 5, min_constant: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows and columns of ``docs`` with ``text`` cleaned."""
    rows, columns, _ = _cleaned(docs, min_documents, min_words, min_constant, id_column, text_column)
    return rows.select(*columns)


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 5, min_words: int = 5, min_constant: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with ``text`` cleaned, plus ``n_lines``, ``n_dropped_lines`` and ``kept_share`` of its characters.

    These three replace columns of ``docs`` with the same name.
    """
    rows, columns, figures = _cleaned(docs, min_documents, min_words, min_constant, id_column, text_column)
    own = [column for name, column in zip(docs.columns, columns, strict=True) if name.lower() not in figures]
    return rows.select(*own, *[column.alias(name) for name, column in figures.items()])
