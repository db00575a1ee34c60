"""Contiguous shards of nearly equal byte size.

The documents are range-partitioned by a hash of their text, so equal texts are neighbours.
Each partition sums its own sizes; the partitions' totals give every document its place in one
global order of bytes, which is cut at equal targets. Where a cut would part a small group of
equal texts, the whole group goes to one side. Groups larger than ``keep_together`` of a shard
(a text copied very often) are cut like any other rows, so sizes stay near equal.

Nulls and odd rows: a null text counts as empty, repeated rows take one place each, an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.session import materialize

ROW_BYTES = 8  # what a row takes beside its text


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's place in its partition: the bytes and rows before it."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        before = size + np.concatenate(([0], np.cumsum(sizes)))
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, part)), pa.array(before[:-1]), pa.array(np.arange(rows, rows + n))],
            [*batch.schema.names, "part", "bytes_before", "rows_before"],
        )
        rows, size = rows + n, int(before[-1])


def shard_by_bytes(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text", keep_together: float = 0.05) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    ordered = sized.repartitionByRange("text_hash", "doc_id").sortWithinPartitions("text_hash", "doc_id")
    schema = "doc_id long, size long, text_crc32 long, text_hash long, part long, bytes_before long, rows_before long"
    placed = materialize(ordered.mapInArrow(_running_totals, schema))

    # One row per partition: few, whatever the number of documents.
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_offset"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_offset"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    # A document belongs where its middle byte lies.
    shard_at = lambda start, size: F.least(((start + size / 2) * n_shards / F.col("total")).cast("int"), F.lit(n_shards - 1))
    start = F.col("bytes_offset") + F.col("bytes_before")
    cut = placed.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32", "text_hash", "total",
        start.alias("start"),
        (F.col("rows_offset") + F.col("rows_before")).alias("row"),
        shard_at(start, F.col("size")).alias("shard"),
    )
    # The text at each shard's start is the only one its cut can part: at most n_shards groups.
    at_cuts = cut.groupBy("shard").agg(F.min_by("text_hash", "row").alias("text_hash")).select("text_hash").distinct()
    moved = (
        cut.join(F.broadcast(at_cuts), "text_hash")
        .groupBy("text_hash", "total")
        .agg(F.min("start").alias("start"), F.sum("size").alias("size"))
        .where(F.col("size") * n_shards <= keep_together * F.col("total"))
        .select("text_hash", shard_at(F.col("start"), F.col("size")).alias("whole_shard"))
    )
    final = cut.join(F.broadcast(moved), "text_hash", "left").withColumn("shard", F.coalesce("whole_shard", "shard"))
    first = final.groupBy("shard").agg(F.min("row").alias("first_row"))
    return final.join(F.broadcast(first), "shard").select(
        F.col("doc_id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
