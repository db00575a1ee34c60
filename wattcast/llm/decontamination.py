"""Benchmark questions in documents, also with other numbers, names and units.

Both sides are brought to templates: numbers, units after a number and capitalised words, which may
be names, become typed placeholders. Windows of templates are joined by hash; a window with more
placeholders than other words says too little, so it is joined by its own words. Windows
of one question at one place of a document must then fill its slots consistently: a name of the
question always stands for the same name in the document (equal numbers may mean different
things, so they are free). A document holds a question if
``min_coverage`` of the question's windows agree. Where half of them or more have mostly constant
words, only those count; other questions are found word for word only.

Documents first test their windows against a bit table of the benchmark's hashes, which has a
fixed size; only windows that may match become rows.

Nulls and odd rows: null texts match nothing, questions of fewer than ``SHORTEST`` words are found
where they fill whole lines word for word, repeated rows of an id are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.words import LOWER, batch_slices, mix, span_hashes, text_bytes, window_hashes, word_spans
from wattcast.session import materialize

WIDTH, SHORTEST = 8, 5
TABLE_BITS = 1 << 20
UNITS = (
    "% € $ £ mm cm m km in ft yd mi miles mile metres metre meters meter g kg mg lb lbs oz tons tonnes l ml litres liters "
    "gallons s sec seconds second min minutes minute h hr hours hour days day weeks week months month years year mph kmh "
    "km/h w kw kwh mwh gwh v a hz °c °f c f k degrees percent cents cent dollars dollar euros euro pounds pound"
).split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
_TRIMMED = np.zeros(256, bool)
_TRIMMED[np.frombuffer(b".,;:!?\"'()[]", np.uint8)] = True


def canonical_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word and value of every word, whether it begins a line, and the index of each text's first word.

    The second last array has one more entry, so that a line's end can be looked up too.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.ones(1, bool), first
    breaks = np.concatenate(([0], np.cumsum(data == 10)))[starts]
    begins_line = np.concatenate(([True], breaks[1:] != breaks[:-1], [True]))
    begins_line[first] = True
    for _ in range(3):
        starts = starts + (_TRIMMED[data[starts]] & (ends - starts > 1))
        ends = ends - (_TRIMMED[data[ends - 1]] & (ends - starts > 1))
    values = span_hashes(LOWER[data], starts, ends)
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    number = digits[ends] > digits[starts]
    units = text_bytes(pa.array(UNITS))
    unit_hashes = span_hashes(units[0], units[1][:-1], units[1][1:])
    after_number = np.concatenate(([False], number[:-1]))
    initial, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((initial >= 65) & (initial <= 90)) | ((initial == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    template = np.where(capital, NAME, values)
    template = np.where(after_number & np.isin(values, unit_hashes), UNIT, template)
    return np.where(number, NUMBER, template), values, begins_line, first


def _windows(texts: pa.Array, widths: list[int], whole_only: bool = False):
    """``(width, text, position, hash, place, slots)`` of all windows; ``place`` is that in ``slots``."""
    template, values, begins_line, first = canonical_words(texts)
    slot = template <= UNIT
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    free = np.concatenate(([0], np.cumsum(slot)))
    for width in widths:
        at = np.arange(max(len(template) - width + 1, 0))
        exact = (2 * (free[at + width] - free[at]) > width) | (width < SHORTEST)
        hashes = mix(np.where(exact, ~window_hashes(values, width), window_hashes(template, width)) + np.uint64(width))
        keep = text[at] == text[at + width - 1]
        if width < SHORTEST:
            keep &= begins_line[at] & begins_line[at + width]
        if whole_only:  # texts shorter than a full window are one window; longer ones have full windows
            keep &= np.minimum(np.diff(first), WIDTH)[text[at]] == width
        at = at[keep]
        yield width, text[at], at - first[text[at]], hashes[at], at, np.where(slot, values & ~np.uint64(3) | template, np.uint64(0))


def _window_rows(table: DataFrame, widths: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """Rows ``id, position, template, slots`` of the windows; ``wanted`` is the bit table to pass.

    A slot is 0 for a constant word, else the hash of its value with the placeholder's type in the
    lowest two bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text"):
                for width, text, position, hashes, at, slots in _windows(batch.column(1), widths, wanted is None):
                    if wanted is not None:
                        bit = (hashes % np.uint64(TABLE_BITS)).astype(np.int64)
                        hit = (wanted[bit >> 3] >> (bit & 7)) & 1 == 1
                        text, position, hashes, at = text[hit], position[hit], hashes[hit], at[hit]
                    values = slots[at[:, None] + np.arange(width)].ravel().view(np.int64)
                    lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, dtype=np.int32), values)
                    columns = [batch.column(0).take(pa.array(text)), pa.array(position, pa.int64()), pa.array(hashes.view(np.int64)), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "position", "template", "slots"])

    return table.mapInArrow(run, "id long, position long, template long, slots array<long>")


def find_questions(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.6) -> DataFrame:
    """``doc_id, item_id, coverage, verbatim`` for every document that holds a benchmark item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    questions = _window_rows(items, list(range(1, WIDTH + 1)))
    constant = 2 * F.size(F.filter("slots", lambda s: s != 0)) <= F.size("slots")
    of_item = Window.partitionBy("id")  # one question's windows
    questions = questions.withColumn("mostly", 2 * F.count_if(constant).over(of_item) >= F.count("*").over(of_item))
    questions = materialize(questions.where(constant | ~F.col("mostly")).drop("mostly"))
    widths = sorted(r[0] for r in questions.select(F.size("slots")).distinct().collect())
    table = np.zeros(TABLE_BITS, np.uint8)
    table[questions.select(F.pmod("template", F.lit(TABLE_BITS)).alias("bit")).distinct().toPandas()["bit"]] = 1
    found = _window_rows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), widths, np.packbits(table, bitorder="little"))

    asked = questions.select(
        F.col("id").alias("item_id"), "template", F.col("position").alias("item_position"), F.col("slots").alias("item_slots")
    )
    # One place of a document at which one question may start.
    places = found.join(asked, "template").groupBy("id", "item_id", (F.col("position") - F.col("item_position")).alias("place")).agg(
        F.collect_set("item_position").alias("positions"),
        F.array_distinct(F.flatten(F.collect_list(F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)))).alias("pairs"),
    )
    names = F.filter("pairs", lambda p: F.pmod(p["item_slots"], F.lit(4)) == int(NAME))
    asked_names = F.array_distinct(F.transform(names, lambda p: p["item_slots"]))
    consistent = places.where(F.size(asked_names) == F.size(names))
    totals = questions.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("position").alias("windows"))
    covered = consistent.groupBy("id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("covered"),
        # Of the place with most windows; others hold repeated phrases.
        F.max(F.struct(F.size("positions"), F.forall("pairs", lambda p: p["item_slots"] == p["slots"]).alias("same")))["same"].alias("verbatim"),
    )
    share = F.col("covered") / F.col("windows")
    return covered.join(totals, "item_id").where(share >= min_coverage).select(
        F.col("id").alias("doc_id"), "item_id", share.alias("coverage"), "verbatim"
    )
