"""Phrases whose words occur together far more often than apart, per language.

Every phrase of up to four words is counted exactly, in counting quotient filters:

1. Texts are cut into slices; each keeps its words once and the text as numbers into that list.
2. Words frequent enough for a phrase get a dense number, which is joined back to the slices.
3. A phrase is packed from its words' numbers and permuted, which can be undone. The first bits of the
   result, the quotient, name a filter; the rest, the remainder, is stored in it in full, in as few
   bytes as the vocabulary needs, with a count. Tasks send one sorted filter per quotient.
4. Filters of one quotient are merged and the frequent phrases turned back into words.

Pairs come first. Longer phrases are counted only where a bit table of the frequent pairs marks all of
theirs; the table has a largest size, beyond which more phrases than needed are counted.

The permutation spreads phrases evenly, so every filter is about equally large however frequent a
phrase is, and a frequent phrase is one entry of each task's filter. The number of filters grows with
the text.

Nulls and odd rows: a null text is empty, a null language ``und``; repeated rows count again; empty
tables give no phrases. Long texts are read whole; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.words import IS_SPACE, LOWER, batch_slices, mix, text_bytes, word_spans
from wattcast.session import materialize, new_run_dir

SLICE_BYTES = 4 << 20
FILTER_ENTRIES = 1 << 20  # occurrences of phrases per quotient, about
HELD_ENTRIES = 1 << 21  # entries a task holds before it sends its filters
TABLE_BITS, TABLE_CHUNK = 1 << 27, 1 << 13  # largest size of the table of frequent pairs; bytes gathered at once
_FOLDED = LOWER.copy()  # A-Z lower-cased, all marks that end a piece as line feeds
_FOLDED[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slice, lang, words, counts, tokens``; a token is a word's number from 1, negative at a piece's end."""
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in batch_slices(whole, "text", SLICE_BYTES):
            languages = batch.column(0).dictionary_encode()
            for code, lang in enumerate(languages.dictionary.to_pylist()):
                data, offsets = text_bytes(batch.column(1).filter(pa.array(languages.indices.to_numpy() == code)))
                data = _FOLDED[data]
                starts, ends, first = word_spans(data, offsets)
                if not len(starts):
                    continue
                piece = np.concatenate(([0], np.cumsum(data == 10)))[starts] + np.repeat(np.arange(len(first) - 1), np.diff(first))
                letters = data[~IS_SPACE[data]].tobytes()
                places = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places.tobytes()), pa.py_buffer(letters)).dictionary_encode()
                tokens = words.indices.to_numpy().astype(np.int32) + 1
                counts = np.bincount(tokens - 1, minlength=len(words.dictionary))
                last = np.append(piece[1:] != piece[:-1], True)
                number += 1
                lists = (words.dictionary.cast(pa.string()), pa.array(counts), pa.array(np.where(last, -tokens, tokens)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang]), *(pa.ListArray.from_arrays([0, len(one)], one) for one in lists)],
                    ["slice", "lang", "words", "counts", "tokens"],
                )


def _numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with an ``id`` from 1 without gaps, and the number of rows."""
    words = materialize(words)
    sizes = {r["part"]: r["count"] for r in words.groupBy(F.spark_partition_id().alias("part")).count().collect()}  # a row per partition
    before, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        before.append(total)
        total += sizes.get(part, 0)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return materialize(words.withColumn("id", F.element_at(F.lit(before or [0]), F.spark_partition_id() + 1) + row + 1)), total


def permute(high: np.ndarray, low: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle numbers of two halves of ``bits`` bits among themselves (a Feistel network), or undo it."""
    mask = np.uint64((1 << bits) - 1)
    for key in (np.uint64(k) for k in ((4, 3, 2, 1) if back else (1, 2, 3, 4))):
        if back:
            high, low = low ^ (mix(high + (key << np.uint64(60))) & mask), high
        else:
            high, low = low, high ^ (mix(low + (key << np.uint64(60))) & mask)
    return high, low


def _merged(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries with the counts of equal ones added up."""
    order = np.lexsort((low, high))
    high, low, n = high[order], low[order], n[order]
    heads = np.flatnonzero(np.concatenate((np.ones(min(len(high), 1), bool), (high[1:] != high[:-1]) | (low[1:] != low[:-1]))))
    return high[heads], low[heads], np.add.reduceat(n, heads) if len(heads) else n


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``run``: the numbers of a slice's frequent words, negative before a rare word or a piece's end."""
    for batch in batches:
        for tokens, at, ids in zip(*(batch.column(c) for c in ("tokens", "at", "id")), strict=True):
            tokens = tokens.values.to_numpy()
            number = np.zeros(int(np.abs(tokens).max()) + 1, np.int64)
            number[at.values.to_numpy() + 1] = ids.values.to_numpy()
            found = number[np.abs(tokens)]
            last = (tokens < 0) | np.append(found[1:] == 0, True)
            found, last = found[found > 0], last[found > 0]
            used = ~(last & np.append(True, last[:-1]))  # a word between breaks is in no phrase
            run = pa.array(np.where(last, -found, found)[used])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(run)], run)], ["run"])


def _table_place(first: np.ndarray, second: np.ndarray, table_bits: int) -> np.ndarray:
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) % np.uint64(table_bits)).astype(np.int64)


def _phrases(run: np.ndarray, sizes: tuple[int, ...], half: int, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of the given sizes, packed and permuted; ``table`` marks the pairs that may be frequent."""
    ids, last = np.abs(run).astype(np.uint64), run < 0
    linked = ~last[:-1]
    if table is not None:
        place = _table_place(ids[:-1], ids[1:], 8 * len(table))
        linked &= (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    shift, per_half = np.uint64(half), max(sizes) // 2
    halves: tuple[list, list] = ([], [])
    starts = np.flatnonzero(linked)
    for size in range(2, max(sizes) + 1):
        starts = starts[starts + size - 2 < len(linked)]
        starts = starts[linked[starts + size - 2]]
        if size in sizes:
            parts = [np.zeros(len(starts), np.uint64)] * (max(sizes) - size) + [ids[starts + k] for k in range(size)]
            for packed, of_half in zip(halves, (parts[:per_half], parts[per_half:]), strict=True):
                packed.append(of_half[0] if per_half == 1 else of_half[0] << shift | of_half[1])
    return permute(np.concatenate(halves[0]), np.concatenate(halves[1]), half * per_half)


def _write_filter(high: np.ndarray, low: np.ndarray, n: np.ndarray, widths: tuple[int, int]) -> bytes:
    """Remainders in as few bytes as they need; counts in one byte, large ones again in full at the end."""
    bytes_of = lambda values, width: values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    body = np.hstack((bytes_of(high, widths[0]), bytes_of(low, widths[1]), np.minimum(n, 255).astype(np.uint8)[:, None]))
    return np.int64(len(n)).tobytes() + body.tobytes() + n[n >= 255].astype(np.int64).tobytes()


def _read_filter(data: bytes, widths: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size, width = int(np.frombuffer(data, np.int64, 1)[0]), sum(widths) + 1
    body = np.frombuffer(data, np.uint8, size * width, 8).reshape(size, width)

    def numbers(columns: np.ndarray) -> np.ndarray:
        out = np.zeros((size, 8), np.uint8)
        out[:, : columns.shape[1]] = columns
        return out.view("<u8").ravel()

    n = body[:, -1].astype(np.int64)
    n[n == 255] = np.frombuffer(data[8 + size * width :], np.int64)
    return numbers(body[:, : widths[0]]), numbers(body[:, widths[0] : -1]), n


def number_texts(slices: DataFrame, words: DataFrame) -> DataFrame:
    """``run``: the texts as their frequent words' numbers."""
    listed = slices.select("slice", "lang", F.posexplode("words").alias("at", "word")).join(words.select("lang", "word", "id"), ["lang", "word"])
    known = listed.groupBy("slice").agg(F.collect_list("at").alias("at"), F.collect_list("id").alias("id"))
    return slices.select("slice", "tokens").join(known, "slice").select("tokens", "at", "id").mapInArrow(_runs, "run array<long>")


def frequent_pairs_table(pairs: DataFrame) -> np.ndarray:
    """A bit table that marks all ``pairs``; it grows with them up to ``TABLE_BITS``, where it marks others too."""
    table_bits = min(max(1 << (16 * pairs.count()).bit_length(), 8 * TABLE_CHUNK), TABLE_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).values.to_numpy().astype(np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(_table_place(ids[:, 0], ids[:, 1], table_bits))], ["place"])

    def gather(group: pa.Table) -> pa.Table:
        marks = np.zeros(8 * TABLE_CHUNK, np.uint8)
        marks[group["place"].to_numpy() % (8 * TABLE_CHUNK)] = 1
        return pa.table({"chunk": group["chunk"][:1], "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()])})

    places = pairs.select("ids").mapInArrow(mark, "place long").distinct()
    chunks = places.withColumn("chunk", (F.col("place") / (8 * TABLE_CHUNK)).cast("long")).groupBy("chunk").applyInArrow(gather, "chunk long, marks binary")
    table = np.zeros(table_bits // 8, np.uint8)
    for row in chunks.collect():  # no more than the table's fixed largest size
        table[row["chunk"] * TABLE_CHUNK : (row["chunk"] + 1) * TABLE_CHUNK] = np.frombuffer(row["marks"], np.uint8)
    return table


def count_phrases(runs: DataFrame, sizes: tuple[int, ...], n_words: int, n_ids: int, min_count: int, table: np.ndarray | None = None) -> DataFrame:
    """``ids, a``: phrases of the given sizes as their words' numbers, with at least ``min_count`` occurrences."""
    half = max(n_ids.bit_length(), 1)
    bits = half * (max(sizes) // 2)
    least = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quotient = min(max((len(sizes) * n_words // FILTER_ENTRIES).bit_length(), (least - 1).bit_length()), bits)
    rest = np.uint64(bits - quotient)
    widths = (-(-int(rest) // 8), -(-bits // 8))

    def filters(entries: list) -> Iterator[pa.RecordBatch]:
        high, low, n = _merged(*(np.concatenate(c) for c in zip(*entries, strict=True)))
        heads = high >> rest
        cuts = np.flatnonzero(np.concatenate((np.ones(min(len(high), 1), bool), heads[1:] != heads[:-1])))
        high = high & np.uint64((1 << int(rest)) - 1)
        written = [_write_filter(high[a:b], low[a:b], n[a:b], widths) for a, b in zip(cuts, [*cuts[1:], len(high)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(heads[cuts].astype(np.int64)), pa.array(written, pa.binary())], ["quotient", "filter"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for run in batch.column(0):
                high, low = _phrases(run.values.to_numpy(), sizes, half, table)
                if size + len(high) > HELD_ENTRIES and size:
                    yield from filters(held)
                    held, size = [], 0
                held.append(_merged(high, low, np.ones(len(high), np.int64)))
                size += len(held[-1][0])
        if size:
            yield from filters(held)

    def merge(group: pa.Table) -> pa.Table:
        high, low, n = _merged(*(np.concatenate(c) for c in zip(*(_read_filter(f, widths) for f in group["filter"].to_pylist()), strict=True)))
        keep = n >= min_count
        high = high[keep] | np.uint64(group["quotient"][0].as_py()) << rest
        packed = permute(high, low[keep], bits, back=True)
        word, shift = np.uint64((1 << half) - 1), np.uint64(half)
        parts = [part for p in packed for part in ((p,) if max(sizes) == 2 else (p >> shift, p & word))]
        parts = np.column_stack(parts).astype(np.int64)
        lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum((parts > 0).sum(axis=1)))).astype(np.int32), parts[parts > 0])
        return pa.table({"ids": lists, "a": n[keep]})

    return runs.mapInArrow(send, "quotient long, filter binary").groupBy("quotient").applyInArrow(merge, "ids array<long>, a long")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``ids, a, l, r, score``: each phrase with its weakest cut, without those that a longer one explains."""
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    counts = phrases.select(F.col("ids").alias("part"), F.col("a").alias("of")).unionByName(words.select(F.array("id").alias("part"), F.col("n").alias("of")))
    counts = materialize(counts)
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", 1, F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    cuts = cuts.join(counts.select(F.col("part").alias("left"), F.col("of").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("part").alias("right"), F.col("of").alias("r")), "right")
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda at: F.slice("ids", at, size))))
    longer = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    explained = 100 * wide("longer") >= 80 * wide("a")
    return weakest.join(longer, "ids", "left").where(~F.coalesce(explained, F.lit(False))).select("ids", "a", "cut.l", "cut.r", "cut.score")


def _first(rows: DataFrame, order: list, limit: int, ties: bool) -> DataFrame:
    """The first rows of each language; parts of a language are cut down before they meet in one task."""
    place = F.rank() if ties else F.row_number()
    parts = rows.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(64)))
    parts = parts.withColumn("rank", place.over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= limit)
    return parts.drop("part").withColumn("rank", place.over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit)


def find_collocations(docs: DataFrame, min_count: int = 30, per_language: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's strongest phrases of two to four words.

    ``docs`` has ``lang, text``. A phrase occurs ``a`` times; cut in two, its parts occur ``l`` and ``r``
    times. ``score`` is ``2,000,000 a / (l + r)``, rounded down, at the cut where it is lowest; 1,000,000
    means that the parts never occur apart. ``n`` counts the language's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path = new_run_dir(docs.sparkSession, "collocations")
    schema = "slice long, lang string, words array<string>, counts array<long>, tokens array<int>"
    texts.mapInArrow(_slices, schema).write.parquet(f"{path}/slices")
    slices = docs.sparkSession.read.schema(schema).parquet(f"{path}/slices")
    listed = slices.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    sizes = materialize(slices.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n")))
    words, n_ids = _numbered(listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    n_words = sizes.agg(F.sum("n")).first()[0] or 0
    number_texts(slices, words).write.parquet(f"{path}/runs")
    runs = docs.sparkSession.read.schema("run array<long>").parquet(f"{path}/runs")
    pairs = materialize(count_phrases(runs, (2,), n_words, n_ids, min_count))
    longer = count_phrases(runs, (3, 4), n_words, n_ids, min_count, frequent_pairs_table(pairs))
    phrases = materialize(pairs.unionByName(longer))
    scored = score_phrases(phrases, words)
    scored = scored.join(words.select(F.col("id").alias("first"), "lang"), F.col("first") == F.col("ids")[0]).drop("first")
    best = materialize(_first(scored, [F.desc("score"), F.desc("a")], per_language, ties=True).drop("rank"))
    spelled = best.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    ranked = _first(best.join(spelled, "ids"), [F.desc("score"), F.desc("a"), F.asc("phrase")], per_language, ties=False)
    return ranked.join(F.broadcast(sizes), "lang").select(  # a row per language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
