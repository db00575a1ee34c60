"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of up to ``ORDER`` successive words. Every
word of the trusted documents has its own counts; a word they never use gets the probability left
for unknown words. Counts, continuation counts and discounts are aggregated and joined in Spark,
sharded by the hashes of the word sequences.

The log probability of a text is a sum over the word sequences in it: each sequence of the model
carries one weight, which holds what it adds to the estimate of its shorter forms. Texts are thus
scored by one join of weights with the distinct sequences of each slice of the input.

A fifth of the trusted documents is held out of the counts. In each language the ``quantile`` of
their perplexities is the threshold; documents above it are rejected. A language without held-out
documents uses the threshold of all languages.

Nulls and odd rows: a text without words has no perplexity and is rejected; a null language is a
language of its own; repeated rows are scored row by row; without trusted documents nothing can
be judged and every text with words is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.words import batch_slices, text_bytes, window_hashes, word_hashes
from wattcast.session import broadcast_if_small, materialize

ORDER = 3
START, END = np.uint64(1), np.uint64(2)
SLICE = 8 << 20  # bytes of text whose equal sequences become one row


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with words, each between start marks and an end mark.

    Also the text of every entry, and its place in that text.
    """
    words, _, _, first = word_hashes(*text_bytes(texts))
    n = np.diff(first)
    used = np.flatnonzero(n)
    size = n[used] + ORDER
    begin = np.cumsum(size) - size
    tokens = np.full(size.sum(), START, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(used)) * ORDER + ORDER - 1, n[used])] = words
    tokens[begin + size - 1] = END
    return tokens, np.repeat(used, size), np.arange(len(tokens)) - np.repeat(begin, size)


def _names(k: int) -> list[str]:
    """Columns of a sequence of ``k`` words: its last words and, of those, all but the very last."""
    return [name for j in range(k, 0, -1) for name in ([f"last{j}", f"context{j}"] if j > 1 else ["last1"])]


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each sequence of ``ORDER`` words occurs, with the hashes of its shorter forms."""
    names = _names(ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text", SLICE):
                tokens, _, place = _padded(batch.column(0))
                ends = np.flatnonzero(place >= ORDER - 1)
                hashes = {k: window_hashes(tokens, k) for k in range(1, ORDER + 1)}
                _, at, n = np.unique(hashes[ORDER][ends - ORDER + 1], return_index=True, return_counts=True)
                ends = ends[at]
                columns = []
                for k in range(ORDER, 0, -1):
                    columns.append(hashes[k][ends - k + 1])
                    if k > 1:
                        columns.append(hashes[k - 1][ends - k + 1])
                yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(n)], [*names, "n"])

    found = docs.select("text").mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts for counts of one, two and more (Chen and Goodman)."""
    n1, n2, n3, n4 = (float(x or 0) for x in counts.agg(*[F.sum((F.col("n") == k).cast("long")) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2) if n1 + n2 else 0.5
    found = [k - (k + 1) * y * b / a if a and b else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [min(max(d, 0.05), k) for k, d in enumerate(found, 1)]


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, float]:
    """``sequence, weight`` of the model, and the log probability of an unknown word.

    A text's log probability is the sum of the weights of all sequences in it, plus that of an
    unknown word for each of its words and its end.
    """
    levels = {ORDER: materialize(counts)}
    for k in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts a sequence was seen
        levels[k] = materialize(levels[k + 1].groupBy(*_names(k)).agg(F.count("*").alias("n")))

    def taken(n: Column, d: list[float]) -> Column:
        return F.when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])

    d = _discounts(levels[1])
    total, left, kinds = (float(x or 0) for x in levels[1].agg(F.sum("n"), F.sum(taken(F.col("n"), d)), F.count("*")).first())
    unknown = left / total / (kinds + 1) if total else 1.0
    known = levels[1].select(F.col("last1").alias("sequence"), ((F.col("n") - taken(F.col("n"), d)) / (total or 1.0) + unknown).alias("p"))
    weights = known.select("sequence", (F.log("p") - float(np.log(unknown))).alias("weight"))
    for k in range(2, ORDER + 1):
        d = _discounts(levels[k])
        # What the discounts free in a context goes to the lower order.
        contexts = materialize(levels[k].groupBy(f"context{k}").agg(
            F.sum("n").alias("total"), (F.sum(taken(F.col("n"), d)) / F.sum("n")).alias("share")
        ))
        lower = known.select(F.col("sequence").alias(f"last{k - 1}"), F.col("p").alias("lower"))
        own = (F.col("n") - taken(F.col("n"), d)) / F.col("total")
        known = materialize(levels[k].join(contexts, f"context{k}").join(lower, f"last{k - 1}").select(
            F.col(f"last{k}").alias("sequence"), (own + F.col("share") * F.col("lower")).alias("p"), (F.col("share") * F.col("lower")).alias("without")
        ))
        weights = weights.unionAll(known.select("sequence", F.log("p") - F.log("without")))
        weights = weights.unionAll(contexts.select(f"context{k}", F.log("share")))
    return weights.groupBy("sequence").agg(F.sum("weight").alias("weight")), float(np.log(unknown))


def _occurrences(docs: DataFrame) -> DataFrame:
    """``sequence, rows``: the keys of the rows with a sequence, once per occurrence, for each slice of the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text", SLICE):
                tokens, text, place = _padded(batch.column(1))
                keys = batch.column(0).to_numpy(zero_copy_only=False)[text]
                for k in range(1, ORDER + 1):
                    ends = np.flatnonzero(place >= max(ORDER - 2, k - 1))
                    hashes = window_hashes(tokens, k)[ends - k + 1]
                    order = np.argsort(hashes, kind="stable")
                    hashes = hashes[order]
                    heads = np.flatnonzero(np.concatenate((np.ones(min(len(hashes), 1), bool), hashes[1:] != hashes[:-1])))
                    lists = pa.ListArray.from_arrays(np.append(heads, len(hashes)).astype(np.int32), keys[ends[order]])
                    rows = pa.RecordBatch.from_arrays([pa.array(hashes[heads].view(np.int64)), lists], ["sequence", "rows"])
                    yield from (rows.slice(at, 100_000) for at in range(0, rows.num_rows, 100_000))

    return docs.select("key", "text").mapInArrow(run, "sequence long, rows array<long>")


def log_probabilities(docs: DataFrame, weights: DataFrame, unknown: float) -> DataFrame:
    """``doc_id, lang, n_words, log_p`` of every row; texts without words have no ``log_p``."""
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    sums = _occurrences(keyed).join(weights, "sequence").select(F.explode("rows").alias("key"), "weight").groupBy("key").agg(F.sum("weight").alias("sum"))
    rows = keyed.select("key", "doc_id", "lang", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_words"))
    rows = rows.withColumn("copies", F.count("*").over(Window.partitionBy("key")))  # equal rows were summed up together
    log_p = F.coalesce(F.col("sum") / F.col("copies"), F.lit(0.0)) + (F.col("n_words") + 1) * unknown
    return rows.join(sums, "key", "left").select("doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, log_p).alias("log_p"))


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99) -> DataFrame:
    """``doc_id, lang, n_words, perplexity, threshold, kept`` of every row of ``docs``.

    ``docs`` has ``doc_id, lang, text``; ``trusted_ids`` names documents known to be good.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    trusted_ids = materialize(trusted_ids.select("doc_id").distinct())
    training = docs.where(~held_out).join(broadcast_if_small(trusted_ids.where(~held_out)), "doc_id", "left_semi")
    perplexity = F.exp(-F.col("log_p") / (F.col("n_words") + 1)).alias("perplexity")
    scored = materialize(log_probabilities(docs, *kneser_ney(sequence_counts(training))).select("doc_id", "lang", "n_words", perplexity))
    known = scored.join(trusted_ids.where(held_out), "doc_id", "left_semi")
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("threshold")
    by_language = known.groupBy("lang").agg(at).where("threshold is not null")
    overall = known.agg(at.alias("overall"))  # one row
    own = F.broadcast(by_language.select(F.col("lang").alias("of"), "threshold"))  # a row per language
    threshold = F.coalesce("threshold", "overall")
    return scored.join(own, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(overall)).select(
        "doc_id", "lang", "n_words", "perplexity", threshold.alias("threshold"),
        ((F.col("n_words") > 0) & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"),
    )
