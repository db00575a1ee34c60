"""Quality rules judged per host.

Every document is measured with a few counts, each rule turns the counts into a failure flag,
failures are summed per host, and the hosts' failure rates are shrunk towards the corpus with a
beta prior whose two parameters come from the spread of the hosts' own rates (method of
moments). A host whose shrunk rate passes ``host_limit`` for any rule is rejected with all its
documents; elsewhere a document falls only by its own failures. Everything runs as DataFrame
expressions.

Nulls and odd rows: a null text counts as empty (and fails the base rule), a null host has no
verdict, so its documents are judged alone. Repeated rows are judged row by row. Columns of the
input other than the named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.session import broadcast_if_small, materialize, new_run_dir

SPACES = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
PACKED_WINDOWS = 1 << 16


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text.

    Each window becomes one long: its hash in the upper bits, its position in as many lower bits
    as the text needs. Sorted, equal windows are neighbours, so long texts cost n log n. In texts of
    more than ``PACKED_WINDOWS`` words too few bits would be left for the hash; there, pairs of whole
    hash and position are sorted, which takes longer.
    """

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)),
        )

    def count(packed: Column, bits: Column) -> Column:
        key = lambda x: F.call_function("shiftright", x, bits)
        position = lambda x: x - F.call_function("shiftleft", key(x), bits)
        twice = F.filter(
            packed,
            lambda x, i: (key(x) == key(F.get(packed, i - 1))) | (key(x) == key(F.get(packed, i + 1))),
        )
        covered = F.flatten(F.transform(twice, lambda x: F.array(position(x), position(x) + 1, position(x) + 2)))
        return F.size(F.array_distinct(covered)).cast("long")

    def packed(w: Column, bits: Column) -> Column:
        return F.sort_array(
            F.transform(w, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
        )

    def count_pairs(pairs: Column) -> Column:
        same = lambda x, y: x["hash"] == y["hash"]
        twice = F.filter(pairs, lambda x, i: same(x, F.get(pairs, i - 1)) | same(x, F.get(pairs, i + 1)))
        covered = F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.size(F.array_distinct(covered)).cast("long")

    def of(w: Column) -> Column:
        bits = F.coalesce(F.length(F.bin(F.size(w).cast("long"))), F.lit(1))
        short = _bind(bits, lambda b: _bind(packed(w, b), lambda p: count(p, b)))
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(w) > PACKED_WINDOWS, _bind(pairs, count_pairs)).otherwise(short)

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _bind(windows(h), of))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Counts of every document over its whole text: one row per input row, kept whole as ``row``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(host_column).alias("host"),
        F.filter(F.split(text, WORD_GAP), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    return base.select(
        "row",
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def rules() -> dict[str, Column]:
    """Each rule's failure over the counts of :func:`measure`."""
    return {
        "base": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "dup_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words")),
    }


def host_rates(flagged: DataFrame, names: list[str]) -> DataFrame:
    """Shrunk failure rate of every rule per host: ``(failures + a) / (documents + a + b)``."""
    hosts = flagged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.sum(F.col(f"{r}_failed").cast("long")).alias(r) for r in names]
    )
    rate = lambda r: F.col(r) / F.col("n_docs")
    spread = hosts.agg(
        *[F.avg(rate(r)).alias(f"{r}_mean") for r in names], *[F.var_pop(rate(r)).alias(f"{r}_var") for r in names]
    )
    joined = hosts.join(F.broadcast(spread))  # one row of moments

    def shrunk(r: str) -> Column:
        mean, var = F.col(f"{r}_mean"), F.col(f"{r}_var")
        # a + b from the moments; hosts without spread share one rate, so the prior is strong.
        weight = F.greatest(F.coalesce(F.try_divide(mean * (1 - mean), var) - 1, F.lit(1e6)), F.lit(1.0))
        return (F.col(r) + weight * mean) / (F.col("n_docs") + weight)

    return joined.select("host", "n_docs", *[shrunk(r).alias(f"{r}_rate") for r in names])


def _flagged(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    return measure(docs, **columns).select("*", *[c.alias(f"{r}_failed") for r, c in rules().items()])


def _with_hosts(flagged: DataFrame, measured: DataFrame, host_limit: float) -> DataFrame:
    """``flagged`` with ``host_rejected`` and ``kept``, from the failures of all ``measured`` rows."""
    names = list(rules())
    rates = host_rates(measured, names)
    rejected = materialize(rates.where(F.greatest(*[F.col(f"{r}_rate") for r in names]) > host_limit).select("host"))
    rejected = broadcast_if_small(rejected.withColumn("rejected", F.lit(True)))
    joined = flagged.join(rejected, "host", "left").withColumn("host_rejected", F.coalesce("rejected", F.lit(False)))
    failed = F.greatest(*[F.col(f"{r}_failed") for r in names])
    return joined.withColumn("kept", ~failed & ~F.col("host_rejected"))


def judge(docs: DataFrame, host_limit: float = 0.6, **columns: str) -> DataFrame:
    """Verdict per document: its counts, ``base_failed``, ``kept`` and whether its host fell."""
    measured = materialize(_flagged(docs, columns).drop("row"))
    return _with_hosts(measured, measured, host_limit).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected"
    )


def keep_documents(docs: DataFrame, host_limit: float = 0.6, **columns: str) -> DataFrame:
    """The rows of ``docs`` that pass.

    Texts are measured once: rows that fall by their own failures are written without their content.
    """
    flagged = _flagged(docs, columns)
    failed = F.greatest(*[F.col(f"{r}_failed") for r in rules()])
    path = f"{new_run_dir(docs.sparkSession, 'host-rules')}/measured"
    flagged.select("host", *[f"{r}_failed" for r in rules()], F.when(~failed, F.col("row")).alias("row")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return _with_hosts(measured, measured.drop("row"), host_limit).where("kept").select("row.*")
