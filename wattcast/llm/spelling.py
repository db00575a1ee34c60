"""Spelling variants of a corpus's words, grouped by one-letter edits.

Words that differ by one inserted, deleted or replaced letter are found by permuterm rotations. A word
``abcd`` ends in a mark and is turned at every letter: ``d$abc``, ``cd$ab``, ... Turned so that
the edited letter comes last, both words of a replacement begin alike: ``d$ab`` for ``abcd`` and
``abXd``. The same beginning is the whole rotation of the word without the letter, ``abd``. So each
kind of edit is a range of the sorted rotations that shares all but the last letter. A range holds
one word per letter of the alphabet at most, however common its words are.

Nulls and odd rows: null and empty texts have no words; repeated rows count as often as they occur;
an empty table gives no rows. Long texts are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
MARK = "$"  # ends a word; no letter
HELD_WORDS = 1_000_000  # different words a task counts before it passes them on


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """``word, n``: runs of letters with A-Z lower-cased, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = re.compile(f"[{LETTERS}]+")
        counts: Counter = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:  # bytes.lower changes A-Z alone
                    counts.update(letters.findall(text.as_buffer().to_pybytes().lower().decode()))
                    if len(counts) > HELD_WORDS:
                        yield give()
                        counts.clear()
        yield give()

    return texts.select(column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one edit away, and the most frequent of them.

    ``words`` has ``word, n``, each word once. Words without a near word have no row; among equally
    frequent ones the first in code-point order is given.
    """
    size = F.char_length("word")
    turned = lambda i, skipped: F.concat(F.expr("substring(word, {} + 1)".format("_i + 1" if skipped else "_i")), F.lit(MARK), F.expr("substring(word, 1, _i)"))
    letter = lambda at: F.expr(f"substring(word, {at}, 1)")
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("_i"))
    # Of equal letters in a row only the first counts as deleted, so each pair is met once.
    deletable = (F.col("_i") == 0) | (letter("_i + 1") != letter("_i"))
    edited = F.struct(turned("_i", True).alias("range"), F.lit(False).alias("whole"), deletable.alias("deletable"))
    whole = F.struct(turned("_i", False).alias("range"), F.lit(True).alias("whole"), F.lit(False).alias("deletable"))
    rotations = places.select("word", "n", F.inline(F.when(F.col("_i") < size, F.array(edited, whole)).otherwise(F.array(whole))))
    # One shuffle: the repartitioned rows are sorted and gathered where they lie.
    ranges = rotations.repartition("range").groupBy("range").agg(F.collect_list(F.struct("word", "n", "whole", "deletable")).alias("members"))

    def met(one, other):
        replaced = ~one["whole"] & ~other["whole"]
        shortened = (one["whole"] & other["deletable"]) | (other["whole"] & one["deletable"])
        return (one["word"] != other["word"]) & (replaced | shortened)

    def neighbours(one):
        others = F.filter("members", lambda other: met(one, other))
        best = F.array_min(F.transform(others, lambda o: F.struct((-o["n"]).alias("rank"), o["word"].alias("word"))))
        return F.struct(one["word"].alias("word"), F.size(others).alias("others"), best.alias("best"))

    found = ranges.where(F.size("members") > 1).select(F.inline(F.transform("members", neighbours))).where("others > 0")
    return found.groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms ends. Each pass doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        links = longer.drop("further")
        if longer.where("further is not null").isEmpty():
            return links


def group_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (``word, n``).

    ``form`` is the word's most frequent near word if that occurs at least ``dominance`` times as
    often, so it is probably what was meant; ``root`` is reached by following the forms.
    """
    words = materialize(words)
    clear = F.col("near_n") >= dominance * F.col("n")
    judged = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("near")).alias("form"), F.when(clear, F.col("near_n")).alias("form_n"),
    ))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """The spelling variants among all words of ``docs`` (``text``) that are long and frequent enough."""
    words = count_words(docs).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    return group_variants(words)
