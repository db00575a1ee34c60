"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Texts are tokenized where they lie; only lengths and checksums travel on. Documents longer than a
sequence are cut into full pieces and a rest. The lengths form a histogram of at most
``capacity / step`` classes, so the packing problem has a bounded size whatever the corpus: a
linear program over patterns (how many pieces of each class share a sequence) is solved by
column generation, with a knapsack recursion pricing new patterns. Rounded-down patterns cover
nearly all pieces, a greedy fill the few left. The pieces, ranked within their class, then look
up their pattern and so their sequence.

Nulls and odd rows: a null or empty text is one piece holding only the end token, repeated rows
are packed row by row, an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.words import text_bytes, word_hashes
from wattcast.session import materialize

CACHED_WORDS = 1_200_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class long, part long, part_rank long"


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, one cached entry per word.

    For vocabularies with a Split pattern that drops white space, after NFC and lower case: a
    text's ids are then those of its white-space separated words in turn, and a word's ids those
    of its pattern matches. Only distinct matches reach the tokenizer. The cache stays in the
    Python worker for as long as the object is broadcast and is emptied when it grows too large.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.words: dict[int, bytes] = {}  # by word hash
        self.parts: dict[str, bytes] = {}
        self.bare = None

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "words": {}, "parts": {}, "bare": None}

    def _load(self) -> None:
        import regex
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        settings = json.loads(self.vocabulary)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.whole = Tokenizer.from_str(self.vocabulary)
        self.bare = Tokenizer.from_str(self.vocabulary)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _learn(self, hashes: list[int], new: list[bytes]) -> None:
        text = b"\n".join(new).decode()  # no word holds a line feed
        # lower() alone would turn a final capital sigma into another letter.
        lowered = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split("\n")
        parts = [tuple(self.split(word)) for word in lowered]
        unknown = list(set().union(*parts).difference(self.parts))
        for part, e in zip(unknown, self.bare.encode_batch_fast(unknown, add_special_tokens=False), strict=True):
            self.parts[part] = np.array(e.ids, "<u4").tobytes()
        of = self.parts.__getitem__
        self.words.update((h, of(ps[0]) if len(ps) == 1 else b"".join(map(of, ps))) for h, ps in zip(hashes, parts, strict=True))
        if any(t in text for t in self.special):
            for h, word in zip(hashes, new, strict=True):
                if any(t in word.decode() for t in self.special):
                    self.words[h] = np.array(self.whole.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text."""
        if self.bare is None:
            self._load()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        data, offsets = text_bytes(texts)
        hashes, starts, ends, first = word_hashes(data, offsets)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = distinct.tolist()
        new = [i for i, h in enumerate(distinct) if h not in self.words]
        if new:
            raw = data.tobytes()
            self._learn([distinct[i] for i in new], [raw[starts[j] : ends[j]] for j in at[new].tolist()])
        found = [self.words[h] for h in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Copy each word's ids to its place: one gather for all texts.
        length = sizes[which]
        place = np.concatenate(([0], np.cumsum(length)))
        source = (np.cumsum(sizes) - sizes)[which]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(source - place[:-1], length) + np.arange(place[-1])].tobytes()
        bounds = (4 * place[first]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, step: int, end_id: int) -> DataFrame:
    """A row per piece with its length, checksum, length class and rank in its class and partition."""
    shipped = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary))  # one file, a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shipped.value, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity // step + 2, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                    ids += end
                    tokens = len(ids) // 4
                    for start in range(0, tokens, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        size = -(-len(piece) // (4 * step))
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), tokens, size, part, seen[size]))
                        seen[size] += 1
                columns = list(zip(*rows, strict=True)) or [()] * 8
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

    return docs.mapInArrow(run, PIECES)


def _price(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: an unbounded knapsack by dynamic programming."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fits = int(np.searchsorted(sizes, w, "right"))
        best[w], choice[w] = best[w - 1], -1
        if fits:
            totals = values[:fits] + best[w - sizes[:fits]]
            top = int(np.argmax(totals))
            if totals[top] > best[w] + 1e-12:
                best[w], choice[w] = totals[top], top
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if choice[w] < 0:
            w -= 1
        else:
            pattern[choice[w]] += 1
            w -= sizes[choice[w]]
    return float(best[room]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns over ascending ``sizes`` and how often each is used, covering ``demand`` exactly.

    The linear program is solved to within ``gap`` of its optimum (by Farley's bound).
    """
    m = len(sizes)
    basis = np.diag((room // sizes).astype(float))
    while True:
        inverse = np.linalg.inv(basis)
        done = False
        for _ in range(64):  # a fresh inverse now and then keeps rounding errors small
            used = inverse @ demand
            value, pattern = _price(np.maximum(inverse.sum(axis=0), 0), sizes, room)
            if value <= 1 + gap:
                done = True
                break
            change = inverse @ pattern
            steps = np.divide(used, change, out=np.full(m, np.inf), where=change > 1e-9)
            leaving = int(np.argmin(steps))
            basis[:, leaving] = pattern
            pivot = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, pivot)
            inverse[leaving] = pivot
        if done:
            break
    counts = np.floor(np.maximum(used, 0) + 1e-9).astype(np.int64)
    patterns = [(basis[:, j].astype(np.int64), int(counts[j])) for j in range(m) if counts[j]]
    left = demand.astype(np.int64) - sum((p * c for p, c in patterns), np.zeros(m, np.int64))
    for j in np.flatnonzero(left < 0):  # rounding noise: give back a sequence that covers too much
        while left[j] < 0:
            k = next(k for k, (p, c) in enumerate(patterns) if p[j] and c)
            left += patterns[k][0]
            patterns[k] = (patterns[k][0], patterns[k][1] - 1)
    while left.any():  # largest first; at most one sequence's pieces per pattern are left
        pattern, free = np.zeros(m, np.int64), room
        for j in range(m - 1, -1, -1):
            pattern[j] = min(left[j], free // sizes[j])
            free -= pattern[j] * sizes[j]
        times = int(np.min(left[pattern > 0] // pattern[pattern > 0]))
        patterns.append((pattern, times))
        left -= pattern * times
    return [(p, c) for p, c in patterns if c]


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, step: int = 16, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    ``vocabulary`` is the content of a tokenizer file whose tokens never span white space;
    ``end_id`` closes each document. Lengths are rounded up to ``step`` tokens for the plan, which
    bounds the padding it adds.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = materialize(tokenized_pieces(source, vocabulary, capacity, step, end_id))
    per_part = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    histogram = sorted(tuple(r) for r in pieces.groupBy("class").count().collect())  # capacity / step rows at most
    if not histogram:
        sizes, demand, patterns = np.zeros(0, np.int64), np.zeros(0), []
    else:
        sizes, demand = np.array(histogram, np.int64).T
        patterns = solve_patterns(sizes, demand.astype(float), capacity // step)
    # Ranks of a class go to its patterns in turn: first rank, first sequence, pieces per sequence.
    lookup, first_rank, first_sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in patterns:
        for j in np.flatnonzero(pattern):
            lookup.append((int(sizes[j]), int(first_rank[j]), first_sequence, int(pattern[j])))
            first_rank[j] += pattern[j] * times
        first_sequence += times
    table = np.array(sorted(lookup), np.int64).reshape(-1, 4)
    starts = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, size = (batch.column(c).to_numpy() for c in ("rank", "class"))
            row = table[np.searchsorted(starts, (size << 48) + rank, "right") - 1]
            sequence = row[:, 2] + (rank - row[:, 1]) // row[:, 3]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)], [*batch.schema.names[:5], "sequence_id"])

    ranked = pieces.join(before, ["class", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", (F.col("before") + F.col("part_rank")).alias("rank")
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    return ranked.mapInArrow(place, schema).select(
        F.col("doc_id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )
