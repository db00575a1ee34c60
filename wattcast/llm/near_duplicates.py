"""Near-duplicate documents by an exact Jaccard join with prefix filters under several orders.

A document is its set of distinct five-word shingles. Under any global order of all shingles, two
sets with a similarity of at least ``t`` share one among their first ``n - ceil(t n) + 1``
members. The first order finds candidates: shingles that recur in many documents come last in
it, the rest are ordered by a hash. Candidates must then share such a prefix under two further
orders before their whole sets are compared.

Groups of copies do not become pairs of copies: equal sets are one node, and each bucket of
documents with a common prefix shingle first links all members to one of them. Only documents
that these links leave in different components are then paired with each other.

Nulls and odd rows: a text without words is an empty set and linked with nothing; a text of fewer
than five words has one shingle. Rows with equal texts share a component, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.words import batch_slices, mix, text_bytes, window_hashes, word_hashes
from wattcast.session import broadcast_if_small, materialize

WIDTH = 5
FREQUENT = 48  # documents that share a shingle before the first order puts it last
FREQUENT_KEPT = 1 << 17  # at most so many are remembered: one megabyte
LEAST_BITS = 256  # of a parity sketch; it has two to four bits per shingle
ORDERS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25))  # seeds of the further orders


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's shingles, repeated ones included."""
    hashes, _, _, first = word_hashes(*text_bytes(texts), lower=True)
    windows = window_hashes(hashes, WIDTH)
    for a, b in zip(first.tolist(), first[1:].tolist(), strict=False):
        if b - a >= WIDTH:
            yield windows[a : b - WIDTH + 1]
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1 if n else 0


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most documents share, sorted. They only shape the first order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text", 4 << 20):
                found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *_shingles(batch.column(0))]), return_counts=True)
                often = counts > 1
                columns = [pa.array(found[often].view(np.int64)), pa.array(counts[often])]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).select("shingle")
    return np.sort(rows.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


SIGNATURE = "doc_id long, row_key long, n long, set_id long, sketch binary, rare array<long>, common array<long>"


def _signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Per row: the set's size and id (a hash of the set), a parity sketch and the first order's prefix.

    The prefix comes in two parts, so that shingles known to be frequent can be grouped apart.
    """
    frequent = _frequent_shingles(docs)

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text"):
                sizes, sets, sketches, rare, common = [], [], [], [], []
                for shingles in _shingles(batch.column(2)):
                    s = np.unique(shingles)
                    p = prefix_length(len(s), percent)
                    late = np.zeros(len(s), bool)
                    if len(frequent) and p:
                        late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    rare.append(s[~late][:p])
                    common.append(s[late][: p - len(rare[-1])])
                    sizes.append(len(s))
                    sets.append(int(mix(s + np.uint64(len(s))).sum().view(np.int64)) if len(s) else None)
                    bits = max(LEAST_BITS, 1 << (2 * len(s)).bit_length())
                    parity = np.bincount(((s >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    sketches.append(np.packbits(parity.astype(np.uint8)).tobytes())
                found = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(sketches, pa.binary()), lists(rare), lists(common)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *found], [c.split()[0] for c in SIGNATURE.split(", ")])

    return docs.select("doc_id", "row_key", "text").mapInArrow(run, SIGNATURE)


def _buckets(signed: DataFrame) -> DataFrame:
    """``shingle, set_id, n, hub`` where different sets share a prefix shingle; the hub is the lowest set."""
    rare = signed.select(F.explode("rare").alias("shingle"), "set_id", "n")
    same = Window.partitionBy("shingle")
    lowest, highest = F.min("set_id"), F.max("set_id")
    rare = rare.select("*", lowest.over(same).alias("hub"), highest.over(same).alias("top"))
    common = signed.select(F.explode("common").alias("shingle"), "set_id", "n")
    hubs = common.groupBy("shingle").agg(lowest.alias("hub"), highest.alias("top"))  # FREQUENT_KEPT rows at most
    common = common.join(F.broadcast(hubs), "shingle").select(*rare.columns)
    return materialize(rare.union(common).where("hub <> top").drop("top").distinct())


def _differing_bits(x: bytes, y: bytes) -> int:
    """In how many bits two parity sketches differ; the longer one is folded to the other's length."""
    a, b, size, other = int.from_bytes(x), int.from_bytes(y), len(x), len(y)
    if size < other:
        a, b, size, other = b, a, other, size
    while size > other:
        size //= 2
        a = (a >> 8 * size) ^ (a & ((1 << 8 * size) - 1))
    return (a ^ b).bit_count()


def _sketches_allow(pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose parity sketches differ in more bits than near duplicates can.

    Sets with a similarity of at least t differ in at most (1 - t) / (1 + t) of their summed
    sizes, and each difference flips one bit at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "n_a", "n_b")]
            near = [_differing_bits(x, y) * (100 + percent) <= (100 - percent) * (n + m) for x, y, n, m in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    side = lambda x: nodes.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    )
    close = materialize(_sketches_allow(sized, percent))
    members = close.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = broadcast_if_small(materialize(nodes.join(members, "set_id", "left_semi").select("set_id", "row_key")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "text"):
                found = [np.unique(s).tobytes() for s in _shingles(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["set_id", "members"])

    # One text per node is enough to build its set again.
    chosen = texts.join(needed, "row_key").select("set_id", "text").mapInArrow(sets, "set_id long, members binary")
    chosen = materialize(chosen.dropDuplicates(["set_id"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def similar(x: bytes, y: bytes) -> bool:
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            for seed in ORDERS:
                heads = [np.partition(mix(s ^ seed), p - 1)[:p] for s in (a, b) if (p := prefix_length(len(s), percent))]
                if not np.isin(*heads).any():
                    return False
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= percent * (len(a) + len(b) - common)

        for batch in batches:
            near = [similar(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    of = lambda c, m: chosen.select(F.col("set_id").alias(c), F.col("members").alias(m))
    return materialize(close.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node; a component is named by its smallest node.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are
    hung onto the smallest node around, until each component is one star.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        hung = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.select("u", "low"))
        edges = materialize(hung.where("u <> v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct()
    )


def _grouped(texts: DataFrame, percent: int) -> DataFrame:
    """``doc_id, row_key, n, component`` of every row; the component is null without words."""
    signed = materialize(_signatures(texts, percent))
    one = F.min(F.struct("row_key", "n", "sketch")).alias("one")
    nodes = materialize(signed.where("n > 0").groupBy("set_id").agg(one).select("set_id", "one.*"))
    buckets = _buckets(signed)

    stars = buckets.where("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _links(stars, nodes, texts, percent)
    groups = connected_components(links)

    # Sets that share a prefix but are in different components by now.
    named = buckets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "n", F.coalesce("component", "set_id").alias("component")
    )
    mixed = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = materialize(named.join(mixed, "shingle", "left_semi"))
    x, y = left.alias("x"), left.alias("y")
    across = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") < F.col("y.component"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")),
    ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    more = _links(across, nodes, texts, percent)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    return signed.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "row_key", "n", F.coalesce("component", "set_id").alias("component")
    )


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    ids, text = F.col(id_column).cast("long"), F.col(text_column)
    return docs.select(ids.alias("doc_id"), text.alias("text"), F.xxhash64(ids, text).alias("row_key"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` of every row; components are named by their smallest id."""
    placed = materialize(_grouped(_keyed(docs, id_column, text_column), percent))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        F.col("doc_id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with the lowest id.

    Rows without words are linked with nothing and all stay.
    """
    placed = materialize(_grouped(_keyed(docs, id_column, text_column), percent))
    first = placed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    chosen = first.select(F.col("first.row_key").alias("__key"), F.lit(True).alias("__once")).union(
        placed.where("component is null").select("row_key", F.lit(False)).distinct()
    )
    keyed = docs.withColumn("__key", F.xxhash64(F.col(id_column).cast("long"), F.col(text_column)))
    # Equal rows share a key: the join brings them together, and one is numbered first.
    row = F.row_number().over(Window.partitionBy("__key").orderBy("__once"))
    kept = keyed.join(chosen, "__key").withColumn("__row", row).where("__row = 1 or not __once")
    return kept.select(*docs.columns)
