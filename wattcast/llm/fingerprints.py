"""Order-independent fingerprints of texts that can be added and subtracted.

A text is the multiset of its paragraphs (the parts between line feeds). Every paragraph is hashed
to a wide vector and a text's fingerprint is the sum of its paragraphs' vectors, modulo a power of
two in every place. So texts with the same paragraphs in any order have equal fingerprints, and a
paragraph is put in or taken out without the rest of the text::

    plus(fingerprint(a), fingerprint(b)) == fingerprint(a || '\\n' || b)

The vector has two parts. ``WIDE`` places of 64 bits hold a BLAKE2 digest of the paragraph; they tell
texts apart. ``SKETCH`` places of 16 bits count its three-word runs, each in a place and with a
sign given by its hash; the angle between two such sums estimates how much two texts share.

Nulls and odd rows: a null text counts as empty (one empty paragraph); equal rows get equal
fingerprints; texts without words are alike (1) if their fingerprints are equal, else not (0). The
sketch counts modulo 65,536, so above 32,767 copies of one paragraph in a text the likeness of
unequal texts is unreliable; equality isn't.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.llm.words import mix, text_bytes, window_hashes, word_hashes

WIDE, SKETCH, RUN = 8, 256, 3
SLICE_BYTES = 1 << 20


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end bytes of all paragraphs, and the index of each text's first one."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], feeds + 1)))
    ends = np.sort(np.concatenate((feeds, offsets[1:])))
    first = np.arange(len(offsets) - 1) + np.searchsorted(feeds, offsets[:-1])
    return starts, ends, first


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and paragraph of every three-word run; a shorter paragraph is one run."""
    words, _, _, first = word_hashes(data, np.append(starts, len(data)))
    size = np.diff(first)
    paragraph = np.repeat(np.arange(len(size)), size)
    whole = np.flatnonzero(paragraph[RUN - 1 :] == paragraph[: len(words) - RUN + 1]) if len(words) >= RUN else np.zeros(0, int)
    one, two = np.flatnonzero(size == 1), np.flatnonzero(size == 2)
    pairs = mix(words[first[two]] + mix(words[np.minimum(first[two] + 1, max(len(words) - 1, 0))])) if len(two) else np.zeros(0, np.uint64)
    hashes = np.concatenate((window_hashes(words, RUN)[whole], words[first[one]], pairs))
    return hashes, np.concatenate((paragraph[whole], one, two))


def sum_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the fingerprint of every text."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    if not n:
        return np.zeros((0, WIDE), np.uint64), np.zeros((0, SKETCH), np.uint16)
    starts, ends, first = _paragraphs(data, offsets)
    raw = data.tobytes()
    digests = b"".join([hashlib.blake2b(raw[a:b], digest_size=8 * WIDE).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    wide = np.add.reduceat(np.frombuffer(digests, np.uint64).reshape(-1, WIDE), first, axis=0)
    hashes, paragraph = _runs(data, starts)
    text = np.searchsorted(first, paragraph, "right") - 1
    place = text * SKETCH + (hashes % np.uint64(SKETCH)).astype(np.int64)
    sign = 1.0 - 2.0 * ((hashes >> np.uint64(32)) & np.uint64(1)).astype(float)
    sketch = np.bincount(place, sign, n * SKETCH).astype(np.int64).astype(np.uint16).reshape(n, SKETCH)
    return wide, sketch


def _encode(wide: np.ndarray, sketch: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(wide, sketch, strict=True)], pa.string())


def _decode(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(base64.b64decode(f) for f in fingerprints.to_pylist()), np.uint8).reshape(-1, 8 * WIDE + 2 * SKETCH)
    return raw[:, : 8 * WIDE].copy().view(np.uint64), raw[:, 8 * WIDE :].copy().view(np.uint16)


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)))
    parts, start = [], 0
    while start < len(texts):  # about a megabyte of text at a time
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        parts.append(_encode(*sum_vectors(texts.slice(start, stop - start))))
        start = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@F.arrow_udf(T.StringType())
def _plus(a: pa.Array, b: pa.Array) -> pa.Array:
    return _encode(*(x + y for x, y in zip(_decode(a), _decode(b), strict=True)))


@F.arrow_udf(T.StringType())
def _minus(a: pa.Array, b: pa.Array) -> pa.Array:
    return _encode(*(x - y for x, y in zip(_decode(a), _decode(b), strict=True)))


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    (wide_a, sketch_a), (wide_b, sketch_b) = _decode(a), _decode(b)
    x, y = sketch_a.view(np.int16).astype(float), sketch_b.view(np.int16).astype(float)
    norm = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), norm, out=np.zeros(len(x)), where=norm > 0)
    return pa.array(np.where((wide_a == wide_b).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, as base64."""
    return _fingerprint(text)


def plus(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return _plus(a, b)


def minus(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of the first text without the second one's paragraphs."""
    return _minus(a, b)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprinted texts share, from 0 to 1; 1 for equal fingerprints."""
    return _likeness(a, b)
