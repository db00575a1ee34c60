"""Words of whole text columns as numpy arrays, computed over an Arrow batch at once.

A word is a run of bytes other than the ASCII white space characters (space and 0x09-0x0D).
Words are represented by 64-bit hashes of their bytes, so a batch of texts becomes one flat
array of hashes plus the index of each document's first word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RADIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its ``len + 1`` offsets; nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end bytes of all words, and the index of each text's first word."""
    n = len(data)
    inside = ~IS_SPACE[data]
    # A word starts at a non-space byte after a space or at a text's first byte.
    begins = np.empty(n + 1, bool)
    begins[0] = begins[n] = True
    np.logical_not(inside[:-1], out=begins[1:n])
    begins[offsets] = True
    starts = np.flatnonzero(inside & begins[:n])
    begins[:n] |= ~inside
    ends = np.flatnonzero(inside & begins[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand.

    A span's hash is the sum of its byte codes times powers of an odd radix, shifted to a common
    power and mixed.
    """
    n = len(data)
    powers = _powers(_RADIX, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:n], out=sums[1:])
    back = np.uint64(pow(int(_RADIX), -n, 1 << 64))
    return mix((sums[ends] - sums[starts]) * powers[n - starts] * back)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and end bytes of all words, and the index of each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(LOWER[data] if lower else data, starts, ends), starts, ends, first


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive entries of ``hashes``, by its first entry."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _RADIX + hashes[k : k + n]
    return mix(total)


def batch_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20):
    """Cut a record batch so that each part holds about ``limit`` bytes of ``column``."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
