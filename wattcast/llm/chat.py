"""Chat conversations as training text with a loss mask, assembled column-wise.

A turn becomes ``<|im_start|>role\\n`` + text + ``<|im_end|>\\n``. Inside roles and texts a control
string cannot occur: every ``<``, backslashes, ``|`` run gets one more backslash, which reading
takes away again. In a role, backslash and line feed are escaped as well, so the first line feed
ends the header. Only the text of assistant turns carries loss.

Each Arrow batch is one buffer: the lengths of headers, texts and footers give all offsets, and
one gather copies the bytes to their places. A conversation of any length streams through in
parts, so memory is bounded by a batch.

Nulls and odd rows: null roles and texts are empty, a null turn comes first, repeated turns are
kept and ordered by role and text, a null conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.words import batch_slices, text_bytes

START, END = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"
FORMATTED = "conv_id long, part long, formatted string, loss_starts array<int>, loss_ends array<int>"


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(_escape(roles), "\\", "\\\\"), "\n", "\\n")


def _unescape_role(role: str) -> str:
    return _unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of all turns, each turn's first byte, and its text's first byte."""
    start, end = START.encode(), f"{END}\n".encode()
    role_data, role_at = text_bytes(_escape_role(roles))
    data, at = text_bytes(_escape(texts))
    n = len(at) - 1
    # The source holds the template's fixed strings once, then all roles, then all texts.
    fixed = np.frombuffer(start + b"\n" + end, np.uint8)
    source = np.concatenate([fixed, role_data, data])
    sources = np.empty((n, 5), np.int64)
    sources[:, 0], sources[:, 2], sources[:, 4] = 0, len(start), len(start) + 1
    sources[:, 1] = len(fixed) + role_at[:-1]
    sources[:, 3] = len(fixed) + len(role_data) + at[:-1]
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(start), 1, len(end)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(at)
    offsets = np.concatenate(([0], np.cumsum(lengths.ravel())))
    out = np.empty(offsets[-1], np.uint8)
    np.take(source, np.repeat(sources.ravel() - offsets[:-1], lengths.ravel()) + np.arange(offsets[-1]), out=out)
    return out, offsets[::5], offsets[3::5]


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for whole in batches:
        for batch in batch_slices(whole, "text"):
            roles, texts = (batch.column(c).fill_null("") for c in ("role", "text"))
            out, turn_at, text_at = assemble(roles, texts)
            ids = batch.column("conv_id").to_pylist()
            loss = np.array([r == LOSS_ROLE for r in roles.to_pylist()], bool)
            firsts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            parts, starts, ends = [], [], []
            for a, b in zip(firsts, [*firsts[1:], len(ids)], strict=True):
                part = part + 1 if ids[a] == last else 0
                last = ids[a]
                parts.append(part)
                masked = np.flatnonzero(loss[a:b]) + a
                starts.append(text_at[masked] - turn_at[a])
                ends.append(turn_at[masked + 1] - len(END) - 1 - turn_at[a])
            text = pa.StringArray.from_buffers(
                len(firsts), pa.py_buffer(np.append(turn_at[firsts], turn_at[-1]).astype(np.int32)), pa.py_buffer(out)
            )
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in firsts], pa.int64()), pa.array(parts, pa.int64()), text, *lists],
                ["conv_id", "part", "formatted", "loss_starts", "loss_ends"],
            )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text in parts ``(conv_id, part)`` with the byte ranges that carry loss.

    Joining a conversation's parts in order gives its whole text. ``turns`` has ``conv_id, turn,
    role, text``; other columns are left out. The parts of a conversation stay in order in one
    partition.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format_batches, FORMATTED)


TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted string was made from."""
    return [(_unescape_role(role), _unescape(text)) for role, text in TURN.findall(formatted)]


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = DIGEST.replace(" long", "").replace(" string", "").split(", ")
    conv, state = None, None

    def result() -> pa.RecordBatch:
        n, turns, chars, loss, formatted = state
        row = [conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted]
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema=_DIGEST_ARROW)

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or row["part"] == 0:
                if state is not None:
                    yield result()
                conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["formatted"]
            state[4] += len(text)
            for role, said in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            data = text.encode()
            for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True):
                said = _unescape(data[a:b].decode())
                state[2] += len(said)
                state[3].update(said.encode())
    if state is not None:
        yield result()


_DIGEST_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in DIGEST.split(", ")])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the mask."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_digest_batches, DIGEST)
