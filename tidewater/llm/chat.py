"""Conversations as training text with a loss mask, assembled in columns.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``; the texts of a conversation's turns, joined in order, are the
conversation.  Turns are formatted one by one, so no conversation is too long
and nothing is shuffled for it.  For a batch of turns, numpy computes where
every header and content goes, and all bytes are copied into one buffer.

Control strings inside texts are escaped: a backslash goes behind their first
character, and one more if there are some already, which is undone exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = b"<|im_start|>", b"<|im_end|>\n"
#: Strings that mark turns in this template or in other common ones: <|im_start|> <|im_end|> <s> </s> [INST] [/INST].
CONTROL = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"
#: Bytes that are put in place together.
BYTES_AT_ONCE = 4_000_000

Texts = tuple[np.ndarray, np.ndarray]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def _texts(column: pa.Array) -> Texts:
    """The bytes of a string column and the length of each string."""
    wide = column.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], np.diff(ends)


def _same(text: bytes, rows: int) -> Texts:
    return np.tile(np.frombuffer(text, np.uint8), rows), np.full(rows, len(text))


def assemble(parts: list[Texts]) -> tuple[pa.Array, np.ndarray]:
    """One string per row, its ``parts`` joined, and where each part starts in it (a row for each part)."""
    lengths = np.stack([length for _, length in parts])
    inside = np.cumsum(lengths, axis=0) - lengths
    ends = np.concatenate([[0], np.cumsum(lengths.sum(axis=0))])
    out = np.empty(ends[-1], np.uint8)
    for (data, length), start in zip(parts, inside + ends[:-1]):
        if len(length) == 1:
            out[start[0] : start[0] + length[0]] = data
        else:
            out[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(len(data))] = data
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)), inside


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        if not whole.num_rows:
            continue
        sizes = np.cumsum(_texts(whole["text"])[1]) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(sizes, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), whole.num_rows]):
            batch = whole.slice(start, end - start)
            rows, text = batch.num_rows, _texts(batch["text"])
            formatted, at = assemble([_same(START, rows), _texts(batch["role"]), _same(b"\n", rows), text, _same(END, rows)])
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            columns = [batch["conv_id"], batch["turn"], formatted, pa.array(at[3] * learned), pa.array(text[1] * learned)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "formatted", "loss_start", "loss_bytes"])


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_bytes) for every row of ``turns``.

    The loss covers ``loss_bytes`` bytes of ``formatted`` from ``loss_start``
    on: the text of an assistant's turn, and nothing (0, 0) for other roles.
    A null role or text is an empty one; unknown roles are kept as they are.
    Repeated rows are turns of their own.  An empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _escape_role(role).alias("role"),
        escape(text).alias("text"), (role == LEARNED_ROLE).alias("learned"),
    ).mapInArrow(_format, "conv_id long, turn long, formatted string, loss_start long, loss_bytes long")


class _Digest:
    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = sha256(), sha256()

    def add(self, formatted: str, start: int, size: int) -> None:
        role, text = TURN.fullmatch(formatted).groups()
        learned = unescape(formatted.encode()[start : start + size].decode())
        self.turns += 1
        self.chars += len(formatted)
        self.loss_chars += len(learned)
        self.all.update(f"{_unescape_role(role)}\n{unescape(text)}\n".encode())
        self.loss.update(learned.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, formatted, start, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_bytes"))):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(formatted, start, size)
        yield pa.RecordBatch.from_pylist(done, DIGESTS)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], DIGESTS)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, parsed from its formatted turns: counts, and digests of all text and of the learned text.

    The turns stream through in order, so a long conversation needs no more
    memory than a short one.  Equal turn numbers are ordered by their text.
    """
    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.mapInArrow(
        _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
