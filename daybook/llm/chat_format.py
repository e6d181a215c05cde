"""Formatting of conversations into training text with a loss mask, and reading them back.

The text of a whole batch of turns is put together by column: the lengths of headers,
contents and ends give the place of every byte by cumulative sums, and each kind of segment is
then copied in one step into one buffer, which becomes the Arrow text column as it is.

A turn reads ``[INST]text</s>`` for a user, ``[/INST]text</s>`` for an assistant,
``[SYS]text</s>`` for the system and ``[ROLE]name[/ROLE]text</s>`` for any other role. A control
string inside a text gets a backslash after its first character, also when it has some
there already, so taking one away restores the text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPENERS = {"user": b"[INST]", "assistant": b"[/INST]", "system": b"[SYS]"}
ROLE, ROLE_END, END = b"[ROLE]", b"[/ROLE]", b"</s>"
_NAMES = rb"(?:/?INST\]|SYS\]|/?ROLE\]|/?s>)"
CONTROL = re.compile(rb"[\[<]\\*" + _NAMES)
ESCAPED = re.compile(rb"([\[<])\\(\\*" + _NAMES + rb")")
TURN = re.compile(rb"(?:\[(/?INST|SYS)\]|\[ROLE\](.*?)\[/ROLE\])(.*?)</s>", re.DOTALL)
SPEAKERS = {b"INST": b"user", b"/INST": b"assistant", b"SYS": b"system"}

# A conversation is cut into parts by turn number, so that one very long conversation is spread over tasks.
TURNS_PER_PART = 4096
# Bytes of texts after which a row ends and goes on in the next, and bytes copied at a time.
ROW_BYTES, COPY_BYTES = 64 << 20, 4 << 20


def escape(text: bytes) -> bytes:
    return CONTROL.sub(lambda found: found[0][:1] + b"\\" + found[0][1:], text)


def unescape(text: bytes) -> bytes:
    return ESCAPED.sub(rb"\1\2", text)


def header(role: str) -> bytes:
    return OPENERS.get(role) or ROLE + escape(role.encode()) + ROLE_END


@dataclass
class Column:
    """The bytes of a text column in a row, and where each text begins; the last number is the end."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Column:
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        starts = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        return cls(data, starts - starts[0])


def _escapes(texts: Column) -> np.ndarray:
    """Where a backslash must go in front of a byte: after the first character of every control string."""
    found = np.array([match.span() for match in CONTROL.finditer(texts.data)], np.int64).reshape(-1, 2)
    row = np.searchsorted(texts.starts, found[:, 0], side="right")
    return found[found[:, 1] <= texts.starts[row], 0] + 1  # others reach from one text into the next


def _copy(out: np.ndarray, data: np.ndarray, begins: np.ndarray, shifts: np.ndarray) -> None:
    """Copy bytes to ``out``; those from each of ``begins`` on move by the number beside it."""
    for start in range(0, len(data), COPY_BYTES):
        end = min(start + COPY_BYTES, len(data))
        first, last = np.searchsorted(begins, [start, end - 1], side="right")
        edges = np.concatenate([[start], begins[first:last], [end]])
        out[np.arange(start, end) + np.repeat(shifts[first - 1 : last], np.diff(edges))] = data[start:end]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The formatted turns as one run of bytes, where each begins, and begin and end of its text."""
    content = Column.of(texts)
    coded = pc.fill_null(roles, "").dictionary_encode()
    headers = [header(role) for role in coded.dictionary.to_pylist()]
    kind = coded.indices.to_numpy(zero_copy_only=False)
    before = np.array([len(h) for h in headers], np.int64)[kind]
    escapes = _escapes(content)
    escapes_before = np.searchsorted(escapes, content.starts, side="left")
    sizes = np.diff(content.starts) + np.diff(escapes_before)

    turns = np.concatenate([[0], np.cumsum(before + sizes + len(END))])
    text_from, text_to = turns[:-1] + before, turns[1:] - len(END)
    out = np.empty(turns[-1], np.uint8)
    for number, opener in enumerate(headers):
        out[turns[:-1][kind == number, None] + np.arange(len(opener))] = np.frombuffer(opener, np.uint8)
    out[text_to[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)

    # Text moves on by one at each backslash, and at each turn by what stands between the texts.
    own = np.flatnonzero(np.diff(content.starts))
    begins = np.concatenate([content.starts[own], escapes])
    row = np.searchsorted(content.starts, escapes, side="right") - 1
    inserted = np.arange(len(escapes)) - escapes_before[row]
    shifts = np.concatenate([text_from[own] - content.starts[own], text_from[row] - content.starts[row] + inserted + 1])
    out[escapes + shifts[len(own) :] - 1] = ord("\\")
    order = np.argsort(begins, kind="stable")
    _copy(out, content.data, begins[order], shifts[order])
    return out, turns, np.column_stack([text_from, text_to])


def _whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted turns in tables of bounded size, each with all turns of the rows to be written from it.

    ``piece`` counts the rows of a conversation part; it has several if its texts are longer than ``ROW_BYTES``.
    """
    waiting: list[pa.Table] = []
    last, piece = None, 0
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
        edges = np.append(np.unique(size // ROW_BYTES, return_index=True)[1], batch.num_rows)
        for begin, end in pairwise(edges):
            table = pa.Table.from_batches([batch.slice(begin, end - begin)])
            groups = list(zip(table["key"].to_pylist(), table["part"].to_pylist(), strict=True))
            starts = [i for i, (now, before) in enumerate(zip(groups, [last, *groups])) if now != before]
            last = groups[-1]
            pieces = np.zeros(len(table), np.int32)
            pieces[: starts[0] if starts else None] = piece
            table = table.append_column("piece", pa.array(pieces))
            if starts:
                yield pa.concat_tables([*waiting, table.slice(0, starts[-1])])
                waiting, piece = [table.slice(starts[-1])], 0
            else:
                waiting.append(table)
            if sum(part.nbytes for part in waiting) > ROW_BYTES:
                yield pa.concat_tables(waiting)
                waiting, piece = [], piece + 1
    if waiting:
        yield pa.concat_tables(waiting)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation part, or each piece of one."""
    for table in _whole_rows(batches):
        if not len(table):
            continue
        turns = table.combine_chunks().to_batches()[0]
        groups = list(zip(*(turns[name].to_pylist() for name in ("key", "part", "piece")), strict=True))
        first = [i for i, (now, before) in enumerate(zip(groups, [None, *groups])) if now != before]
        edges = np.array([*first, len(groups)])
        out, starts, spans = assemble(turns["role"], turns["text"])
        learnt = np.flatnonzero(pc.fill_null(pc.equal(turns["role"], "assistant"), False).to_numpy(zero_copy_only=False))
        spans_before = np.searchsorted(learnt, edges)
        spans = spans[learnt] - starts[edges[:-1]].repeat(np.diff(spans_before))[:, None]
        loss = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], names=["start", "end"])
        text_starts = pa.py_buffer(starts[edges].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                *(turns[name].take(pa.array(first)) for name in ("key", "part", "piece")),
                pa.array(np.diff(edges)),
                pa.Array.from_buffers(pa.string(), len(first), [None, text_starts, pa.py_buffer(out)]),
                pa.ListArray.from_arrays(pa.array(spans_before, pa.int32()), loss),
            ],
            names=["key", "part", "piece", "n_turns", "formatted", "loss"],
        )


def format_conversations(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The training text of every conversation, with the byte ranges that a model should learn to write.

    Returns ``key``, ``part``, ``piece``, ``n_turns``, ``formatted`` and ``loss`` (an array of ``start`` and
    ``end``, one for each assistant text). Turns stand in the order of their numbers, null first; those of one
    number are ordered by role and text. Repeated rows all count. Nearly every conversation has one row; one with turn
    numbers from 4096 on or very long texts goes on in further rows, in the order of ``part`` and ``piece``.
    A null text counts as empty and a null role as an empty one. An empty table gives an empty result.
    """
    part = F.coalesce(F.floor(F.col(turn) / TURNS_PER_PART), F.lit(-(1 << 62))).cast("long")
    turns = conversations.select(
        F.col(key).alias("key"), part.alias("part"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    kind = conversations.schema[key].dataType.simpleString()
    return (
        turns.repartition("key", "part")
        .sortWithinPartitions("key", "part", "turn", "role", "text")
        .select("key", "part", "role", "text")
        .mapInArrow(
            _format,
            f"key {kind}, part long, piece int, n_turns long, formatted string, loss array<struct<start: long, end: long>>",
        )
        .withColumnRenamed("key", key)
    )


def read_turns(formatted: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of every turn of a formatted text."""
    for opener, role, text in TURN.findall(formatted):
        yield SPEAKERS.get(opener) or unescape(role), unescape(text)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted formatted rows back, one conversation after the other; only digests are kept."""
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state = None

    def row() -> list:
        return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

    for batch in batches:
        done, key_type = [], batch.schema.field("key").type
        formatted = batch["formatted"].cast(pa.binary())
        for key, text, loss in zip(batch["key"].to_pylist(), formatted.to_pylist(), batch["loss"].to_pylist(), strict=True):
            if state is None or state[0] != key:
                if state:
                    done.append(row())
                state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, content in read_turns(text):
                state[1] += 1
                state[2].update(role + b"\n" + content + b"\n")
            for span in loss:
                learnt = unescape(text[span["start"] : span["end"]])
                state[3] += _characters(learnt)
                state[4].update(learnt)
            state[5] += _characters(text)
        yield _digests(done, names, key_type)
    if state:
        yield _digests([row()], names, key_type)


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "surrogateescape"))


def _digests(rows: list[list], names: list[str], key_type: pa.DataType) -> pa.RecordBatch:
    kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def conversation_digests(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format all conversations, read the result back and describe what it holds.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and ``loss_sha256``
    all text that a model should learn to write. Both can be compared with the original turns, so they show that nothing
    was lost. A digest reads a conversation in order, so all rows of one pass through one task, one at a time.
    """
    formatted = format_conversations(conversations, key=key)
    kind = formatted.schema[key].dataType.simpleString()
    return (
        formatted.select(F.col(key).alias("key"), "part", "piece", "formatted", "loss")
        .repartition("key")
        .sortWithinPartitions("key", "part", "piece")
        .mapInArrow(
            _digest,
            f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
        .withColumnRenamed("key", key)
    )
