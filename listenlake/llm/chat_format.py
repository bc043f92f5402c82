r"""Conversations as training text that a parser can take apart again.

A turn is written by its role:

- user: ``[INST] text [/INST]``
- system: ``[SYS] text [/SYS]``
- assistant: ``text</s>``; only this text is under the loss mask
- any other role: ``[ROLE] name [/ROLE]text</s>``

A text may itself say ``</s>`` or ``[INST]``.  So each turn is read back by the parser
as soon as it is written, and if role or text come out changed, the control strings in
them get a backslash after their first character, one more if they have some already.
The parser takes one away again.  Texts that come out right as they are stay as they are.

Turns are sorted across partitions and written one after the other, so a conversation of
any length is handled in bounded memory.  A long one comes in several parts, and so
may the ones at the edge of a partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize

#: A part ends with the turn that brings it to this many characters.
PART_CHARS = 1 << 18
ASSISTANT = "assistant"

_FRAMES = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]")}
_ROLE = ("[ROLE] ", " [/ROLE]")
_END = "</s>"
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST|SYS|ROLE)\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST|SYS|ROLE)\]|/s>)")

_PART_COLUMNS = "n_turns long, formatted string, loss array<struct<start:long,end:long>>, whole boolean"
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Turn(NamedTuple):
    """A turn read from formatted text; its text stands there, escaped, from start to end."""

    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse_turns(formatted: str) -> Iterator[Turn]:
    """Read formatted text turn by turn; raises ValueError where a turn does not end."""
    at = 0
    while at < len(formatted):
        role, close = ASSISTANT, _END
        for framed, (begin, end) in _FRAMES.items():
            if formatted.startswith(begin, at):
                role, close, at = framed, end, at + len(begin)
                break
        else:
            if formatted.startswith(_ROLE[0], at):
                name_end = formatted.index(_ROLE[1], at)
                role, at = unescape(formatted[at + len(_ROLE[0]) : name_end]), name_end + len(_ROLE[1])
        end = formatted.index(close, at)
        yield Turn(role, unescape(formatted[at:end]), at, end)
        at = end + len(close)


def format_turn(role: str, text: str) -> tuple[str, Turn]:
    """A turn as formatted text that reads back as the same turn, and that reading."""
    for change in (str, escape):
        written = _written(role, change(role), change(text))
        try:
            read = list(parse_turns(written))
        except ValueError:
            continue
        if len(read) == 1 and read[0][:2] == (role, text):
            return written, read[0]
    raise AssertionError(f"turn of role {role!r} does not read back")


def _written(role: str, name: str, text: str) -> str:
    if role == ASSISTANT:
        return text + _END
    if role in _FRAMES:
        return text.join(_FRAMES[role])
    return name.join(_ROLE) + text + _END


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of all conversations of a table (conv_id, turn, role, text).

    Returns (conv_id, part, n_turns, formatted, loss, whole): the parts of a
    conversation, in the order of ``part``, make up its text.  ``loss`` lists the start
    and end of each assistant text within ``formatted``, in code points.  ``whole`` is
    true where the part is certainly all of its conversation.  Null roles and texts read
    as empty ones.  Turns with one number are ordered by role and text, those without a
    number come first, and repeated rows are turns of their own.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # A long text would be a costly boundary between partitions; its beginning sorts alike.
    placed = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    parts = placed.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _format_batches, f"conv_id {id_type}, {_PART_COLUMNS}"
    )
    return parts.select("conv_id", F.monotonically_increasing_id().alias("part"), "n_turns", "formatted", "loss", "whole")


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = None
    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        done = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if part is None:
                # This conversation may have begun in the partition before.
                part = _Part(conv, False)
            elif conv != part.conv:
                done.append(part.row(True))
                part = _Part(conv, True)
            elif part.length >= PART_CHARS:
                done.append(part.row(False))
                part = _Part(conv, False)
            part.add(role, text)
        yield _part_batch(done, id_type)
    if part:
        yield _part_batch([part.row(False)], id_type)


class _Part:
    """Formatted turns of one conversation; ``opened`` says that its first turn is among them."""

    def __init__(self, conv: object, opened: bool):
        self.conv, self.opened = conv, opened
        self.written: list[str] = []
        self.loss: list[dict[str, int]] = []
        self.length = 0

    def add(self, role: str, text: str) -> None:
        written, read = format_turn(role, text)
        if role == ASSISTANT:
            self.loss.append({"start": self.length + read.start, "end": self.length + read.end})
        self.written.append(written)
        self.length += len(written)

    def row(self, closed: bool) -> tuple:
        return self.conv, len(self.written), "".join(self.written), self.loss, self.opened and closed


def _part_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = (id_type, pa.int64(), pa.string(), _LOSS, pa.bool_())
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "formatted", "loss", "whole"])


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What the parser reads back from :func:`format_conversations`, as one row per conversation.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    a digest of role, line feed, text and line feed of each turn, length and digest of
    the text under the loss mask, and the length of the formatted text.  Conversations
    in one part are read where they are; the parts of the others meet, in order, in one
    task each, because a digest needs its bytes one after the other.  That task holds a
    few parts at a time.
    """
    id_type = parts.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    read = lambda rows: rows.select("conv_id", "formatted", "loss").mapInArrow(_digest_batches, schema)
    parts = materialize(parts, "formatted")
    split = parts.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return read(parts.where("whole")).unionByName(read(split))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of parts of one conversation."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None
    for batch in batches:
        done = []
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for conv, formatted, loss in zip(*(batch.column(k) for k in range(3))):
            if current is None or conv.as_py() != current.conv:
                if current:
                    done.append(current.row())
                current = _Reading(conv.as_py())
            current.add(formatted.as_py(), loss.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(current.row(), types)], names)


class _Reading:
    """Running digests of one conversation."""

    def __init__(self, conv: object):
        self.conv = conv
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss: list[dict[str, int]]) -> None:
        for turn in parse_turns(formatted):
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
            self.n_turns += 1
        for span in loss:
            text = unescape(formatted[span["start"] : span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        digests = self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.conv, self.n_turns, *digests, self.formatted_chars
