"""Formats conversations for training: one text with a loss mask, in segments."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which are learned, and in which order they may come."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    learned: frozenset[str] = frozenset({"assistant"})
    # From each state, the state that a turn of a role leads to.
    turns: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "begin": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


CHAT = Template()
SEGMENT = "conv_id long, position long, text string, learned boolean, in_order boolean"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def escape(text: str) -> str:
    """The text without control strings: each ``<|`` gets a backslash between, or one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation whole and in order in one partition.  Sorting spills; nothing collects it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """The formatted conversations as segments: (conv_id, position, text, learned, in_order).

    A conversation's segments in order of ``position`` make its text; ``learned``
    marks those that count in the loss.  Every turn is written, also where roles
    come in an order that the template doesn't know; from there on ``in_order`` is
    false.  Rows are ordered by turn, then role and text, nulls first; a null text
    or role is written as an empty one, and repeated rows are turns of their own.
    """
    schema = pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "text": pa.string(), "learned": pa.bool_(), "in_order": pa.bool_()})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), None, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*batch.to_pydict().values(), strict=True):
                if conv_id != current:
                    current, state, position = conv_id, "begin", 0
                state = template.turns.get(state, {}).get(role or "")
                parts = (
                    (template.start + escape_role(role or "") + template.after_role, False),
                    (escape(text or ""), role in template.learned),
                    (template.end + template.after_turn, False),
                )
                for part, learned in parts:
                    rows.append((conv_id, position, part, learned, state is not None))
                    position += 1
            if rows:
                yield _batch(rows, schema)

    ordered = _by_conversation(conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text"), "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(write, SEGMENT)


def read_back(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted conversations say, one row of counts and digests for each.

    The turns are parsed from the text itself; the loss mask gives the learned
    text.  A conversation is read as a stream, so its length needs no memory.
    """
    schema = pa.schema({
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
        "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "in_order": pa.bool_(),
    })
    turn = re.compile(
        re.escape(template.start) + "(.*?)" + re.escape(template.after_role) + "(.*?)" + re.escape(template.end + template.after_turn),
        re.DOTALL,
    )

    class Reader:
        def __init__(self, conv_id: int | None):
            self.conv_id, self.rest, self.in_order = conv_id, "", True
            self.turns = self.loss_chars = self.chars = 0
            self.said, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text: str, learned: bool, in_order: bool) -> None:
            self.chars += len(text)
            self.in_order &= in_order
            if learned:
                plain = unescape(text)
                self.loss_chars += len(plain)
                self.loss.update(plain.encode())
            self.rest += text
            if text.endswith(template.end + template.after_turn) and (m := turn.fullmatch(self.rest)):
                self.turns += 1
                self.said.update(f"{unescape_role(m[1])}\n{unescape(m[2])}\n".encode())
                self.rest = ""

        def row(self) -> tuple:
            return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, text, learned, in_order in zip(*batch.to_pydict().values(), strict=True):
                if reader is None or reader.conv_id != conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = Reader(conv_id)
                reader.add(text, learned, in_order)
            if done:
                yield _batch(done, schema)
        if reader:
            yield _batch([reader.row()], schema)

    return _by_conversation(segments, "position").select("conv_id", "text", "learned", "in_order").mapInArrow(read, DIGEST)
