"""Conversations as training text: turns marked by a template, with a loss mask.

A template declares the strings around a turn and which roles are learned
from.  A finite-state machine over the roles checks the order of the turns.
The output is a stream of text segments, each flagged as counting towards the
loss or not.  Markers that occur inside a text are escaped, so that the
formatted text can always be read back into the turns it came from.

Rows of a conversation are sorted and then streamed: a task holds one batch of
rows at a time, however long a conversation is.

Defined cases: a null text or role counts as empty; rows of one turn number
come in the order of role and text, those without one last; a turn the machine does not allow is still
written, and its segments carry the `fault`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, part string, text string, loss boolean, fault string"


@dataclass(frozen=True)
class Template:
    """How turns are written: open, role, separator, text, close."""

    open: str = "### "
    separator: str = ": "
    close: str = "</turn>\n"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    #: State (the last role, or "start") to the roles that may follow; "end" closes a conversation.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "end")})

    def __post_init__(self) -> None:
        for marker in (self.open, self.separator, self.close):
            if not marker or "\\" in marker or marker[0] in "0123456789abcdef{}u" or marker.find(marker[0], 1) > 0 and marker != self.open:
                raise ValueError(f"a marker needs a first character of its own, not one used by escapes: {marker!r}")

    def escaped(self, text: str, is_role: bool = False) -> str:
        """The text with every marker in it broken up, reversibly."""
        markers = [self.open, self.close.rstrip("\n") or self.close, *[self.separator] * is_role]
        starts = "|".join(re.escape(m) for m in markers)
        return re.sub(rf"\\|(?s:(?={starts}).)", lambda m: f"\\u{{{ord(m[0]):x}}}", text)


def plain(text: str) -> str:
    """Undoes Template.escaped."""
    return re.sub(r"\\u\{([0-9a-f]+)\}", lambda m: chr(int(m[1], 16)), text)


def _columns(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def _segments(template: Template):
    names, types = ["conv_id", "part", "text", "loss", "fault"], [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, begun = None, "start", False

        def ending() -> tuple:
            fault = None if "end" in template.order.get(state, ()) else f"end after {state}"
            return current, "end", "", False, fault

        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if not begun or conv != current:
                    if begun:
                        rows.append(ending())
                    current, state, begun = conv, "start", True
                fault = None if role in template.order.get(state, ()) else f"{role} after {state}"
                rows += [(conv, "head", template.open + template.escaped(role, True) + template.separator, False, fault),
                         (conv, "text", template.escaped(text), role in template.loss_roles, fault),
                         (conv, "tail", template.close, False, fault)]
                state = role
            yield _columns(rows, names, types)
        if begun:
            yield _columns([ending()], names, types)
    return run


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Segments of every conversation, in order within their partition.

    Columns: conv_id, part (`head`, `text` and `tail` of each turn, one `end`
    per conversation), text, loss, and fault (null where the order is right).
    Each conversation is whole in one partition, so writing the result as text
    keeps it together.
    """
    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                          F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .mapInArrow(_segments(template or Template()), SEGMENTS))


class _Reader:
    """Reads one conversation's formatted text back, segment by segment."""

    def __init__(self, template: Template):
        self.template, self.rest = template, ""
        self.turns, self.chars, self.loss_chars, self.faults = 0, 0, 0, []
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def take(self, text: str, loss: bool, fault: str | None) -> None:
        self.chars += len(text)
        if loss:
            learned = plain(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode("utf-8", "replace"))
        if fault and (not self.faults or self.faults[-1] != fault):
            self.faults.append(fault)
        self.rest += text
        if not text.endswith(self.template.close):
            return
        while (end := self.rest.find(self.template.close)) >= 0:
            if not self.rest.startswith(self.template.open):
                raise ValueError("formatted text does not start with a turn")
            role, _, body = self.rest[len(self.template.open) : end].partition(self.template.separator)
            self.all.update(f"{plain(role)}\n{plain(body)}\n".encode("utf-8", "replace"))
            self.turns += 1
            self.rest = self.rest[end + len(self.template.close) :]


def read_back(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of the turns and of the learned text, parsed from formatted conversations.

    Takes the segments as `format_conversations` leaves them, not reordered.
    """
    template = template or Template()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "first_fault"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(template)
        for batch in batches:
            rows = []
            for conv, part, text, loss, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                reader.take(text, loss, fault)
                if part == "end":
                    rows.append((conv, reader.turns, reader.all.hexdigest(), reader.loss_chars, reader.loss.hexdigest(),
                                 reader.chars, next(iter(reader.faults), None)))
                    reader = _Reader(template)
            yield _columns(rows, names, types)

    return segments.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long, first_fault string")
