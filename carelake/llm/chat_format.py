"""Format conversations as training text with a mask for the loss.

A template declares how the turns of each role are marked, which of them a model
should learn to write, and which role may follow which. Turns are read in order by a
state machine whose state is the role that spoke last. The control strings of the
template cannot be forged by a text: inside texts they are escaped, and ``read_back``
restores what was said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Role:
    """Marks around the turns of a role, whether they are learned, and the roles they may follow."""

    begin: str
    end: str
    learned: bool
    follows: frozenset[str]


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of all roles; ``other`` marks a role without a declaration, its name and its text.

    The marks of ``other`` can't be empty. Those of roles can; roles that begin alike are told apart only
    if the turns are in order.
    """

    roles: Mapping[str, Role]
    other: tuple[str, str, str]

    @cached_property
    def _controls(self) -> re.Pattern:
        marks = {mark.strip() for role in self.roles.values() for mark in (role.begin, role.end)} | {x.strip() for x in self.other}
        marks.discard("")
        return re.compile("|".join([r"\\", *(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in sorted(marks))]))

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of each control string, and double backslashes."""
        return self._controls.sub(lambda found: found[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The parts of a turn, each with the flag that it counts in the loss."""
        if known := self.roles.get(role):
            return [(known.begin, False), (self.escape(text), known.learned), (known.end, False)]
        begin, middle, end = self.other
        return [(begin + self.escape(role) + middle, False), (self.escape(text), False), (end, False)]

    def parse(self, turn: str, after: str = START) -> tuple[str, str]:
        """Role and text of a formatted turn that follows one of the role ``after``.

        The longest mark that the turn begins with names its role. Of roles with the same mark, or
        with none, it is one that may follow.
        """
        begin, middle, end = self.other
        marked = [(marks.begin, after in marks.follows, role) for role, marks in self.roles.items()] + [(begin, False, None)]
        _, _, role = max((x for x in marked if turn.startswith(x[0])), key=lambda x: (len(x[0]), x[1]))
        if role is not None:
            marks = self.roles[role]
            return role, self.unescape(turn[len(marks.begin) : len(turn) - len(marks.end)])
        role, _, text = turn[len(begin) : len(turn) - len(end)].partition(middle)
        return self.unescape(role), self.unescape(text)


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS] ", " [/SYS]\n", False, frozenset({START})),
        "user": Role("[INST] ", " [/INST]\n", False, frozenset({START, "system", "assistant"})),
        "assistant": Role("[REPLY] ", "</s>\n", True, frozenset({"user"})),
    },
    other=("[ROLE] ", " [SAYS] ", " [/ROLE]\n"),
)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation together and in order; longer ones than fit in memory are sorted on disk."""
    return df.withColumn("_group", F.xxhash64("conv_id")).repartition("_group").sortWithinPartitions("_group", "conv_id", *order)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format the turns ``(conv_id, turn, role, text)`` of conversations.

    Returns one row per turn: ``conv_id``, ``position`` (from 0, in order of ``turn``,
    then role and text), ``segments`` (text and ``learned``) and ``in_order``, whether
    the role may follow the one before. Turns out of order are formatted like others.
    Null roles and texts are empty; turns without ``conv_id`` are one conversation.
    Other columns are ignored.
    """
    text = pa.struct([("text", pa.string()), ("learned", pa.bool_())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, state = object(), 0, START
        for batch in batches:
            positions, segments, in_order = [], [], []
            for key, role, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if key != conversation:
                    conversation, position, state = key, 0, START
                role, known = role or "", template.roles.get(role)
                positions.append(position)
                segments.append([{"text": t, "learned": f} for t, f in template.segments(role, said or "")])
                in_order.append(known is not None and state in known.follows)
                position, state = position + 1, role
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "position": pa.array(positions, pa.int64()),
                "segments": pa.array(segments, pa.list_(text)), "in_order": pa.array(in_order, pa.bool_()),
            })

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, position bigint, segments array<struct<text: string, learned: boolean>>, in_order boolean"
    return _in_order(turns.select("conv_id", "turn", "role", "text"), "turn", "role", "text").mapInArrow(work, schema)


def read_back(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Sum up each formatted conversation by what its text says.

    ``turns_sha256`` covers role and text of all turns, each followed by a line end, and
    ``loss_sha256`` the text under the loss mask, both without the template's marks.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, rows, own, role = object(), [], None, START
        for batch in batches:
            key_type = batch.schema.field("conv_id").type
            for key, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")), strict=True):
                if own is None or key != conversation:
                    if own is not None:
                        rows.append(own)
                    conversation, own, role = key, [key, 0, sha256(), 0, sha256(), 0, True], START
                turn = "".join(part["text"] for part in segments)
                role, text = template.parse(turn, role)
                learned = template.unescape("".join(part["text"] for part in segments if part["learned"]))
                own[1] += 1
                own[2].update(f"{role}\n{text}\n".encode())
                own[3] += len(learned)
                own[4].update(learned.encode())
                own[5] += len(turn)
                own[6] &= in_order
            if len(rows) >= 1000:
                yield _summaries(rows, names, key_type)
                rows = []
        if own:
            yield _summaries([*rows, own], names, key_type)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"
    names = columns.replace(",", "").split()[::2]
    return _in_order(formatted, "position").drop("_group").mapInArrow(work, columns)


def _summaries(rows: list[list], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)
