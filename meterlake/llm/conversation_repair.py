"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, given another role or deleted, and empty turns can
be inserted.  Every way through a conversation is a path in an acyclic graph whose
nodes say how many turns are dealt with and which role came last.

A path's weight is one whole number.  Its high digits are the cost; its low digits
spell the edits, the first edit highest, with zeros after the last one.  The smallest
number is then the cheapest path, and among equally cheap ones the first in
alphabetical order, so plain minima decide everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS = " DIKR"  # a digit's value is the edit's place; a space ends the list
DIGIT_BITS = 3
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
# The roles that may follow nothing, a system, a user and an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

SCHEMA = (
    "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role:string,text:string>>"
)


class Turn(NamedTuple):
    """One turn: its role, its text and what is wrong with it, if anything."""

    role: str
    text: str
    fault: str | None


def judge(turns: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each turn: blank, a duplicate of an earlier turn, or truncated."""
    seen = set()
    judged = []
    for role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        judged.append(Turn(role, text, fault))
    return judged


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost and its edits: K(eep), R(erole), D(elete) for each turn, and I(nsert) between them.

    Two inserts in a row never pay, so the edits are at most twice the turns and one.
    The time grows with the square of the number of turns.
    """
    longest = 2 * len(turns) + 1
    costs = longest * DIGIT_BITS

    def step(path: tuple[int, int], edit: str, cost: int) -> tuple[int, int]:
        weight, length = path
        return weight + (cost << costs) + (EDITS.index(edit) << (longest - length - 1) * DIGIT_BITS), length + 1

    def inserted(best: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        found = dict(best)
        for last, path in best.items():
            for role in NEXT[last].replace("s", ""):
                found[role] = min(found.get(role, path_end), step(path, "I", INSERT))
        return found

    path_end = (1 << costs + 64, 0)
    best = {"": (0, 0)}
    for turn in turns:
        after: dict[str, tuple[int, int]] = {}
        extra = TRUNCATED if turn.fault == "truncated" else 0
        for last, path in inserted(best).items():
            ways = [(last, step(path, "D", DELETE))]
            if turn.fault not in ("blank", "duplicate"):
                for role in NEXT[last]:
                    if role == turn.role[:1]:
                        ways.append((role, step(path, "K", extra)))
                    elif role in ROLES:
                        ways.append((role, step(path, "R", REROLE + extra)))
            for role, way in ways:
                after[role] = min(after.get(role, path_end), way)
        best = after
    ends = inserted(best)
    weight, length = min(ends[last] for last in ("", "a") if last in ends)
    letters = (weight >> (longest - at - 1) * DIGIT_BITS & (1 << DIGIT_BITS) - 1 for at in range(length))
    return weight >> costs, "".join(EDITS[letter] for letter in letters)


def apply_edits(turns: list[Turn], edits: str) -> list[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    repaired: list[tuple[str, str]] = []
    left = iter(turns)
    last = ""
    for edit in edits:
        turn = Turn("", "", None) if edit == "I" else next(left)
        if edit != "D":
            role = turn.role if edit == "K" else ROLES[NEXT[last][-1]]
            repaired.append((role, turn.text))
            last = role[:1]
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """The columns of one conversation after its id, from its turn numbers and its turns in order."""
    known = {number for number in numbers if number is not None}
    judged = judge(turns)
    faults = [turn.fault for turn in judged]
    initials = [turn.role[:1] for turn in judged]
    cost, audit = cheapest_edits(judged)
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        [{"role": role, "text": text} for role, text in apply_edits(judged, audit)],
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the cheapest repair and the repaired ``turns``.

    ``gaps`` counts the turn numbers missing between the lowest and the highest; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours
    whose roles may not follow each other.  ``audit`` lists the edits in order.  Blank and
    duplicate turns are always deleted; truncated ones cost extra unless deleted.

    Turns are taken by number, those without one first, equal numbers by role and text.
    A null role or text reads as one space, so that it is no known role and a blank text.
    Turns without a ``conv_id`` form one conversation.  A conversation becomes one row
    and must fit into a task's memory.  Only ``conv_id``, ``turn``, ``role`` and ``text``
    are read.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = SCHEMA.format(id=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        at, numbers, own = None, [], []

        def row() -> pa.RecordBatch:
            columns = [pa.array([value], field.type) for value, field in zip((at, *repair(numbers, own)), schema)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field("conv_id").type)
            for conv_id, number, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))):
                if own and conv_id != at:
                    yield row()
                    numbers, own = [], []
                at = conv_id
                numbers.append(number)
                own.append((role, text))
        if own:
            yield row()

    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, names)


def _arrow_schema(conv_id: pa.DataType) -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.schema([("conv_id", conv_id), *counts, ("audit", pa.string()), ("turns", pa.list_(turn))])
