"""Repair of conversations with lost, repeated, cut-off or mislabelled turns.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn.
Turns may be kept, deleted, given another role, and empty ones inserted; what that costs is in
``COSTS``.  Reading a conversation turn by turn leads through a small graph, whose nodes are the turns
read so far and the role last written, and every way through it is an audit: one letter for each edit.

A way's weight is a single integer.  Its high digits hold the cost; below them every letter has a digit
of fixed width at its place in the audit, and zeros fill the end.  So the least integer is the cheapest
audit, and of those the first in ASCII order, and the plain minimum at each node decides everything:
two ways to one node that cost the same never continue each other, as only inserted turns could make
one longer, and those cost something.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: What a cut-off turn costs on top unless it is deleted.
CUT_OFF_COST = 3

_DIGIT_BITS = 3
_DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
_LETTERS = {digit: letter for letter, digit in _DIGITS.items()}
#: The initials of roles that may follow each one, and those that may end a conversation; "" is the start.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_SPACE = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}

_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
REPAIR_TYPE = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role string, text string>>"


class Turn(NamedTuple):
    role: str
    text: str


def find_faults(turns: Sequence[Turn]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate`` of an earlier turn, ``truncated``, or an empty string."""
    seen: set[Turn] = set()
    faults = []
    for turn in turns:
        said = turn.text.rstrip(_SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def cheapest_audit(initials: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """The least cost of a sound conversation, and its edits; blank and repeated turns must go."""
    # At most one turn is worth inserting between two others: a pair would change nothing but the cost.
    bits = _DIGIT_BITS * (2 * len(initials) + 1)

    def offer(nodes: dict[str, tuple[int, int]], role: str, way: tuple[int, int], letter: str, extra: int = 0) -> None:
        weight, length = way
        weight += (COSTS[letter] + extra << bits) + (_DIGITS[letter] << bits - _DIGIT_BITS * (length + 1))
        if role not in nodes or weight < nodes[role][0]:
            nodes[role] = weight, length + 1

    def with_inserted(nodes: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        more = dict(nodes)
        for last, way in nodes.items():
            for role in _FOLLOWS[last]:
                if role in _ROLES:
                    offer(more, role, way, "I")
        return more

    nodes = with_inserted({"": (0, 0)})
    for initial, fault in zip(initials, faults, strict=True):
        read: dict[str, tuple[int, int]] = {}
        for last, way in nodes.items():
            offer(read, last, way, "D")
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_OFF_COST if fault else 0
            for role in _FOLLOWS[last]:
                if role == initial:
                    offer(read, role, way, "K", extra)
                elif role in _ROLES:
                    offer(read, role, way, "R", extra)
        nodes = with_inserted(read)
    weight, length = min(nodes[role] for role in _ENDS if role in nodes)
    digits = (weight >> bits - _DIGIT_BITS * k & (1 << _DIGIT_BITS) - 1 for k in range(1, length + 1))
    return weight >> bits, "".join(_LETTERS[d] for d in digits)


def apply_audit(turns: Sequence[Turn], audit: str) -> list[Turn]:
    """The conversation that an audit's edits lead to."""
    rest = iter(turns)
    left = len(audit) - audit.count("D")
    repaired: list[Turn] = []
    for letter in audit:
        turn = Turn("", "") if letter == "I" else next(rest)
        if letter != "D":
            role = turn.role if letter == "K" else _ROLES["ua"[(len(repaired) + left) % 2]]  # an odd number starts with the system's
            repaired.append(Turn(role, turn.text))
    return repaired


def _repair(rows: list[dict]) -> dict:
    turns = [Turn(r["role"] or "", r["text"] or "") for r in rows]
    faults, initials = find_faults(turns), [t.role[:1] for t in turns]
    cost, audit = cheapest_audit(initials, faults)
    numbers = {r["turn"] for r in rows if r["turn"] is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "turns": [t._asdict() for t in apply_audit(turns, audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns (conv_id, turn, role, text)``: faults, edits and the repaired ``turns``.

    Turns are taken in order of ``turn``, a null one first, and equal ones in order of role and text.
    Null roles and texts count as empty, and a null ``conv_id`` is a conversation's id like any other.
    ``gaps`` counts numbers missing between the first and last turn, ``illegal`` neighbours whose roles
    may not follow each other.  A conversation is repaired by one task, as its turns come back in one row.
    """
    types = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64()}
    types |= {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_TURN)}

    @F.arrow_udf(REPAIR_TYPE)
    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            found = [_repair(c.as_py()) for c in conversations]
            yield pa.StructArray.from_arrays([pa.array([f[name] for f in found], kind) for name, kind in types.items()], list(types))

    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(in_order.alias("rows")).select("conv_id", repair("rows").alias("found")).select("conv_id", "found.*")
