"""Conversation repair against a search through all edits; all conversations are made up for the tests."""

import re
from itertools import product

import pytest

from liftrank.llm.turn_repair import Turn, apply_audit, cheapest_audit, find_faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def audits_by_search(initials: str, faults: list[str]):
    """Every way to edit a short conversation into a sound one; in the shortest, two turns may be inserted at each place."""
    gaps = ["", *"ua", *(map("".join, product("ua", repeat=2)) if len(initials) < 3 else ())]
    for kept in product("DKua", repeat=len(initials)):
        if any(f in ("blank", "duplicate") and k != "D" for k, f in zip(kept, faults)):
            continue
        for inserted in product(gaps, repeat=len(initials) + 1):
            roles, audit, cost = inserted[0], "I" * len(inserted[0]), 3 * len("".join(inserted))
            for k, initial, fault, more in zip(kept, initials, faults, inserted[1:]):
                roles += {"D": "", "K": initial}.get(k, k) + more
                audit += (k if k in "DK" else "R") + "I" * len(more)
                cost += {"D": 4, "K": 0}.get(k, 3) + (3 if k != "D" and fault else 0)
            if SOUND.fullmatch(roles):
                yield cost, audit


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_least_audit_equals_search(length):
    faults = ["", "truncated", "blank"]
    for initials in product("suax", repeat=length):
        for wrong in product(faults, repeat=length) if length < 3 else [("",) * 3, ("truncated", "", "blank"), ("", "blank", "truncated")]:
            assert cheapest_audit("".join(initials), list(wrong)) == min(audits_by_search("".join(initials), list(wrong))), (initials, wrong)


def test_long_conversations_are_repaired():
    initials = "ua" * 2000 + "u" * 31 + "ua" * 500
    cost, audit = cheapest_audit(initials, [""] * len(initials))
    turns = [Turn({"u": "user", "a": "assistant"}[k], "Yes.") for k in initials]
    repaired = apply_audit(turns, audit)
    assert SOUND.fullmatch("".join(t.role[0] for t in repaired))
    assert cost == 15 * 3 + 3  # every second of the users' turns changes its role; the odd one gets an answer


def test_first_fault_counts():
    turns = [Turn("user", "Hi"), Turn("user", "Hi"), Turn("user", " \n"), Turn("user", " \n"), Turn("user", "Hi.\t"), Turn("user", " ")]
    assert find_faults(turns) == ["truncated", "duplicate", "blank", "blank", "", "truncated"]


def test_repair_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 4, "assistant", "So."), (1, 4, "assistant", "So."),
        (2, None, None, None), (2, 7, "assistant", "Well."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
        (3, 2, "user", "x" * 300_000 + "."), (3, 3, "user", "y."),
    ]
    table = spark.createDataFrame([(*r, "odd") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 4, "KKKD"),
        2: (0, 1, 0, 0, 1, 7, "DIK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        3: (0, 0, 0, 0, 1, 3, "KR"),
    }
    assert [(t.role, t.text) for t in found[2].turns] == [("user", ""), ("assistant", "Well.")]
    assert found[3].turns[1].role == "assistant" and len(found[3].turns[0].text) == 300_001
    assert repair_conversations(table.limit(0)).count() == 0
