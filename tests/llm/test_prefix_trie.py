"""The conversation trie against one built turn by turn; all conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from liftrank.llm.prefix_trie import prefix_trie, subtree_sums


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(k[:-1] == m for k in members if k)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(str(k) for k in sorted(k for k in ids if len(conversations[k]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        children = sum(k[:-1] == node for k in members if k)
        found.add((min(ids), len(node), parent, len(ids), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_sums_of_random_trees():
    dice = random.Random(3)
    for n in (1, 2, 7, 60):
        parents = [-1, *(dice.randrange(max(0, k - dice.choice([1, 2, 9])), k) for k in range(1, n))]
        values = np.array([[dice.randrange(9), 1] for _ in parents])
        want = values.copy()
        for k in range(n - 1, 0, -1):
            want[parents[k]] += want[k]
        assert (subtree_sums(parents, want[:, 1].tolist(), values) == want).all()


def test_long_chain():
    n = 30_000
    sums = subtree_sums([k - 1 for k in range(n)], list(range(n, 0, -1)), np.ones((n, 1), np.int64))
    assert sums[:, 0].tolist() == list(range(n, 0, -1))


@pytest.mark.parametrize("component", [3, 10_000])
def test_trie_equals_plain_version(spark, component):
    dice = random.Random(5)
    conversations = {k: [(dice.choice(["user", "user", ""]), dice.choice(["a b", "a b", "c", ""])) for _ in range(dice.choice([0, 1, 2, 3, 5]))] for k in range(-3, 40)}
    conversations |= {k: [("user", "so it goes")] * 12 for k in (70_000, 140_001, 200_000)}
    # Null turns come first and null texts count as empty.
    rows = [(k, None if p == 0 else p, r or None, t or None, "odd") for k, turns in conversations.items() for p, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "odd"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, prefix string")
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    found = prefix_trie(table, ids, component).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_tables_without_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(table).count() == 0
    [root] = prefix_trie(table, spark.createDataFrame([(9,), (4,)], "conv_id long")).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())
