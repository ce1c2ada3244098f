import itertools
import random
import re
from collections import Counter

from liftrank.llm import ngram_join
from liftrank.llm.components import connected_components
from liftrank.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, node int, keys string"


def run(spark, rows):
    return {r.doc_id: r for r in near_duplicates(spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)).collect()}


def brute_force(rows):
    """Links of every document and its class, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, classes = Counter(), {i: i for i, _ in rows}
    for (a, _), (b, _) in itertools.combinations(rows, 2):
        if not sets[a] | sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = sorted([classes[a], classes[b]], reverse=True)
            classes = {i: new if c == old else c for i, c in classes.items()}
    return links, classes


def near_copies(rng, n):
    """Made-up texts: families of copies with one or more words changed, and strangers."""
    words = [f"w{k}" for k in range(400)]
    texts = []
    while len(texts) < n:
        base = rng.choices(words, k=rng.choice([4, 30, 80, 300]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts[:n]


def test_matches_brute_force(spark):
    texts = [*near_copies(random.Random(4), 300), None, "", "  ", "!!", "One", "one.", "ONE two"]
    rows = list(enumerate(texts))
    links, classes = brute_force(rows)
    got = run(spark, rows)
    assert {i: (r.n_links, r.class_id, r.kept) for i, r in got.items()} == {i: (links[i], c, i == c) for i, c in classes.items()}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    base = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :])) for i in range(60)] + [(100 + i, " ".join(base)) for i in range(40)]
    links, _ = brute_force(rows)
    got = run(spark, rows)
    assert {i: r.n_links for i, r in got.items()} == dict(links)
    assert {r.class_id for r in got.values()} == {0}


def test_null_ids_and_empty_table(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b", 0, ""), (5, "a b", 0, ""), (5, "a b", 0, ""), (None, "c", 0, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.kept) for r in rows) == [(0, 0, 0, True), (0, 5, 2, False), (5, 5, 2, True), (5, 5, 2, True)]
    assert run(spark, []) == {}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 200), (300, 250)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(101)}, 200: 200, 250: 250, 300: 250}
