import hashlib
import string
from collections import defaultdict

from liftrank.llm.exact_dedup import content_keys, exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, count long, text_sha256 string"


def run(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "other") for i, t in rows], SCHEMA)
    return exact_duplicates(content_keys(docs).checkpoint()).collect()


def test_groups_match_brute_force(spark):
    # Made-up texts: case and accent variants, equal lengths, equal prefixes, nulls, a large group.
    base = ["", None, "Same text", "same TEXT", "sAme texT ", "É", "é", "x" * 70 + "a", "X" * 70 + "b", "x" * 70 + "A", "ab", "cd"]
    rows = list(enumerate(base + ["hot"] * 500))
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    got = run(spark, rows)
    assert len(got) == len(rows)
    for r in got:
        norm = (dict(rows)[r.doc_id] or "").translate(LOWER)
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[norm]), len(groups[norm]), r.doc_id == max(groups[norm]))
        assert r.text_sha256 == hashlib.sha256(norm.encode()).hexdigest()


def test_null_and_repeated_ids(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in run(spark, [(None, "a"), (None, "b"), (1, "b"), (2, "c"), (2, "c")])}
    assert got == {(None, None, 1, True), (None, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True)}


def test_empty_table(spark):
    assert run(spark, []) == []
