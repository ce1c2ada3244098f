import hashlib
import random

from pyspark.sql import functions as F

from liftrank.llm.syncmers import RUN, anchors, compare_with_edits, fingerprint, likeness

SCHEMA = "doc_id long, text string, part int, sketch string"


def prose(seed, n):
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def edited_copy(rows, doc):
    """The edited text of a document, worked out in plain Python."""
    ids = sorted({i for i, _ in rows if i is not None})
    text, following = dict(rows)[doc] or "", dict(rows)[ids[(ids.index(doc) + 1) % len(ids)]] or ""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def test_edits_and_likeness(spark):
    rows = [(7 * i, prose(i, 30 + 9 * i)) for i in range(60)] + [(1000, prose(1, 39)), (1001, "ÉÀ ü"), (1002, ""), (1003, None), (-5, "x")]
    docs = spark.createDataFrame([(i, t, 0, "other") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        r = got[doc]
        assert r.n_chars == len(text or "")
        assert r.edited_sha256 == hashlib.sha256(edited_copy(rows, doc).encode()).hexdigest()
        if r.n_chars > 100:
            assert r.near_edited > 0.35 and r.near_next < 0.05
    assert got[1000].fingerprint == got[7].fingerprint
    assert got[1002].near_next == 1.0  # an empty text before a null one


def test_anchors_are_closed_and_free_of_context(spark):
    shared = prose(3, 90)  # too long for runs of characters
    docs = spark.createDataFrame([(shared,), (f"{prose(4, 11)} {shared} {prose(5, 6)}",)], "text string")
    alone, inside = (r.a for r in docs.select(anchors(F.col("text")).alias("a")).collect())
    assert 0.3 * 90 < len(alone) < 0.7 * 90
    found = {(a.position, a.hash) for a in inside}
    assert all((a.position + 11, a.hash) in found for a in alone)
    assert all(a.position + RUN <= 90 for a in alone)


def test_null_and_repeated_ids(spark):
    rows = [(None, "abcd efgh"), (1, "same"), (1, "same"), (2, prose(1, 20))]
    got = compare_with_edits(spark.createDataFrame([(i, t, 0, "") for i, t in rows], SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == [(False, 1), (False, 1), (False, 2), (True, 0)]
    lost = next(r for r in got if r.doc_id is None)
    assert lost.edited_sha256 == hashlib.sha256(b"abcd ef").hexdigest() and lost.near_next == 0.0


def test_likeness_bounds_and_empty_table(spark):
    docs = spark.createDataFrame([(prose(1, 900), prose(1, 900)), (prose(1, 50), prose(2, 50)), ("", None)], "a string, b string")
    assert [r[0] for r in docs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()] == [1.0, 0.0, 1.0]
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_texts_are_like_their_edited_copies(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    near = compare_with_edits(docs).where("n_chars >= 40").agg(F.min("near_edited"), F.count("*")).first()
    assert near[0] > 0 and near[1] > 900
