import random

from pyspark.sql import functions as F

from liftrank.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, node int, place string, first string"


def run(spark, rows):
    return sorted(drop_repeated_lines(spark.createDataFrame([(i, t, 0, "p", "f") for i, t in rows], SCHEMA)).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))


def words_of(line):
    return {w for w in line.lower().split(" ") if w}


def brute_force(rows):
    """Texts without the lines that any earlier line matches, from all pairs of lines."""
    seen, out = [], {}
    for doc, text in rows:
        kept = []
        for line in text.split("\n"):
            own = words_of(line)
            if not own or not any(len(own & t) >= 0.8 * len(own | t) for t in seen):
                kept.append(line)
            if own:
                seen.append(own)
        out[doc] = "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    # Made-up lines: copies, copies with a word changed at an end or inside, short lines, blank lines.
    rng = random.Random(8)
    lines = [" ".join(rng.choices([f"w{k}" for k in range(60)], k=rng.choice([1, 2, 6, 30, 70]))) for _ in range(120)]
    rows = []
    for doc in range(150):
        own = []
        for line in rng.choices(lines, k=rng.randint(1, 6)):
            words = line.split(" ")
            if rng.random() < 0.5:
                words[rng.choice([0, -1, rng.randrange(len(words))])] = f"new{rng.randint(1, 30)}"
            own.append(rng.choice([str.upper, str])(" ".join(words)))
        rows.append((doc, "\n".join([*own, "", "  "])))
    expected = brute_force(rows)
    assert {r.doc_id: r.text for r in run(spark, rows)} == expected
    assert sum(len(t) for t in expected.values()) < 0.7 * sum(len(t) for _, t in rows)


def test_different_texts_under_one_id_keep_their_own_lines(spark):
    for doc in (None, 7):
        got = run(spark, [(doc, "x\ny"), (doc, "z\nx")])
        assert sorted(line for r in got for line in r.text.split("\n")) == ["x", "y", "z"]


def test_odd_rows(spark):
    rows = [(None, "same line"), (1, None), (2, ""), (3, "same line\nother"), (3, "same line\nother"), (4, "OTHER\n\nlast")]
    got = run(spark, rows)
    assert [(r.doc_id, r.text) for r in got] == [(None, "same line"), (1, None), (2, ""), (3, "other"), (3, "other"), (4, "\nlast")]
    assert got[0].place == "p" and got[0].first == "f"
    assert run(spark, []) == []


def test_a_changed_word_inside_a_line_hides_nothing(spark):
    for n in (10, 20, 30, 48, 3000):
        words = [f"w{k}" for k in range(n)]
        changed = [*words[: n // 2], "other", *words[n // 2 + 1 :]]
        got = run(spark, [(1, " ".join(words)), (2, " ".join(changed) + "\nkept"), (3, " ".join(reversed(words[: n // 2])))])
        assert [r.text for r in got[1:]] == ["kept", " ".join(reversed(words[: n // 2]))]


def test_needs_no_python_on_executors(spark, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("lines are compared by DataFrame operations alone")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), name, refuse)
    for name in ("udf", "pandas_udf", "arrow_udf"):
        monkeypatch.setattr(F, name, refuse)
    assert [r.text for r in run(spark, [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i other\nkept")])] == ["a b c d e f g h i j", "kept"]
