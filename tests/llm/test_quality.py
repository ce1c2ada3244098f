import random

from pyspark.sql import functions as F

from liftrank.llm.quality import fit_quality, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, quality string"


def corpus(seed, n):
    """Made-up documents: prose, and every fourth one of symbols; prose mostly from source "a"."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounst", k=rng.randint(2, 7)))
    docs = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(5, 80))]
        good = k % 4 > 0
        text = " ".join(words) + "." if good else "%$ ".join(words)
        docs.append((k, text, "en", "a" if good == (rng.random() < 0.8) else "b", int(good)))
    return docs


def test_held_out_accuracy(spark):
    table = lambda rows: spark.createDataFrame([(*r[:4], "x") for r in rows], SCHEMA)
    labelled = [(i, q) for i, *_, q in corpus(1, 900) if i % 3 == 0] + [(1, None), (2, 7)]
    model = fit_quality(table(corpus(1, 900)), spark.createDataFrame(labelled, "doc_id long, quality int"))
    fresh = corpus(2, 400)
    scored = table(fresh).select("doc_id", score_quality(F.col("text"), F.col("lang"), F.col("source"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(fresh[r.doc_id][-1]) for r in scored) > 0.97 * len(fresh)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, ""), (None, "", "en", "a", ""), (1, "text", None, "a", "")], SCHEMA)
    score = lambda model: [r[0] for r in docs.select(score_quality(F.col("text"), F.col("lang"), F.col("source"), model)).collect()]
    assert score(fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))) == [1.0] * 3
    rows = [(*r[:4], "") for r in corpus(3, 60)]
    model = fit_quality(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, q) for i, *_, q in corpus(3, 60)], "doc_id long, quality int"))
    assert all(0 <= s <= 1 for s in score(model))
    assert docs.limit(0).select(score_quality(F.col("text"), F.col("lang"), F.col("source"), model)).count() == 0
