import random

import numpy as np
from pyspark.sql import functions as F

from liftrank.llm.toxicity import fit_toxicity, score_toxicity, train

SCHEMA = "doc_id long, text string, toxic string"


def corpus(seed, n):
    """Made-up documents; in every third one, one sentence holds a word that starts with "grbl"."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounst", k=rng.randint(2, 7)))
    docs = []
    for k in range(n):
        sentences = [" ".join(word() for _ in range(8)) for _ in range(rng.randint(1, 9))]
        if k % 3 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += f" grbl{word()}"
        docs.append((k, ". ".join(sentences) + ".", int(k % 3 == 0)))
    return docs


def test_learns_documents_and_finds_sentences(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus(1, 600)], SCHEMA)
    model = fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in corpus(1, 600)] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    fresh = corpus(2, 300)
    rows = spark.createDataFrame([(i, t, "x") for i, t, _ in fresh], SCHEMA).withColumn("found", score_toxicity(F.col("text"), model)).collect()
    right = [(r.found.score >= 0.5) == bool(fresh[r.doc_id][2]) for r in rows]
    assert np.mean(right) > 0.97
    assert all("grbl" in s for r in rows if fresh[r.doc_id][2] for s in r.found.sentences)


def test_long_documents_teach_too(spark):
    # Made-up documents: only long ones hold the word that makes them toxic.
    calm = "aei oun sta. " * 2_000
    rows = [(k, f"{calm}grblx oun." if k % 2 else calm, "x") for k in range(20)]
    model = fit_toxicity(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int"))
    assert model.weights.get("=grblx", 0) > 0


def test_texts_without_words_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "?!.", ""), (3, "a", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = docs.select("text", score_toxicity(F.col("text"), fit_toxicity(docs, none))["score"].alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s == 0 or r.text == "a") for r in scores)
    assert docs.limit(0).select(score_toxicity(F.col("text"), train([], np.array([], int), np.array([])))).count() == 0


def test_long_clean_texts_are_left_alone(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    clean = [r.text or "" for r in docs.join(labels.where(held_out & (F.col("toxic") == 0)), "doc_id").orderBy("doc_id").collect()]
    joined = []
    for start in range(40):
        parts = clean[start:] + clean[:start]
        joined.append(("\n".join(parts * 3)[:250_000],))
    found = spark.createDataFrame(joined, "text string").select(score_toxicity(F.col("text"), model).alias("found")).where("found.score >= 0.5").count()
    assert found <= 2


def test_an_id_with_both_labels_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "You scum."), (2, "A fine day.")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels).weights == {}
