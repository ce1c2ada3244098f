"""Language identification: phrases against a plain search, and accuracy on held-out documents."""

import random

import numpy as np

from liftrank.llm.jobs import document_languages_job
from liftrank.llm.language import PhraseCounter, code_lengths, fit_languages, identify_language, letters, suffix_automaton


def phrases_by_search(text: bytes, reference: bytes) -> int:
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in reference:
            count += 1
            start = end - (text[end - 1] in reference)  # a byte that the reference lacks belongs to no phrase
    return count


def test_automaton_accepts_exactly_the_substrings():
    dice = random.Random(1)
    reference = bytes(dice.choices(b"abc", k=60))
    steps = suffix_automaton(reference)
    for _ in range(500):
        text, state = bytes(dice.choices(b"abc", k=dice.randrange(1, 9))), 0
        for byte in text:
            state = steps[state].get(byte) if state is not None else None
        assert (state is not None) == (text in reference)


def test_phrases_equal_search():
    dice = random.Random(2)
    reference = bytes(dice.choices(b"abcd ", k=300))
    texts = [bytes(dice.choices(b"abcd e", k=n)) for n in (1, 2, 50, 400)]
    block = np.zeros((400, len(texts)), np.uint8)
    for k, text in enumerate(texts):
        block[: len(text), k] = list(text)
    assert PhraseCounter(reference).count(block).tolist() == [phrases_by_search(t, reference) for t in texts]


def test_letters():
    assert letters("Où,  42 est-IL?\n").tobytes() == "où est il ".encode()
    assert len(letters("")) == 0


def test_odd_texts(spark):
    languages = (("ab", b"abab baab abba"), ("xy", b"xyxy yxxy xyyx"))
    texts = {1: None, 2: "", 3: " 12 ?!", 4: "Baab", 5: "xyyx " * 60_000, 6: "语言", 7: "ab xy"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", identify_language(docs.text, languages).alias("found")).collect()}
    assert [found[k].lang for k in (1, 2, 3, 4, 5)] == ["und", "und", "und", "ab", "xy"]
    assert [found[k].score for k in (1, 2, 3)] == [0, 0, 0]
    assert found[6].lang in ("ab", "xy") and all(0 <= f.score <= 1 for f in found.values())
    assert np.ptp(code_lengths(["语言"], languages)) == 0  # letters that neither language has tell nothing


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "Some text.", None)], "doc_id long, text string, lang string")
    assert fit_languages(docs) == ()
    assert docs.select(identify_language(docs.text, ()).alias("f")).first().f.lang == "und"
    assert docs.limit(0).select(identify_language(docs.text, ())).count() == 0


def test_held_out_accuracy(spark, sf001):
    found = document_languages_job(spark, sf001)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    known = found.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(known) > 200 and sum(r.lang == r.lang_pred for r in known) > 0.99 * len(known)
