"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so its probability is the noisy-or of its
sentences' probabilities.  Sentence scores are a linear model over words and their beginnings and
endings, and learn from document labels alone, through the noisy-or.  The same scores then point
at the offending sentences.

The more sentences a text has, the likelier one of them looks toxic by chance.  So a sentence said twice
counts once, and a text with more sentences than nearly all that were learnt from needs evidence that is
stronger by as much as it is longer.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of each class, at most so many labelled documents are learnt from, and none after so many characters in all.
SAMPLE_PER_CLASS = 4_000
SAMPLE_CHARS = 80_000_000
STEPS = 150
LEAST_SENTENCES = 4
#: Pull of weights towards zero: few features matter.
LASSO = 1e-4

_SENTENCE = re.compile(r"[^.!?。！？\n]+")
_WORD = re.compile(r"\w+")
#: Counters of features while a model is learnt.
_COUNTERS = 1 << 22
#: Words whose scores a task remembers.
_CACHED_WORDS = 300_000


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float
    #: Sentences of a long document among those learnt from: all but a hundredth have fewer.
    usual: float = 1.0


class Sentence(NamedTuple):
    start: int
    end: int
    score: float


def word_features(word: str) -> list[str]:
    """A lower-case word, its first three to six letters and its last three to five."""
    n = len(word)
    return [f"={word}", *[f"^{word[:k]}" for k in (3, 4, 5, 6) if n > k], *[f"{word[-k:]}$" for k in (3, 4, 5) if n > k]]


class _Bag:
    """Documents as flat arrays: sentences of documents, words of sentences, features of words."""

    def __init__(self, texts: Iterable[str]) -> None:
        known: dict[str, int] = {}
        words, in_sentence, in_doc = array("i"), array("i"), array("i")
        for doc, text in enumerate(texts):
            for sentence in _SENTENCE.findall(text.lower()):
                if found := set(_WORD.findall(sentence)):
                    words.extend(known.setdefault(w, len(known)) for w in sorted(found))
                    in_sentence.extend([len(in_doc)] * len(found))
                    in_doc.append(doc)
        self.words, self.in_sentence, self.in_doc = (np.array(x, np.int32) for x in (words, in_sentence, in_doc))
        self.n_words = len(known)
        # A feature met in a few sentences tells more about those than about toxicity.  They are counted by hash,
        # which saves the names of the many rare ones.
        place = lambda feature: zlib.crc32(feature.encode()) % _COUNTERS
        met, uses = array("i", bytes(4 * _COUNTERS)), np.bincount(self.words, minlength=self.n_words)
        for word, count in zip(known, uses.tolist(), strict=True):
            for feature in word_features(word):
                met[place(feature)] += count
        index: dict[str, int] = {}
        in_word, features = array("i"), array("i")
        for k, word in enumerate(known):
            for feature in word_features(word):
                if met[place(feature)] >= LEAST_SENTENCES:
                    in_word.append(k)
                    features.append(index.setdefault(feature, len(index)))
        self.names = list(index)
        self.in_word, self.features = np.array(in_word, np.int32), np.array(features, np.int32)


def train(texts: list[str], labels: np.ndarray, doc_weights: np.ndarray, steps: int = STEPS, lasso: float = LASSO) -> Model:
    """Fit sentence scores so that the noisy-or over each document matches its label."""
    bag, n = _Bag(texts), len(texts)
    size = len(bag.names)
    weights, bias = np.zeros(size), -4.0
    moment, spread = np.zeros(size + 1), np.zeros(size + 1)
    scale = doc_weights / max(doc_weights.sum(), 1e-9)
    for step in range(1, steps + 1) if len(bag.in_doc) else ():
        by_word = np.bincount(bag.in_word, weights[bag.features], bag.n_words)
        p = 1 / (1 + np.exp(-(bias + np.bincount(bag.in_sentence, by_word[bag.words], len(bag.in_doc))).clip(-30, 30)))
        clean = np.exp(np.bincount(bag.in_doc, np.log1p(-p.clip(0, 1 - 1e-12)), n)).clip(1e-12, 1 - 1e-12)
        # Slope of the loss by a sentence's score: p in a clean document, -p * clean / (1 - clean) in a toxic one.
        slope = np.where(labels == 1, -clean / (1 - clean), 1.0) * scale
        by_sentence = slope[bag.in_doc] * p
        by_word = np.bincount(bag.words, by_sentence[bag.in_sentence], bag.n_words)
        gradient = np.append(np.bincount(bag.features, by_word[bag.in_word], size), by_sentence.sum())
        moment += 0.1 * (gradient - moment)
        spread += 0.01 * (gradient**2 - spread)
        rate = 0.1 / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
        move = rate * moment / (1 - 0.9**step)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - lasso * rate[:-1], 0)
        bias -= move[-1]
    usual = np.quantile(np.bincount(bag.in_doc, minlength=n), 0.99) if n else 1.0
    return Model({bag.names[k]: float(weights[k]) for k in np.flatnonzero(weights)}, float(bias), max(1.0, float(usual)))


class SentenceScorer(dict):
    """Scores sentences with a model; remembers the scores of words it has met."""

    def __init__(self, model: Model) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        score = self[word] = sum(self.model.weights.get(f, 0.0) for f in word_features(word))
        return score

    def sentences(self, text: str) -> Iterator[Sentence]:
        """Every sentence with a word, with its probability of being toxic."""
        for m in _SENTENCE.finditer(text):
            if words := set(_WORD.findall(m[0].lower())):
                score = self.model.bias + sum(map(self.__getitem__, sorted(words)))
                yield Sentence(m.start(), m.end(), 1 / (1 + math.exp(-min(max(score, -30.0), 30.0))))


def document_score(text: str, found: list[Sentence], usual: float) -> float:
    """The noisy-or of a text's distinct sentences, its odds divided by how many times more than ``usual`` it has."""
    clean = math.prod(1 - score for score in {text[s.start : s.end].strip().lower(): s.score for s in found}.values())
    excess = max(1.0, len(found) / usual)
    return (1 - clean) / (1 - clean + clean * excess) if found else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from a bounded sample of the labelled documents, weighted back to the labels' shares.

    Labels other than 0 and 1, ids with both, and documents without a label teach nothing.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("label_id"))
    known = marked.agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("most")).where("label = most").drop("most")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    pick = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("label_id"), "label_id").limit(SAMPLE_PER_CLASS)
    chosen = F.broadcast(pick(0).union(pick(1)))  # at most 2 * SAMPLE_PER_CLASS rows
    text = F.coalesce(F.col(text_col), F.lit(""))
    picked = docs.join(chosen, F.col(id_col) == F.col("label_id")).select("label_id", "label", text.alias("text"), F.xxhash64(text).alias("key"))
    # Whether a document is taken depends on those before it, not on its own length.  Only lengths are sorted.
    earlier = Window.partitionBy("label").orderBy(F.xxhash64("label_id"), "label_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    lengths = picked.select("label_id", "label", "key", F.length("text").alias("chars")).withColumn("before", F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    rows = picked.join(lengths.where(F.col("before") < SAMPLE_CHARS).select("label_id", "key").distinct(), ["label_id", "key"], "left_semi")
    sample = sorted((r["label_id"], r["text"], r["label"]) for r in rows.toLocalIterator())
    y = np.array([label for *_, label in sample], int)
    share = np.array([counts.get(k, 0) / max(1, (y == k).sum()) for k in (0, 1)])
    return train([text for _, text, _ in sample], y, share[y])


def score_toxicity(text: Column, model: Model) -> Column:
    """Each text's probability of being toxic, and its sentences with a probability of half or more.

    ``struct<score double, sentences array<string>>``; texts without a word, null ones too, score 0.
    """
    @F.arrow_udf("score double, sentences array<string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = SentenceScorer(model)
        for texts in batches:
            scores, offending = [], []
            for text in (t.as_py() for t in texts):
                found = list(scorer.sentences(text or ""))
                scores.append(document_score(text or "", found, model.usual))
                offending.append([text[s.start : s.end].strip() for s in found if s.score >= 0.5])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))], ["score", "sentences"])

    return score(text)
