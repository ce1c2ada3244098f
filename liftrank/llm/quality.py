"""Document quality by co-training two classifiers on separate views.

One classifier sees the text's content: which characters it uses, how they follow each other, how
often its words repeat.  The other sees what is known of the document around that: language,
source, length and layout in lines.  Both start from the labelled documents.  In each round both score
every document, and those that one is surest of join what the other learns from.
Their scores are calibrated on labelled documents kept apart, and combined there.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: At most so many labelled documents are learnt from.
SAMPLE = 6_000
ROUNDS = 3
#: Documents that each view teaches the other in a round: the surest ones of all, and how sure it must be of them.
SHARED_PER_ROUND = 500
SURE = 0.95

_WORD = re.compile(r"\S+")
_KINDS = np.full(256, 7, np.int64)  # bytes beyond ASCII, and below in eight kinds
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~"]):
    _KINDS[list(_bytes)] = _kind
CONTENT = 256 + 64 + 4
_HASHED = 64
AROUND = 2 * _HASHED + 6


def content_view(text: str) -> np.ndarray:
    """Features of what a text says: shares of bytes and of pairs of byte kinds, and repetition."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = _KINDS[raw]
    words = _WORD.findall(text)
    n, pairs = max(1, len(raw)), kinds[:-1] * 8 + kinds[1:]
    distinct = len(set(words)) / max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
    more = [distinct, repeats, len(raw) / max(1, len(words)) / 20, np.log1p(len(words)) * (1 - distinct) / 5]
    return np.concatenate([np.sqrt(np.bincount(raw, minlength=256) / n), np.sqrt(np.bincount(pairs, minlength=64) / n), more]).astype(np.float32)


def around_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Features of a document's surroundings: language, source, length and lines."""
    view = np.zeros(AROUND, np.float32)
    view[zlib.crc32(str(lang).encode()) % _HASHED] = 1
    view[_HASHED + zlib.crc32(str(source).encode()) % _HASHED] = 1
    lengths = np.array([len(line) for line in text.split("\n")])
    view[-6:] = np.log1p([len(text), len(lengths), lengths.mean(), lengths.max(), lengths.min(), lengths.std()]) / 5
    return view


class Linear(NamedTuple):
    """Logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) / self.scale).clip(-8, 8) @ self.weights + self.bias


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> Linear:
    """Logistic regression by Newton's method."""
    centre, scale = x.mean(0), np.maximum(x.std(0), 1e-3)
    z = np.c_[((x - centre) / scale).clip(-8, 8), np.ones(len(x))].astype(np.float64)
    w, pull = np.zeros(z.shape[1]), np.r_[np.full(z.shape[1] - 1, ridge), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(z @ w).clip(-30, 30)))
        slope = z.T @ (p - y) / len(y) + pull * w
        curve = (z.T * np.maximum(p * (1 - p), 1e-4)) @ z / len(y) + np.diag(pull)
        move = np.linalg.solve(curve, slope)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return Linear(centre, scale, w[:-1], float(w[-1]))


class Model(NamedTuple):
    content: Linear
    around: Linear
    combined: Linear

    def score(self, content: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Probability of good quality from both views."""
        logits = np.c_[self.content.logit(content), self.around.logit(around)]
        return _chance(self.combined.logit(logits))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit.clip(-30, 30)))


class CoTraining:
    """Two classifiers that teach each other; starts from both views of documents labelled 0 or 1.

    Every fourth of those is kept apart to calibrate and combine the views.
    """

    def __init__(self, views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> None:
        apart, learnt = np.arange(len(labels)) % 4 == 0, np.arange(len(labels)) % 4 > 0
        if len(np.unique(labels[learnt])) < 2 or len(np.unique(labels[apart])) < 2:
            apart = learnt = np.ones(len(labels), bool)  # too few labels to keep some apart
        self._apart = [v[apart] for v in views], labels[apart]
        self._known = [(v[learnt], labels[learnt]) for v in views]
        self._taught: list[dict[bytes, int]] = [{}, {}]
        self._fit()

    def _fit(self) -> None:
        self.models = []
        for (x, y), taught in zip(self._known, self._taught, strict=True):
            more = np.frombuffer(b"".join(taught), np.float32).reshape(-1, x.shape[1])
            self.models.append(fit_linear(np.concatenate([x, more]), np.append(y, list(taught.values()))))
        views, labels = self._apart
        logits = [m.logit(v) for m, v in zip(self.models, views, strict=True)]
        # A view's own scores are made comparable before it is asked how sure it is.
        self.scales = [fit_linear(z[:, None], labels) for z in logits]
        self.model = Model(*self.models, fit_linear(np.c_[tuple(logits)], labels))

    def learn(self, lessons: list[tuple[int, int, tuple[np.ndarray, np.ndarray]]]) -> None:
        """Take in ``(view, label, views)`` of documents of whose label one view is sure, and fit again."""
        for view, label, both in lessons:
            self._taught[1 - view][both[1 - view].astype(np.float32).tobytes()] = label
        self._fit()


def _views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [(t.as_py() or "", a.as_py(), b.as_py()) for t, a, b in zip(texts, langs, sources, strict=True)]
    content = np.array([content_view(t) for t, *_ in rows], np.float32).reshape(-1, CONTENT)
    return content, np.array([around_view(*row) for row in rows], np.float32).reshape(-1, AROUND)


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in np.hstack(_views(texts, langs, sources))], pa.binary())


def _split(features: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    x = np.frombuffer(b"".join(features), np.float32).reshape(len(features), CONTENT + AROUND)
    return x[:, :CONTENT], x[:, CONTENT:]


def _surest(docs: DataFrame, taught: CoTraining) -> list[tuple[int, int, tuple[np.ndarray, np.ndarray]]]:
    """The documents that each view is surest to be good or poor, of all in ``docs``; at most ``SHARED_PER_ROUND`` a view."""
    models, scales = taught.models, taught.scales

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        views = _views(texts, langs, sources)
        p = [_chance(s.logit(m.logit(v)[:, None])) for m, s, v in zip(models, scales, views, strict=True)]
        return pa.array(np.stack(p, 1).tolist(), pa.list_(pa.float64()))

    key = F.xxhash64("doc_id", "text").alias("key")
    sure = lambda view, label: F.abs(F.col("p")[view] - (1 - label))
    kinds = F.array(*[F.struct(F.lit(v).alias("view"), F.lit(y).alias("label"), sure(v, y).alias("sure")) for v in (0, 1) for y in (0, 1)])
    judged = docs.select(key, chances("text", "lang", "source").alias("p")).select("key", F.explode(kinds).alias("of")).select("key", "of.*").where(F.col("sure") >= SURE)
    rank = F.row_number().over(Window.partitionBy("view", "label").orderBy(F.desc("sure"), "key"))
    chosen = judged.withColumn("rank", rank).where(F.col("rank") <= SHARED_PER_ROUND // 2).select("key", "view", "label").collect()
    wanted = docs.sparkSession.createDataFrame([(k,) for k in {r.key for r in chosen}], "wanted long")
    rows = docs.select(key, "text", "lang", "source").join(F.broadcast(wanted), F.col("key") == F.col("wanted"))  # at most 2 * SHARED_PER_ROUND keys
    x = {r.key: r.x for r in rows.dropDuplicates(["key"]).select("key", _features("text", "lang", "source").alias("x")).collect()}
    return [(r.view, r.label, tuple(v[0] for v in _split([x[r.key]]))) for r in sorted(chosen)]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> Model | None:
    """Learn from a bounded sample of the labelled documents, and from all documents through co-training.

    ``docs`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id`` and the label, where
    values other than 0 and 1, and ids with both, count as none.  None if the labels are not of both kinds.
    ``docs`` is read twice in each round.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id")
    known = marked.agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("most")).where("label = most and doc_id is not null").drop("most")
    ids = docs.select("doc_id").distinct().join(known, "doc_id")
    chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))  # at most SAMPLE rows
    # Of texts that share an id, the first by hash stands for it.
    picked = docs.select("doc_id", "text", "lang", "source").join(chosen, "doc_id").select("doc_id", "label", _features("text", "lang", "source").alias("x"))
    rows = sorted(picked.groupBy("doc_id", "label").agg(F.min_by("x", F.xxhash64("x")).alias("x")).collect(), key=lambda r: r.doc_id)
    y = np.array([r.label for r in rows], int)
    if not {0, 1} <= set(y.tolist()):
        return None
    training = CoTraining(_split([r.x for r in rows]), y)
    for _ in range(ROUNDS):
        training.learn(_surest(docs, training))
    return training.model


def score_quality(text: Column, lang: Column, source: Column, model: Model | None) -> Column:
    """Probability, 0 to 1, that each document is of good quality; 1 throughout without a model."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(model.score(*_views(texts, langs, sources)), pa.float64())

    return score(text, lang, source)
