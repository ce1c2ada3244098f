"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning of candidates.

Equal texts are one node with a count of copies.  Nodes whose MinHash values agree in a band meet in
a bucket.  There their MinHash values are compared a few at a time, and a pair is dropped once the
posterior probability that its similarity reaches the threshold is negligible; the pairs left are
verified on their whole sets of n-grams.  A bucket gives counts of links and a spanning forest, never
its pairs, and a large bucket is compared in blocks, so that no task holds more than two blocks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.llm.components import connected_components

WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares no band with a probability of 7e-6.
BANDS, ROWS = 30, 5
#: MinHash values compared before each look at the posterior, and the probability that is negligible.
STEP, TOLERANCE = 30, 1e-6
#: Texts of a bucket that are compared in one block.
BLOCK = 256

_WORD = re.compile(r"\w+")
_MIX = np.random.default_rng(5).integers(1, 1 << 63, (WORDS + BANDS * ROWS + ROWS, 2), np.uint64) | np.uint64(1)


def ngram_hashes(text: str) -> np.ndarray:
    """The distinct runs of ``WORDS`` lower-case words as sorted 64-bit hashes.

    A shorter text is one run; a text without a word has none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in _WORD.findall(text.lower())], np.uint64)
    if not len(words):
        return words
    n = min(WORDS, len(words))
    runs = sum(words[k : len(words) - n + 1 + k] * _MIX[k, 0] for k in range(n))
    runs ^= runs >> np.uint64(29)
    runs *= _MIX[0, 1]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` MinHash values of a set of 64-bit hashes."""
    mix = _MIX[WORDS : WORDS + BANDS * ROWS]
    least = np.full(len(mix), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[start : start + 4096] * mix[:, :1] + mix[:, 1:]).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values."""
    by_band = (values.reshape(BANDS, ROWS).astype(np.uint64) * _MIX[-ROWS:, 0]).sum(1) + np.arange(BANDS, dtype=np.uint64) * _MIX[0, 0]
    by_band ^= by_band >> np.uint64(31)
    return (by_band * _MIX[1, 1]).astype(np.int64)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of MinHash values compared, the matches below which a pair is dropped.

    Under a uniform prior the similarity given m matches of n is Beta(m + 1, n - m + 1), and it
    reaches t as likely as n + 1 trials of chance t give at most m successes.
    """
    least = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [minhash(ngram_hashes(t.as_py())) for t in batch.column("text")]
        keys = pa.array([band_keys(v) for v in values], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), keys, pa.array([v.tobytes() for v in values], pa.binary())], ["doc_id", "node", "keys", "minhash"]
        )


def _ngram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([ngram_hashes(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "ngrams"])


def linked_pairs(band: int, sides: np.ndarray, keys: np.ndarray, values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one bucket block whose similarity reaches the threshold.

    Pairs that met in an earlier band are left to it.  ``sides`` tells the two blocks of a pair of
    blocks apart, between which alone pairs are formed.
    """
    a, b = np.triu_indices(len(sets), 1)
    if len(np.unique(sides)) > 1:
        across = sides[a] != sides[b]
        a, b = a[across], b[across]
    sizes = np.array([len(s) for s in sets])
    fits = np.minimum(sizes[a], sizes[b]) >= THRESHOLD * np.maximum(sizes[a], sizes[b])
    a, b = a[fits], b[fits]
    # Column by column, so that no copy holds more than one value of each pair.
    first = np.ones(len(a), bool)
    for column in keys.T[:band]:
        first &= column[a] != column[b]
    a, b = a[first], b[first]
    matches, start = np.zeros(len(a), int), 0
    for n, least in least_matches().items():
        for column in values.T[start:n]:
            matches += column[a] == column[b]
        likely = matches >= least
        a, b, matches, start = a[likely], b[likely], matches[likely], n
    linked = np.zeros(len(a), bool)
    for k in np.unique(a):
        at = np.flatnonzero(a == k)
        others = [sets[j] for j in b[at]]
        ends = np.cumsum([0, *map(len, others)])
        if not len(sets[k]):
            linked[at] = sizes[b[at]] == 0
            continue
        runs = np.concatenate(others)
        found = sets[k][np.minimum(np.searchsorted(sets[k], runs), len(sets[k]) - 1)] == runs
        shared = np.add.reduceat(found, ends[:-1], dtype=int)
        linked[at] = shared >= THRESHOLD * (len(sets[k]) + sizes[b[at]] - shared) - 1e-9
    return a[linked], b[linked]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each text within its block, and the least text that it is connected with there."""

    def judged(rows: list[dict]) -> pa.RecordBatch:
        keys, values = np.array([r["keys"] for r in rows]), np.array([np.frombuffer(r["minhash"], np.uint32) for r in rows])
        a, b = linked_pairs(rows[0]["band"], np.array([r["side"] for r in rows]), keys, values, [np.frombuffer(r["ngrams"], np.uint64) for r in rows])
        nodes, copies = np.array([r["node"] for r in rows]), np.array([r["copies"] for r in rows])
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, before = nodes.copy(), None
        while before is None or (before != root).any():
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))], ["node", "root", "links"])

    block, rows = None, []
    for batch in batches:
        for part in range(0, batch.num_rows, BLOCK):
            for row in batch.slice(part, BLOCK).to_pylist():
                at = (row["key"], row["low"], row["high"])
                if at != block and rows:
                    yield judged(rows)
                    rows = []
                block = at
                rows.append(row)
    if rows:
        yield judged(rows)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its class, its number of links, and whether it stands for the class.

    Two documents are linked if the Jaccard similarity of their word 5-grams is 0.8 or more; equal
    texts always are, null counting as empty.  A class is what links connect, named by its least id,
    and that document stays.  Rows repeated under one id stay or go together; rows with a null id go
    if their class has a document with one.  ``docs`` is read twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("node"), text.alias("text"))
    signed = rows.mapInArrow(_sign, "doc_id long, node long, keys array<long>, minhash binary").checkpoint()
    nodes = signed.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first(F.struct("keys", "minhash")).alias("of")
    ).select("node", "copies", "first_id", "of.keys", "of.minhash").checkpoint()

    banded = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    # Buckets with the same texts compare the same pairs: the earliest band is enough.
    buckets = banded.groupBy("key").agg(
        F.min("band").alias("band"), F.count("*").alias("size"), F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y")
    ).where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("band", "key")).alias("of")).select("of.band", "of.key", "size")
    members = banded.drop("band").join(buckets, "key").checkpoint()

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", other).select(
        "key", "band", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("own").alias("side")
    )
    wanted = rows.select("node", "text").join(members.select("node").distinct(), "node", "left_semi")
    sets = wanted.groupBy("node").agg(F.first("text").alias("text")).mapInArrow(_ngram_sets, "node long, ngrams binary")
    whole = sets.join(nodes.select("node", "copies", "keys", "minhash"), "node")
    block = ["key", "low", "high"]
    found = placed.join(whole, "node").repartition(*block).sortWithinPartitions(*block).mapInArrow(_compare, "node long, root long, links long").checkpoint()

    classes = connected_components(found.selectExpr("node as a", "root as b"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "copies", "first_id").join(links, "node", "left").join(classes, "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
    about = linked.join(names, "component").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "node").join(about, "node").select(
        "doc_id", "class_id", "n_links", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept")
    )
