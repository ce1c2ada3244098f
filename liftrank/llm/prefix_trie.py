"""The trie of conversations: which openings they share, and what sharing saves.

Each distinct sequence of first turns is a node, named by the least ``conv_id`` that starts with it and
its depth.  Turns travel as hashes; their running combination along a conversation tells prefixes apart,
so each node is found by one count over all conversations.

What lies below each node is added up by centroid decomposition of the forest of parent edges.  A
component's centroid is the lowest node that holds more than half of its weight.  It is taken out, the
parts below it are treated alike, and what they and the centroid hold is added to all nodes from the
centroid up to the component's top.  Parts at least halve each time, so long conversations cost no more
steps than bushy trees.  Components of bounded weight are split within one task each; their totals
are handed to the nodes above them, which form a far smaller forest that is treated the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The weight, in turns of conversations, of the largest component that one task takes in one piece.
COMPONENT = 10_000
#: Ids of conversations that end at one node are joined in blocks of so many neighbouring ids.
ID_BLOCK = 1 << 16
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["conv_id", "depth"]


def subtree_sums(parents: Sequence[int], weights: Sequence[int], values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` over its subtree, by centroid decomposition.

    ``parents`` holds each node's parent, -1 for tops; ``weights`` are sums over subtrees of any positive
    number for each node, and only decide how well the parts are balanced.
    """
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    left, taken, sums = list(weights), [False] * len(parents), np.zeros_like(values)

    def split(top: int) -> np.ndarray:
        """Treat the component below ``top``; returns what it holds."""
        held = np.zeros_like(values[0])
        while not taken[top]:
            half, path = left[top] / 2, [top]
            while (heavy := next((c for c in children[path[-1]] if not taken[c] and left[c] > half), None)) is not None:
                path.append(heavy)
            centroid = path[-1]
            taken[centroid] = True
            part = sum((split(c) for c in children[centroid] if not taken[c]), values[centroid])
            weight = left[centroid]
            for node in path:
                left[node] -= weight
            sums[path] += part
            held = held + part
        return held

    for node, parent in enumerate(parents):
        if parent < 0:
            split(node)
    return sums


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`subtree_sums` of components that follow each other, each from its top down."""

    def summed(rows: list[tuple]) -> pa.RecordBatch:
        place = {row[2:4]: k for k, row in enumerate(rows)}
        parents = [place.get((row[4], row[3] - 1), -1) for row in rows]
        sums = subtree_sums(parents, [row[5] for row in rows], np.array([row[6:] for row in rows], np.int64))
        ids = np.array([row[2:4] for row in rows], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids.T, *sums.T)], [*_NODE, "n_leaves", "saved_tokens"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and rows[-1][:2] != row[:2]:
                yield summed(rows)
                rows = []
            rows.append(row)
    if rows:
        yield summed(rows)


def _with_nodes(paths: DataFrame) -> DataFrame:
    """``paths`` with the node at each turn: its least conversation, members, weight, and the parent's conversation."""
    length = F.max("depth").over(Window.partitionBy("member"))
    lengths = paths.withColumn("length", length)
    nodes = lengths.groupBy("prefix").agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
    )
    along = Window.partitionBy("member").orderBy("depth")
    return lengths.join(nodes, "prefix").withColumn("parent_conv_id", F.lag("conv_id").over(along))


def _sums_below(paths: DataFrame, component: int) -> DataFrame:
    """``(conv_id, depth, n_leaves, saved_tokens)`` of every node, from ``paths`` with each node's own values."""
    done = None
    while True:
        light = F.when(F.col("weight") <= component, F.struct("depth", "conv_id"))
        placed = paths.withColumn("top", F.min(light).over(Window.partitionBy("member")))
        nodes = placed.where("member = conv_id").withColumn("in_top", F.coalesce(F.col("depth") >= F.col("top.depth"), F.lit(False)))
        top = [F.col("top.conv_id").alias("top_conv_id"), F.col("top.depth").alias("top_depth")]
        parts = nodes.where("in_top").select(*top, *_NODE, "parent_conv_id", "weight", "n_leaves", "saved_tokens")
        parts = parts.repartition("top_conv_id", "top_depth").sortWithinPartitions("top_conv_id", "top_depth", "depth")
        sums = parts.mapInArrow(_component_sums, "conv_id long, depth long, n_leaves long, saved_tokens long").checkpoint()
        done = sums if done is None else done.union(sums)
        above = nodes.where("not in_top").select(*_NODE, "n_leaves", "saved_tokens").checkpoint()
        if above.isEmpty():
            return done
        # A component's total goes to the node above its top, which then stands for all of it.
        tops = nodes.where("in_top and depth = top.depth and depth > 1").select(*_NODE, "parent_conv_id").join(sums, _NODE)
        handed = tops.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "n_leaves", "saved_tokens")
        own = above.union(handed).groupBy(*_NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        # One conversation for each node is enough to know the forest above: the one that names it.
        named = above.select(F.col("conv_id").alias("member")).distinct()
        rest = paths.where(F.col("weight") > component).join(named, "member", "left_semi").select("member", "depth", "prefix")
        paths = _with_nodes(rest).join(own, _NODE).checkpoint()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose blocks follow each other."""
    node, digest = None, hashlib.sha256()
    done: list[tuple[int, int, str]] = []

    def taken() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*_NODE, "ends_sha256"])

    for batch in batches:
        for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids")), strict=True):
            if at == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield taken()
    if node:
        done.append((*node, digest.hexdigest()))
    yield taken()


def _hashes(*columns: Column) -> Column:
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("b"), *reversed(columns)).alias("b"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, component: int = COMPONENT) -> DataFrame:
    """One row per node of the trie of ``turns (conv_id, turn, role, text)``, the textless root included.

    ``conv_ids`` may name further conversations, which have no turns.  Turns are taken in order of
    ``turn``, a null one first; null roles and texts count as empty; rows without a ``conv_id`` are left
    out, and without any conversation there is no node.  Columns: ``conv_id`` and ``depth`` name the
    node, ``parent_conv_id`` its parent (null for the root); ``n_convs`` conversations start with it;
    ``n_children``; ``n_leaves`` childless nodes lie in its subtree; ``saved_tokens`` words of the
    subtree's last turns would repeat if each conversation were stored on its own; ``ends_sha256``
    digests the ids of the conversations that end there.
    """
    spoken = turns.where("conv_id is not null")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = spoken.select(F.col("conv_id").cast("long").alias("member"), "turn", _hashes(role, text).alias("said"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    in_order = Window.partitionBy("member").orderBy("turn", "said")
    numbered = hashed.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumn("at", _hashes(F.col("depth"), F.col("said")))
    so_far = Window.partitionBy("member").orderBy("depth")
    prefix = F.struct(F.bit_xor("at.a").over(so_far).alias("a"), F.bit_xor("at.b").over(so_far).alias("b"))
    paths = _with_nodes(numbered.select("member", "depth", prefix.alias("prefix"), "words"))
    leaf = (F.col("weight") == F.col("n_convs")).cast("long")  # all its conversations end here
    paths = paths.withColumns({"n_leaves": leaf, "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}).checkpoint()

    named = spoken.select(F.col("conv_id").cast("long").alias("member"))
    if conv_ids is not None:
        named = named.union(conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    named = named.distinct()
    first, n_convs = named.agg(F.min("member"), F.count("*")).first()
    root = (F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))

    sums = _sums_below(paths, component)
    nodes = paths.where("member = conv_id").select(*_NODE, "parent_conv_id", "n_convs")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(first)))
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    whole = sums.where("depth = 1").agg(
        *root, F.lit(None).cast("long").alias("parent_conv_id"), F.lit(n_convs).alias("n_convs"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    ).where("n_convs > 0")
    last = paths.where("depth = length").select(*_NODE, "member")
    ends = last.union(named.join(paths.select("member"), "member", "left_anti").select(*root, "member"))
    blocks = ends.groupBy(*_NODE, F.floor(F.col("member") / ID_BLOCK).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    digests = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    return (
        nodes.join(sums, _NODE).unionByName(whole).join(children, _NODE, "left").join(digests, _NODE, "left")
        .select(
            *_NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
