"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence, and the pieces are packed
shortest-pack-first over the histogram of their lengths: lengths are placed from the
longest down, each into the packs that hold the least so far.  Packs that hold the same
lengths are one pattern with a count, so planning costs time in the number of lengths, not
of documents.  Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftrank.llm.bpe import ByteBpe

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Pieces of one length that are ranked together in one window partition, about.
RANK_ROWS = 50_000

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
)


class Slot(NamedTuple):
    """Pieces of one length with ranks from ``first_rank`` lie at ``offset`` of consecutive sequences."""

    length: int
    first_rank: int
    copies: int
    first_sequence: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slot]:
    """Where the pieces of each length go, given how many pieces there are of it."""
    packs: dict[int, list[tuple[int, list[tuple[int, int, int]]]]] = {}  # tokens held -> (copies, places)
    for length in sorted((n for n, count in histogram.items() if count), reverse=True):
        rank, left = 0, histogram[length]
        while left:
            held = min((h for h in packs if h + length <= capacity), default=None)
            if held is None:
                packs[0] = [(-(-left // (capacity // length)), [])]
                held = 0
            copies, places = packs[held].pop()
            taken = min(copies, left)
            if taken < copies:
                packs[held].append((copies - taken, [(n, first + taken, at) for n, first, at in places]))
            if not packs[held]:
                del packs[held]
            packs.setdefault(held + length, []).append((taken, [*places, (length, rank, held)]))
            rank, left = rank + taken, left - taken
    slots, sequence = [], 0
    for held in sorted(packs, reverse=True):
        for copies, places in packs[held]:
            slots += [Slot(n, first, copies, sequence, at) for n, first, at in places]
            sequence += copies
    return slots


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of ``capacity`` ids and a rest.

    A null text counts as empty: one piece that holds the end mark alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*bpe.encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc.as_py(), start, len(piece), zlib.crc32(piece), len(ids)))
            columns = list(zip(*rows, strict=True)) or [()] * len(_PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

    columns = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return columns.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; offsets in a sequence have no gaps.

    ``pieces`` is read twice and must give the same rows both times, as a written table does.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = spark.createDataFrame(
        shortest_pack_first(histogram, capacity) or [Slot(0, 0, 0, 0, 0)],
        "length long, first_rank long, copies long, first_sequence long, offset long",
    )
    # A length that many pieces share is ranked in several shares, each after those before it.
    shares = max(1, -(-max(histogram.values(), default=0) // RANK_ROWS))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares_before = (
        shared.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before"))
    )
    within = Window.partitionBy("length", "share").orderBy("doc_id", "start")
    ranked = (
        shared.withColumn("row", F.row_number().over(within) - 1)
        .join(shares_before, ["length", "share"])
        .withColumn("rank", F.col("ranks_before") + F.col("row"))
    )
    # The plan has a few slots for each length, whatever the number of pieces.
    places = F.broadcast(slots).alias("s")
    here = (F.col("p.length") == F.col("s.length")) & F.col("p.rank").between(F.col("s.first_rank"), F.col("s.first_rank") + F.col("s.copies") - 1)
    return ranked.alias("p").join(places, here).select(
        *(f"p.{c}" for c in pieces.columns),
        (F.col("s.first_sequence") + F.col("p.rank") - F.col("s.first_rank")).alias("sequence_id"),
        F.col("s.offset").alias("offset"),
    )


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its place.

    Repeated rows are packed as documents of their own.
    """
    return pack_pieces(token_pieces(docs, id_col, text_col, capacity, path).checkpoint(), capacity)
