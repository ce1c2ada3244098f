"""Document fingerprints from closed syncmers over words, and over characters too in short texts.

A run of ``RUN`` words is an anchor when the smallest hash among the word pairs inside it
belongs to its first or last pair.  Whether a run is chosen depends on its own words alone, so
the same passage gives the same anchors wherever it stands, and about half of all runs are
chosen.  Texts of up to ``SHORT`` characters hold few runs of words, so runs of ``CHAR_RUN`` characters
are chosen from them in the same way.  A fingerprint keeps the ``SKETCH`` smallest anchor hashes of the whole text, whose
overlap estimates how much of their anchors two texts share.

Everything is built-in expressions: no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 5
CHAR_RUN = 6
SHORT = 500
SKETCH = 128

#: Scripts without spaces are read character by character.
_WORD = r"\p{IsIdeographic}|[\p{L}\p{M}\p{N}&&[^\p{IsIdeographic}]]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _chosen(units: Column, run: int) -> Column:
    """The closed syncmers of ``run`` units in an array of hashed units, as ``array<struct<position, hash>>``."""

    def of_units(unit: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(unit) - 2), lambda i: F.xxhash64(unit[i], unit[i + 1]))

        def of_pairs(pair: Column) -> Column:
            last = run - 2
            edge = lambda i: F.least(pair[i], pair[i + last]) <= F.least(*(pair[i + k] for k in range(1, last)))
            starts = F.filter(F.sequence(F.lit(0), F.size(unit) - run), edge)
            return F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(*(unit[i + k] for k in range(run))).alias("hash")))

        return F.when(F.size(unit) >= run, _with(pairs, of_pairs)).otherwise(F.array().cast("array<struct<position:int,hash:bigint>>"))

    return _with(units, of_units)


def anchors(text: Column) -> Column:
    """The chosen runs of a text as ``array<struct<position, hash>>``: those of words, then those of characters.

    Positions count words and characters.  A text in which no run is chosen, such as a null one or one of a few
    characters, has one anchor for all of it.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    words = F.transform(F.regexp_extract_all(low, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))
    characters = F.when(F.length(low) <= SHORT, F.transform(F.split(low, ""), lambda c: F.xxhash64(F.lit("c"), c))).otherwise(F.array().cast("array<long>"))
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(low).alias("hash")))
    return _with(F.concat(_chosen(words, RUN), _chosen(characters, CHAR_RUN)), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))


def fingerprint(text: Column) -> Column:
    """The sketch of a text's anchors: its smallest distinct hashes in order, as ``array<int>``."""
    low = F.transform(anchors(text), lambda a: a["hash"].bitwiseAND(0x7FFFFFFF).cast("int"))
    return F.slice(F.array_sort(F.array_distinct(low)), 1, SKETCH)


def fingerprint_text(sketch: Column) -> Column:
    """A fingerprint as a string of eight hex digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the anchors behind two fingerprints."""
    return _with(
        F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH),
        lambda smallest: F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest),
    )


def following_ids(rows: DataFrame) -> DataFrame:
    """``rows``, which hold one row for each ``doc_id``, with the ``next_id`` in ascending order.

    The last id is followed by the first.  Ids are ordered within ranges, and a table with one row
    for each range links those.
    """
    ranges = rows.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    in_order = Window.orderBy("part")
    next_first = F.coalesce(F.lead("first_id").over(in_order), F.first("first_id").over(in_order))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (
        ranges.withColumn("inside", inside)
        .join(firsts.select("part", next_first.alias("next_first")), "part")
        .select(*rows.columns, F.coalesce("inside", "next_first").alias("next_id"))
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and the likeness to that copy and to the next text.

    The edited copy ends in the opening of the next document in place of its own last quarter.
    Rows repeated under one id each get a row; the greatest of their texts stands for them as a next
    document.  A row with a null id has no next document: its copy just loses the last quarter.
    """
    # Both joins below read the same shuffled texts, which holds only while they need the same columns
    # and no filter on null keys; so null ids travel as the least long.
    no_id = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = texts.withColumn("sketch", fingerprint(F.col("text")))

    chars = texts.where(F.col("doc_id") != no_id).groupBy("doc_id").agg(F.max(F.length("text")).alias("before_chars"))
    openings = following_ids(chars).select(
        F.coalesce("next_id", no_id).alias("doc_id"), F.coalesce("doc_id", no_id).alias("before_id"), "before_chars"
    )
    heads = (
        marked.join(openings, "doc_id")
        .select("before_id", F.struct(F.expr("left(text, int(before_chars div 4))").alias("head"), "sketch").alias("next"))
        .groupBy("before_id")
        .agg(F.max("next").alias("next"))
    )
    edited = F.expr("concat(left(text, length(text) - int(length(text) div 4)), left(coalesce(next.head, ''), int(length(text) div 4)))")
    both = marked.join(heads, F.col("doc_id") == F.col("before_id"), "left").withColumn("edited", edited)
    return both.withColumn("edited_sketch", fingerprint(F.col("edited"))).select(
        F.nullif("doc_id", no_id).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        F.coalesce(likeness(F.col("sketch"), F.col("next.sketch")), F.lit(0.0)).alias("near_next"),
    )
