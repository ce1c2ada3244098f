"""Exact duplicates by progressive refinement: byte length, then prefix hash, then full hash.

Texts are equal when they are identical after lower-casing A-Z only.  Each level counts the
groups of the level before that still hold several rows, so a full hash is compared only where
length and prefix recur.  Groups are counted and joined back, never gathered: a text that a
third of all rows share is one row of each level.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 64


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


def content_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The keys of the three levels for each row, from one pass over the texts."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).alias("n_bytes"),
        F.xxhash64(ascii_lower(F.left(text, F.lit(PREFIX_CHARS)))).alias("prefix_hash"),
        text_digest(text).alias("text_sha256"),
    )


def exact_duplicates(keys: DataFrame) -> DataFrame:
    """One row per row of ``keys``: the group's largest id, its size, and whether this row stays.

    ``keys`` comes from :func:`content_keys` and is read once for each level, so pass a stored
    table.  Rows repeated under one id stay or go together; a null id stays only if its text has
    no other row.
    """
    levels = ["n_bytes", "prefix_hash", "text_sha256"]
    rows = keys
    for depth in (1, 2):
        key = levels[:depth]
        repeated = rows.groupBy(*key).count().where("count > 1").drop("count")
        rows = rows.join(repeated, key, "left_semi")
    groups = rows.groupBy("text_sha256").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")).where("n > 1")
    keep = F.coalesce("last_id", "doc_id")
    return keys.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("last_id").isNull() | F.coalesce(F.col("doc_id") == F.col("last_id"), F.lit(False))).alias("kept"),
        "text_sha256",
    )
