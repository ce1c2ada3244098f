"""Exact-size, seeded samples that do not depend on partitioning.

Rows are ordered by a seeded 64-bit hash of their key (ties broken by the key),
so "the first q rows of a stratum" is fixed by seed and data alone.  To take
them without sorting a whole stratum in one task, rows are first counted per
stratum and hash prefix (a small table); prefixes entirely below the quota are
kept whole, and only the single boundary prefix of each stratum is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftrank.operators.ranking import hold, join_on

PREFIX_BITS = 12


def _hash(key: Sequence[str], seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in key])


def take_by_quota(
    df: DataFrame, strata: Sequence[str], key: Sequence[str], quotas: DataFrame, seed: int = 0, quota: str = "quota"
) -> DataFrame:
    """Keep, per stratum, the ``quota`` rows with the smallest seeded hash of ``key``.

    ``quotas`` has one row per stratum (``strata..., quota``).  The result has the
    columns of ``df``.
    """
    strata, key = list(strata), list(key)
    h = df.withColumn("__h", _hash(key, seed))
    # arithmetic shift keeps the signed order of the hash: a monotone bucket of it
    h = h.withColumn("__p", F.shiftright(F.col("__h"), 64 - PREFIX_BITS))
    per_prefix = h.groupBy(*strata, "__p").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*strata).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    per_prefix = per_prefix.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    per_prefix = join_on(per_prefix, quotas.select(*strata, F.col(quota).alias("__q")), strata)
    per_prefix = per_prefix.where(F.col("__before") < F.col("__q")).select(
        *strata, "__p", (F.col("__before") + F.col("__c") <= F.col("__q")).alias("__whole"), (F.col("__q") - F.col("__before")).alias("__left")
    )
    marked = join_on(h, per_prefix, [*strata, "__p"])
    whole = marked.where(F.col("__whole"))
    edge = marked.where(~F.col("__whole"))
    order = Window.partitionBy(*strata, "__p").orderBy("__h", *key)
    edge = edge.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= F.col("__left")).drop("__rn")
    return whole.unionByName(edge).select(*df.columns)


def _quota(stratum: str, whole: str, n: int) -> Column:
    c, size = F.col(stratum), F.col(whole)
    return F.when(size <= n, c).otherwise(F.greatest(F.lit(1), F.least(F.floor(F.lit(n) * c / size), c))).cast("bigint")


def stratum_quotas(df: DataFrame, strata: Sequence[str], slices: Sequence[str], n: int) -> DataFrame:
    """Quota per stratum: all rows when the slice has <= n rows, else
    ``max(1, min(floor(n * c / N), c))`` for a stratum of c rows in a slice of N."""
    strata = list(strata)
    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*slices)
    counts = counts.withColumn("__N", F.sum("__c").over(w))
    return counts.select(*strata, _quota("__c", "__N", n).alias("quota"))


def sample_exact(df: DataFrame, key: Sequence[str], n: int, seed: int = 0, slices: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows per slice (the whole table by default)."""
    slices = list(slices)
    base = df if slices else df.withColumn("__all", F.lit(1))
    sl = slices or ["__all"]
    quotas = base.groupBy(*sl).agg(F.least(F.count(F.lit(1)), F.lit(n)).cast("bigint").alias("quota"))
    out = take_by_quota(base, sl, key, quotas, seed)
    return out.select(*df.columns)


def sample_stratified(
    df: DataFrame, key: Sequence[str], n: int, seed: int = 0, slices: Sequence[str] = (), stratum: str = "Sex"
) -> DataFrame:
    """Per slice of N rows: all rows if N <= n; else per stratum of c rows exactly
    ``max(1, min(floor(n * c / N), c))`` rows.  A null stratum is a stratum."""
    slices = list(slices)
    base = df if slices else df.withColumn("__all", F.lit(1))
    sl = slices or ["__all"]
    quotas = stratum_quotas(base, [*sl, stratum], sl, n)
    return take_by_quota(base, [*sl, stratum], key, quotas, seed).select(*df.columns)


def _level(h: str) -> Column:
    """Steps of a 64-bit hash, highest for the smallest; sixteen for each halving of the share of rows below."""
    share = F.col(h).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    return F.least(F.coalesce(F.floor(F.log2(share) * -16), F.lit(1024)), F.lit(1024)).cast("int")


def sample_unions(
    df: DataFrame, members: DataFrame, union: str, cell: Sequence[str], key: Sequence[str], n: int, seed: int = 0,
    slices: Sequence[str] = (), stratum: str = "Sex", values: Sequence[str] = ("value",),
) -> tuple[DataFrame, DataFrame]:
    """:func:`sample_stratified` of many slices that share their rows: each ``union`` is made of the cells that ``members`` lists.

    Returns the samples (``slice, values...``) and the slices (``union, slices..., slice, n``), numbered by ``slice``, with
    their samples' sizes.  Rows are counted by cell and step of their hash; from these counts follows how
    far down each slice's quotas reach, and only rows that far down are copied to the slices.  ``members`` and what
    is counted for each union are sent to the tasks and should be small.
    """
    cell, slices, members = list(cell), list(slices), F.broadcast(members)
    rows = df.select(*dict.fromkeys([*cell, *slices, stratum, *values]), _hash(key, seed).alias("__h")).withColumn("__level", _level("__h"))
    counts = rows.groupBy(*dict.fromkeys([*cell, *slices, stratum]), "__level").agg(F.count("*").alias("__rows"))
    whole = [union, *slices]
    counts = join_on(counts, members, cell).groupBy(*whole, stratum, "__level").agg(F.sum("__rows").alias("__rows"))
    of_stratum = Window.partitionBy(*whole, stratum)
    counts = counts.select(
        "*", F.sum("__rows").over(of_stratum).alias("__stratum"), F.sum("__rows").over(Window.partitionBy(*whole)).alias("__whole"),
        F.sum("__rows").over(of_stratum.orderBy(F.desc("__level"))).alias("__reached"),
    ).withColumn("__q", _quota("__stratum", "__whole", n))
    quotas = counts.where(F.col("__reached") >= F.col("__q")).groupBy(*whole, stratum).agg(F.max("__level").alias("__last"), F.first("__q").alias("__q"))
    quotas = quotas.withColumn("slice", F.dense_rank().over(Window.orderBy(*whole)))
    quotas = hold(quotas)

    wanted = join_on(members, quotas, [union])
    furthest = wanted.groupBy(*cell, *slices).agg(F.min("__last").alias("__furthest"))
    near = join_on(rows, F.broadcast(furthest), [*cell, *slices]).where(F.col("__level") >= F.col("__furthest"))
    wanted = F.broadcast(wanted.select(*dict.fromkeys([*cell, *slices, stratum]), "slice", "__last", "__q"))
    copies = join_on(near, wanted, list(dict.fromkeys([*cell, *slices, stratum]))).where(F.col("__level") >= F.col("__last"))
    order = Window.partitionBy("slice", stratum).orderBy("__h", *values)
    sample = copies.select("slice", stratum, "__h", *values, "__q").withColumn("__rn", F.row_number().over(order))
    sizes = quotas.groupBy(*whole, "slice").agg(F.sum("__q").alias("n"))
    return sample.where(F.col("__rn") <= F.col("__q")).select("slice", *values), sizes
