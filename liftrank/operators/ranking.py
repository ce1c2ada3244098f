"""Exact rank counts for whole tables without skewed windows or pair joins.

Percentiles here are ``100 * count(value <= x) / count(*)`` within a group.  The
naive plan, a window partitioned by the group and ordered by value, puts each
group in one task; with two or three sexes that is two or three tasks for the
whole table.  Instead :func:`count_at_or_below` works on distinct values:

1. points are reduced to ``(group, value) -> weight`` (map-side partial
   aggregation, so a value held by a third of all rows becomes one row);
2. values are cut into ranges at approximate quantiles (a small summary
   computed once), so each ``(group, range)`` window partition holds a bounded
   share of the distinct values;
3. a running sum inside each ``(group, range)`` gives counts within the range,
   and the totals of lower ranges (a table of at most groups x ranges rows) are
   added as offsets.

Queries are distinct ``(group, value)`` pairs too; callers join the counts back
to their rows on those keys, which AQE's skew-join handling splits if one value
is hot.

:func:`band_count_at_or_below` answers "how many points of my group lie within
+-h of my x and have y <= mine" -- the peer percentile.  Spark brings the points
and questions of one range of x together, and each range is counted from sorted
arrays in O(n log n), however crowded a bodyweight band is.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark import StorageLevel, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from liftrank.functions.rank_counts import band_counts, band_histograms

_V, _W, _KIND, BUCKET = "__v", "__w", "__kind", "__bucket"

_HELD: list[DataFrame] = []


def hold(df: DataFrame) -> DataFrame:
    """Persist an intermediate (memory, spilling to disk) and remember it for release."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _HELD.append(df)
    return df


def release_cached() -> None:
    """Unpersist every intermediate held so far; call once their consumers have run."""
    while _HELD:
        _HELD.pop().unpersist()


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition: equal columns, nulls equal to nulls."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns with null-safe equality, keeping the left copy of the keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"__r_{c}"])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def default_buckets(spark) -> int:
    """Value ranges per group: a few per shuffle partition, capped to keep the summary small."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, min(4096, 4 * parts))


def value_splits(sample: DataFrame, value: str | list[str], buckets: int):
    """Approximate quantiles of ``value``: the inner split points of ``buckets`` ranges.

    A single pass with a mergeable sketch; the result is ``buckets - 1`` numbers (a
    list of such lists when ``value`` names several columns, still one pass).
    """
    probs = [i / buckets for i in range(1, buckets)]
    cols = [value] if isinstance(value, str) else list(value)
    bounds = sample.approxQuantile(cols, probs, 1.0 / (4 * buckets)) if probs else [[] for _ in cols]
    clean = [sorted({b for b in bs if b is not None and not math.isnan(b) and not math.isinf(b)}) for bs in bounds]
    return clean[0] if isinstance(value, str) else clean


def bucketize(df: DataFrame, value: str, inner: list[float]) -> DataFrame:
    if not inner:
        return df.withColumn(BUCKET, F.lit(0.0))
    splits = [-math.inf, *inner, math.inf]
    return Bucketizer(splits=splits, inputCol=value, outputCol=BUCKET, handleInvalid="keep").transform(df)


def count_at_or_below(
    points: DataFrame,
    queries: DataFrame,
    group: Sequence[str],
    value: str = "value",
    weight: str | None = None,
    strict: bool = False,
    buckets: int | None = None,
    out: str = "cnt",
    splits: list[float] | None = None,
    sums: Sequence[tuple[str, str | None]] | None = None,
    strict_col: str | None = None,
) -> DataFrame:
    """For each distinct ``(group, value)`` of ``queries``: the summed ``weight`` (1 per
    row by default) of ``points`` in the same group whose value is <= the query's
    (``<`` when ``strict``).  Null groups are groups; null values are ignored.

    ``splits`` (from :func:`value_splits`) may be passed to reuse one summary for
    several calls over the same kind of values.  ``sums`` asks for several outputs
    at once as ``(out, weight)`` pairs (``None`` weight counts rows).  With
    ``strict_col``, a boolean column of ``queries``, each query chooses ``<`` or ``<=``
    itself and the column is part of the output key, so lookups of both kinds share
    one pass.  Returns ``group..., value`` (, ``strict_col``) and the output columns.
    """
    group = list(group)
    spark = points.sparkSession
    buckets = buckets or default_buckets(spark)
    sums = list(sums) if sums else [(out, weight)]
    ws = [f"{_W}{i}" for i in range(len(sums))]
    p = (
        points.where(F.col(value).isNotNull())
        .groupBy(*group, F.col(value).alias(_V))
        .agg(*[F.sum(F.col(w) if w else F.lit(1)).cast("bigint").alias(c) for (_, w), c in zip(sums, ws)])
    )
    # query kind: -1 sorts before equal points (<), +1 after them (<=); points are 0
    if strict_col:
        qkind = F.when(F.col(strict_col), F.lit(-1)).otherwise(F.lit(1))
    else:
        qkind = F.lit(-1 if strict else 1)
    q = queries.where(F.col(value).isNotNull()).select(*group, F.col(value).alias(_V), qkind.alias(_KIND)).distinct()
    if splits is None:
        sample = points.select(F.col(value).alias(_V)).unionByName(queries.select(F.col(value).alias(_V)))
        splits = value_splits(sample.where(F.col(_V).isNotNull()), _V, buckets)
    zero = q
    for c in ws:
        zero = zero.withColumn(c, F.lit(0).cast("bigint"))
    u = p.withColumn(_KIND, F.lit(0)).unionByName(zero)
    u = bucketize(u, _V, splits)
    within = Window.partitionBy(*group, BUCKET).orderBy(F.col(_V).asc(), F.col(_KIND).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = u.select("*", *[F.sum(c).over(within).alias(f"{c}_run") for c in ws]).where(F.col(_KIND) != 0)
    # every (group, range) holding a point or a query gets an offset row
    totals = u.groupBy(*group, BUCKET).agg(*[F.sum(c).alias(f"{c}_tot") for c in ws])
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, BUCKET, *[F.coalesce(F.sum(f"{c}_tot").over(before), F.lit(0)).alias(f"{c}_off") for c in ws]
    )
    res = join_on(ranked, offsets, [*group, BUCKET], "left")
    key = [(F.col(_KIND) < 0).alias(strict_col)] if strict_col else []
    return res.select(
        *group,
        F.col(_V).alias(value),
        *key,
        *[
            (F.col(f"{c}_run") + F.coalesce(F.col(f"{c}_off"), F.lit(0))).cast("bigint").alias(o)
            for (o, _), c in zip(sums, ws)
        ],
    )


def in_bands(
    points: DataFrame, questions: DataFrame, keys: Sequence[str], values: Sequence[str], about: Sequence[str], half_width: float
) -> DataFrame:
    """For each row of ``questions``: the ``points`` with equal ``keys``, a cell in common and ``x`` within the band.

    Both sides have ``keys``, ``cells`` (array of int), ``x`` and the columns ``values``.  Returns ``about`` (columns of
    ``questions``), ``band_n`` and for each value ``<value>_le``: the points whose value is at most the question's,
    none if that is null.  A point counts once for each cell in common.  Rows with equal keys meet in one task, so
    ``keys`` should hold a range of ``x``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[band_counts.__module__])
    fields = [questions.schema[c] for c in about] + [StructField(c, LongType()) for c in ("band_n", *(f"{v}_le" for v in values))]
    names, wanted = list(values), list(about)
    columns = [*keys, "cells", "x", *values]
    return (
        points.select(*columns).groupBy(*keys)
        .cogroup(questions.select(*dict.fromkeys([*columns, *about])).groupBy(*keys))
        .applyInArrow(lambda left, right: band_counts(left, right, names, wanted, half_width), StructType(fields))
    )


def histograms_in_bands(
    points: DataFrame, questions: DataFrame, keys: Sequence[str], about: Sequence[str], half_width: float, bins: int, cells_each: int
) -> DataFrame:
    """For each row of ``questions``: a histogram of ``value`` over the ``points`` that :func:`in_bands` would count.

    Returns ``about``, ``group`` (``cells_each`` cells that follow one another are one), ``lo``, ``width`` and
    ``counts``, one for each bin.  All groups of a question share the edges; values below ``lo`` are left out.
    """
    cloudpickle.register_pickle_by_value(sys.modules[band_histograms.__module__])
    wanted = list(about)
    fields = [questions.schema[c] for c in about] + [StructField("group", LongType()), StructField("lo", DoubleType()), StructField("width", DoubleType())]
    return (
        points.select(*keys, "cells", "x", "value").groupBy(*keys)
        .cogroup(questions.select(*dict.fromkeys([*keys, "cells", "x", *about])).groupBy(*keys))
        .applyInArrow(
            lambda left, right: band_histograms(left, right, wanted, half_width, bins, cells_each),
            StructType([*fields, StructField("counts", ArrayType(LongType()))]),
        )
    )


def band_ranges(x: Column, half_width: float, buckets: int = 1) -> Column:
    """The ranges of ``x``, ``buckets`` to a half width, that the band around it meets; a trace wider, for rounding."""
    reach, place = half_width * (1 + 1e-9), lambda at: F.floor(at / F.lit(half_width / buckets))
    return F.sequence(place(x - reach), place(x + reach))


def band_count_at_or_below(
    points: DataFrame, queries: DataFrame, group: Sequence[str], x: str, y: str, half_width: float, buckets: int = 1
) -> DataFrame:
    """For each distinct ``(group, x, y)`` of ``queries``: ``band_n`` = points of the
    group with ``x - half_width <= x' <= x + half_width`` and ``band_n_le`` = those of
    them with ``y' <= y``.  Points with a null ``x`` or ``y`` are ignored.

    ``x`` is cut into ranges, ``buckets`` to a half width.  A point goes to every range whose queries may
    have it in their band, a query to its own, and :func:`in_bands` counts range by range.
    """
    group = list(group)
    known = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    one = F.array(F.lit(0)).alias("cells")
    pts = known.select(*group, F.explode(band_ranges(F.col(x), half_width, buckets)).alias("__range"), one, F.col(x).alias("x"), F.col(y).alias("y"))
    own = F.floor(F.col("x") / F.lit(half_width / buckets)).alias("__range")
    asked = queries.where(F.col(x).isNotNull()).select(*group, F.col(x).alias("x"), F.col(y).alias("y")).distinct()
    found = in_bands(pts, asked.select("*", own, one), [*group, "__range"], ["y"], [*group, "x", "y"], half_width)
    n_le = F.when(F.col("y").isNotNull(), F.col("y_le")).alias("band_n_le")
    return found.select(*group, F.col("x").alias(x), F.col("y").alias(y), "band_n", n_le)
