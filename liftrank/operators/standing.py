"""Where every row of a slice stands in its group: exact, peer-band, and approximate percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.operators.ranking import band_count_at_or_below, count_at_or_below, join_on

STANDING_GROUP = ("lift", "metric", "Sex")


def percentile(n_le: str, n: str):
    return F.when(F.col(n) > 0, F.lit(100.0) * F.col(n_le) / F.col(n))


def standing(slice_df: DataFrame, group: Sequence[str] = STANDING_GROUP, value: str = "value") -> DataFrame:
    """Adds ``n`` (rows of the group), ``n_le`` (rows with value <= this row's, ties and
    the row itself included) and ``percentile = 100 * n_le / n``."""
    group = list(group)
    counts = count_at_or_below(slice_df, slice_df, group, value, out="n_le")
    sizes = slice_df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    out = join_on(join_on(slice_df, counts, [*group, value]), sizes, group)
    return out.withColumn("percentile", percentile("n_le", "n"))


def peer_standing(
    slice_df: DataFrame,
    half_width: float = 5.0,
    group: Sequence[str] = STANDING_GROUP,
    x: str = "bodyweight",
    value: str = "value",
) -> DataFrame:
    """Adds ``peer_n`` (rows of the group whose ``x`` is within +-``half_width`` of this
    row's, ends included, the row itself too), ``peer_n_le`` (those with value <= this
    row's) and ``peer_percentile``."""
    group = list(group)
    counts = band_count_at_or_below(slice_df, slice_df, group, x, value, half_width)
    counts = counts.withColumnRenamed("band_n", "peer_n").withColumnRenamed("band_n_le", "peer_n_le")
    out = join_on(slice_df, counts, [*group, x, value])
    return out.withColumn("peer_percentile", percentile("peer_n_le", "peer_n"))


def approx_standing(
    slice_df: DataFrame,
    group: Sequence[str] = STANDING_GROUP,
    value: str = "value",
    steps: int = 200,
    accuracy: int = 100_000,
) -> DataFrame:
    """Adds ``n`` and an approximate ``percentile`` from one pass of quantile sketches.

    Per group a sketch gives the values at fractions 1/steps .. 1; a row's
    percentile is 100 * (sketch points <= value) / steps, and 100 at the group's
    maximum.  The error is at most 100/steps + 100/accuracy percentage points
    (0.501 by default) and the result is monotone in the value.  The summary has
    ``steps`` numbers per group; it is joined, not collected.
    """
    group = list(group)
    fracs = F.array(*[F.lit(i / steps) for i in range(1, steps + 1)])
    sketch = slice_df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(value).alias("__max"),
        F.percentile_approx(value, fracs, accuracy).alias("__q"),
    )
    out = join_on(slice_df, sketch, group)
    below = F.size(F.filter(F.col("__q"), lambda q: q <= F.col(value)))
    pct = F.when(F.col(value) >= F.col("__max"), F.lit(100.0)).otherwise(F.lit(100.0) * below / F.lit(steps))
    return out.withColumn("percentile", pct).drop("__q", "__max")
