"""Fixed 50-bin histograms with shared edges per slice, computed as two small aggregates.

Edges per slice: ``pad = max(max - min, 1) / bins``, ``lo = max(0, min - pad)``,
``hi = max + pad``, ``width = (hi - lo) / bins``; a value falls in
``min(floor((v - lo) / width), bins - 1)``, and values below ``lo`` are left out.
The edge table has one row per slice, so joining it is a broadcast in practice
(AQE decides from its measured size); counting is a partial-then-final hash
aggregate.  Inputs may be pre-aggregated: pass ``weight`` to sum it instead of
counting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.operators.ranking import join_on


def bin_edges(slice_df: DataFrame, keys: Sequence[str], value: str = "value", bins: int = 50) -> DataFrame:
    """``keys..., lo, width`` per slice (no row for an empty slice)."""
    stats = slice_df.groupBy(*keys).agg(F.min(value).alias("__mn"), F.max(value).alias("__mx"))
    pad = F.greatest(F.col("__mx") - F.col("__mn"), F.lit(1.0)) / F.lit(float(bins))
    lo = F.greatest(F.lit(0.0), F.col("__mn") - pad)
    hi = F.col("__mx") + pad
    return stats.select(*keys, lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("width"))


def histogram(
    slice_df: DataFrame,
    keys: Sequence[str] = ("lift", "metric"),
    group: str = "Sex",
    value: str = "value",
    bins: int = 50,
    weight: str | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """``keys..., sex, bin, bin_lo, bin_hi, n`` with one row per non-empty bin.

    All groups of a slice share the slice's edges; a null group is a group.
    """
    keys = list(keys)
    edges = edges if edges is not None else bin_edges(slice_df, keys, value, bins)
    j = join_on(slice_df, edges, keys)
    b = F.least(F.floor((F.col(value) - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("bigint")
    w = F.col(weight) if weight else F.lit(1)
    counted = (
        j.where(F.col(value) >= F.col("lo"))
        .groupBy(*keys, F.col(group).alias("sex"), b.alias("bin"))
        .agg(F.sum(w).cast("bigint").alias("n"), F.first("lo").alias("lo"), F.first("width").alias("width"))
    )
    bin_lo = F.col("lo") + F.col("bin") * F.col("width")
    return counted.select(*keys, "sex", "bin", bin_lo.alias("bin_lo"), (bin_lo + F.col("width")).alias("bin_hi"), "n")
