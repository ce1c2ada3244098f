"""Least-squares trends of a value against bodyweight, and points along them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trend_fit(
    slice_df: DataFrame,
    keys: Sequence[str] = ("lift", "metric"),
    group: str = "Sex",
    x: str = "bodyweight",
    y: str = "value",
    sexes: Sequence[str] = ("M", "F"),
    min_rows: int = 10,
) -> DataFrame:
    """``keys..., sex, n, slope, intercept, x_min, x_max`` per group with >= ``min_rows``
    rows and ``x_min < x_max``; only the listed sexes are fitted.

    ``regr_slope``/``regr_intercept`` are numerically stable, mergeable aggregates,
    so the fit is one partial-then-final aggregate over the whole slice.
    """
    fits = (
        slice_df.where(F.col(group).isin(*sexes))
        .groupBy(*keys, F.col(group).alias("sex"))
        .agg(
            F.regr_count(F.col(y), F.col(x)).alias("n"),
            F.regr_slope(F.col(y), F.col(x)).alias("slope"),
            F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
    )
    return fits.where((F.col("n") >= min_rows) & (F.col("x_min") < F.col("x_max"))).select(
        *keys, "sex", F.col("n").cast("bigint").alias("n"), "slope", "intercept", "x_min", "x_max"
    )


def trend_line_points(fits: DataFrame, keys: Sequence[str] = ("lift", "metric", "sex"), points: int = 100) -> DataFrame:
    """``points`` evenly spaced x from ``x_min`` to ``x_max`` (inclusive) per fit, with the
    fitted ``y_hat``."""
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    exploded = fits.select(*keys, "slope", "intercept", "x_min", "x_max", i)
    xv = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    return exploded.select(
        *keys,
        F.col("i").cast("bigint").alias("i"),
        xv.alias("x"),
        (F.col("intercept") + F.col("slope") * xv).alias("y_hat"),
    )
