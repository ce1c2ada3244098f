"""Exact order statistics of many groups at once: the value that a given share of each group reaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftrank.operators.ranking import bucketize, default_buckets, hold, join_on, value_splits

LEVELS = (10, 25, 50, 75, 90, 95, 99)


def order_statistics(
    points: DataFrame, group: Sequence[str], value: str = "value", levels: Sequence[int] = LEVELS, buckets: int | None = None
) -> DataFrame:
    """``group..., level, n, value``: the lowest value that at least ``level`` percent of the group's ``n`` rows do not exceed.

    Always a value of the group, also for a single row; null values are ignored, and a null in ``group`` is
    a value like any other.  Rows are counted by distinct value, and values cut into ranges.  The ranges' totals
    tell which range holds a level's rank, and only that one is searched, so no task sees a whole large group.
    """
    group = list(group)
    known = points.where(F.col(value).isNotNull())
    splits = value_splits(known, value, buckets or default_buckets(points.sparkSession))
    counted = hold(bucketize(known.groupBy(*group, F.col(value).alias("__v")).agg(F.count("*").alias("__n")), "__v", splits))
    ranges = counted.groupBy(*group, "__bucket").agg(F.sum("__n").alias("__in"))  # at most one row for each group and range
    so_far = F.sum("__in").over(Window.partitionBy(*group).orderBy("__bucket"))
    sized = ranges.select("*", (so_far - F.col("__in")).alias("__before"), F.sum("__in").over(Window.partitionBy(*group)).alias("n"))
    rank = F.expr("(level * n + 99) div 100")  # the least r with 100 * r >= level * n
    wanted = (
        sized.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).withColumn("__rank", rank - F.col("__before"))
        .where("__rank > 0 and __rank <= __in").select(*group, "__bucket", "level", "n", "__rank")
    )
    within = F.sum("__n").over(Window.partitionBy(*group, "__bucket").orderBy("__v"))
    reached = join_on(counted.withColumn("__upto", within), wanted, [*group, "__bucket"]).where("__upto >= __rank")
    return reached.groupBy(*group, "level").agg(F.first("n").alias("n"), F.min("__v").alias(value))


def strength_standards(slice_df: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Kilograms that reach each level among the lifters of one lift, sex, weight class and equipment.

    ``slice_df`` holds raw values of classed lifters, one row per lifter and lift.
    """
    found = order_statistics(slice_df, ["lift", "Sex", "weight_class", "equipment"], "value", levels)
    return found.select("lift", F.col("Sex").alias("sex"), "weight_class", "equipment", "level", F.col("n").alias("lifters"), F.col("value").alias("kg"))
