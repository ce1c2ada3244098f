"""Quality counts of meet entries: what the bests build drops or treats specially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.preset import LIFTS, MEASURE

RULES = ("no_positive_measure", "negative_measure", "sex_not_m_or_f", "no_bodyweight", "repeated_row")


def entry_quality(entries: DataFrame) -> DataFrame:
    """One row per rule with the number of entries meeting it (``rule, rows``).

    Rules: no measure > 0 (dropped by the build); some measure < 0; sex null or not
    exactly ``M``/``F`` (no class, female score coefficients); bodyweight null or
    <= 0 (no class, zero scores); copies beyond the first of a ``row_id``.  All
    rows count, repeats included, except for the last rule.

    Rows are first reduced per ``row_id`` (map-side partial aggregation, one
    shuffle), which also yields the repeat count without a ``count(distinct)``.
    """
    m = [F.coalesce(F.col(MEASURE[l]), F.lit(0.0)) for l in LIFTS]
    raw = [F.col(MEASURE[l]) for l in LIFTS]
    flags = {
        "no_positive_measure": ~((m[0] > 0) | (m[1] > 0) | (m[2] > 0) | (m[3] > 0)),
        "negative_measure": F.coalesce((raw[0] < 0) | (raw[1] < 0) | (raw[2] < 0) | (raw[3] < 0), F.lit(False)),
        "sex_not_m_or_f": F.col("Sex").isNull() | ~F.col("Sex").isin("M", "F"),
        "no_bodyweight": F.coalesce(F.col("BodyweightKg") <= 0, F.lit(True)),
    }
    per_id = entries.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()],
    )
    totals = per_id.agg(
        *[F.sum(F.col("copies") * F.col(name)).alias(name) for name in flags],
        F.sum(F.col("copies") - 1).alias("repeated_row"),
    )
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows")) for r in RULES])
        ).alias("q")
    )
    return stacked.select("q.rule", "q.rows")
