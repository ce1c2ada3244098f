"""Personal bests: one row per lifter with each lift's best and the context it was set in.

The four "best row per lifter and lift" reductions run as **one** ``groupBy`` with
four ``max(struct(...))`` aggregates, so the whole build is one scan, a map-side
partial aggregate and a single shuffle on the lifter key.  The struct orders by
``(measure, -row_id)``: the largest measure wins, and among equal measures the
lowest ``row_id``.  Because the winner is decided by values alone, exact repeated
rows change nothing and the result does not depend on partitioning or arrival
order.  The hot placeholder lifter is collapsed by the partial aggregate before
the shuffle, so it costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftrank.functions.weight_class import weight_class
from liftrank.functions.wilks import wilks_score
from liftrank.preset import (
    BESTS_COLUMNS,
    ENTRY_NUMBER_COLUMNS,
    ENTRY_TEXT_COLUMNS,
    LIFT_PREFIX,
    LIFTS,
    MEASURE,
    POWERLIFTING,
    Preset,
)

LIFTER_KEY = ("Name", "Sex")


def typed_entries(entries: DataFrame) -> DataFrame:
    """The columns the bests build reads, typed by name: text stays text, numbers double."""
    cols = [F.col("row_id").cast("bigint").alias("row_id")] if "row_id" in entries.columns else []
    cols += [F.col(c).cast("string").alias(c) for c in ENTRY_TEXT_COLUMNS]
    cols += [
        (F.col(c).cast("double") if c in entries.columns else F.lit(None).cast("double")).alias(c)
        for c in ENTRY_NUMBER_COLUMNS
    ]
    return entries.select(*cols)


def any_positive_measure() -> Column:
    """Filter keeping entries with at least one of the four measures > 0.

    A null measure makes its test null, which a filter treats like false, so no
    ``coalesce`` is needed -- and without it the predicate reaches the Parquet scan.
    """
    cond = None
    for lift in LIFTS:
        c = F.col(MEASURE[lift]) > 0
        cond = c if cond is None else cond | c
    return cond


def _best_struct(lift: str, context: Sequence[str]) -> Column:
    m = F.coalesce(F.col(MEASURE[lift]), F.lit(0.0))
    fields = [m.alias("v"), (-F.col("row_id")).alias("neg_row_id")]
    fields += [F.col(c).alias(c) for c in context]
    fields += [
        F.coalesce(F.col("BodyweightKg"), F.lit(0.0)).alias("bw"),
        F.coalesce(F.col("Age"), F.lit(0.0)).alias("age"),
    ]
    return F.max(F.when(m > 0, F.struct(*fields))).alias(f"_best_{lift}")


def personal_bests(
    entries: DataFrame, keys: Sequence[str] = LIFTER_KEY, preset: Preset = POWERLIFTING, with_row_ids: bool = False
) -> DataFrame:
    """Reduce meet entries (``typed_entries`` columns) to the bests table.

    One row per key (``Name``, ``Sex`` by default; a null ``Sex`` is a key of its own).
    Per lift: the largest measure > 0, with the equipment, bodyweight (missing as 0)
    and computed weight class of the entry it was set in, the lowest ``row_id``
    winning ties, and its Wilks score.  Without the lift: measure 0, null context,
    score 0.  Extra keys (for example ``Equipment``) are kept in front.  With
    ``with_row_ids`` each lift's winning ``row_id`` is added as ``<Lift>RowId`` (the
    stored snapshot keeps it so later merges can break ties).
    """
    keys = list(keys)
    agg = entries.where(any_positive_measure()).groupBy(*keys).agg(
        *[_best_struct(lift, ["Equipment"]) for lift in LIFTS]
    )
    sex = F.col("Sex")
    out: list[Column] = [F.col(k) for k in keys if k not in LIFTER_KEY] + [F.col("Name"), sex]
    for lift in LIFTS:
        p, s = LIFT_PREFIX[lift], F.col(f"_best_{lift}")
        measure = F.coalesce(s["v"], F.lit(0.0))
        out += [
            measure.alias(MEASURE[lift]),
            s["Equipment"].alias(f"{p}Equipment"),
            s["bw"].alias(f"{p}BodyweightKg"),
            weight_class(sex, s["bw"], s["age"], preset).alias(f"{p}WeightClassKg"),
            F.when(s.isNull(), F.lit(0.0))
            .otherwise(wilks_score(measure, s["bw"], sex, preset))
            .alias(f"{p}Wilks"),
        ]
    if with_row_ids:
        out += [(-F.col(f"_best_{lift}")["neg_row_id"]).alias(f"{LIFT_PREFIX[lift]}RowId") for lift in LIFTS]
    return agg.select(*out)


def bests_per_equipment(entries: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """Bests kept apart per equipment: the key is (Equipment, Name, Sex)."""
    return personal_bests(entries, keys=("Equipment", "Name", "Sex"), preset=preset)


def select_bests_columns(df: DataFrame) -> DataFrame:
    """The 22 bests columns in their canonical order."""
    return df.select(*BESTS_COLUMNS)
