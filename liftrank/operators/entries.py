"""Per-entry derived columns: weight class and Wilks scores of every meet entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.functions.weight_class import weight_class
from liftrank.functions.wilks import wilks_score
from liftrank.preset import LIFT_PREFIX, LIFTS, MEASURE, POWERLIFTING, Preset


def entry_weight_classes(entries: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """``row_id, weight_class`` once per distinct ``row_id`` (repeated rows are copies).

    The published class plays no part; the class follows from sex, bodyweight and age.
    """
    return entries.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        weight_class("Sex", "BodyweightKg", "Age", preset).alias("weight_class"),
    ).dropDuplicates(["row_id"])


def entry_wilks_scores(entries: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """``row_id`` and the four Wilks scores of each distinct entry."""
    return entries.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[
            wilks_score(MEASURE[l], "BodyweightKg", "Sex", preset).alias(f"{LIFT_PREFIX[l]}Wilks")
            for l in LIFTS
        ],
    ).dropDuplicates(["row_id"])
