"""Cohort filters over the bests and the long "one value per lifter, lift and metric" slice.

Filters are plain boolean expressions; on a stored snapshot Catalyst pushes the
equality and ``IN`` predicates into the Parquet scan.  The slice is produced with
a single ``Generate`` (``explode`` of an array of structs), so the bests are read
once whatever the number of lifts and metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftrank.preset import LIFT_PREFIX, LIFTS, METRICS, lift_columns

ALL_SEXES = ("", "All")
ALL_CLASSES = ("", "all")


def _normalize_equipment(equipment: Sequence[str] | None) -> list[str]:
    return [e for e in dict.fromkeys(equipment or []) if e is not None]


def cohort_condition(
    sex: str | None = "M",
    equipment: Sequence[str] | None = ("Raw",),
    weight_class: str | None = "all",
) -> Column:
    """The comparison form's cohort predicate over bests columns.

    ``sex`` null, empty or ``All`` means any sex.  A lifter passes the equipment
    filter when any of the four lift equipments is in the list (an empty or null
    list means no filter), and the class filter when any of the four lift classes
    equals it (null, empty or ``all`` means no filter).  Comparisons are exact.  Used
    as a filter, where a null result drops the row like false; kept free of
    ``coalesce`` so that the equality and ``IN`` predicates reach the Parquet scan.
    """
    cond = F.lit(True)
    if sex is not None and sex not in ALL_SEXES:
        cond = cond & (F.col("Sex") == F.lit(sex))
    eq = _normalize_equipment(equipment)
    if eq:
        any_eq = None
        for lift in LIFTS:
            c = F.col(f"{LIFT_PREFIX[lift]}Equipment").isin(eq)
            any_eq = c if any_eq is None else any_eq | c
        cond = cond & any_eq
    if weight_class is not None and weight_class not in ALL_CLASSES:
        any_cls = None
        for lift in LIFTS:
            c = F.col(f"{LIFT_PREFIX[lift]}WeightClassKg") == F.lit(weight_class)
            any_cls = c if any_cls is None else any_cls | c
        cond = cond & any_cls
    return cond


def filter_cohort(
    bests: DataFrame,
    sex: str | None = "M",
    equipment: Sequence[str] | None = ("Raw",),
    weight_class: str | None = "all",
) -> DataFrame:
    """Bests rows of one cohort, unchanged (see :func:`cohort_condition`)."""
    return bests.where(cohort_condition(sex, equipment, weight_class))


def _check_lifts(lifts: Sequence[str]) -> list[str]:
    for lift in lifts:
        lift_columns(lift)  # raises ValueError for an unknown lift
    return list(lifts)


def select_metric(
    cohort: DataFrame,
    equipment: Sequence[str] | None = None,
    lifts: Sequence[str] = LIFTS,
    metrics: Sequence[str] = METRICS,
    need_bodyweight: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per lifter, lift and metric: ``Name, Sex, lift, metric, value, bodyweight,
    weight_class, equipment`` (+ ``extra`` columns carried through).

    A row exists when the lift's measure is > 0, its equipment is in ``equipment``
    (any when null or empty) and, with ``need_bodyweight``, its bodyweight is > 0.
    ``raw`` values are kilograms, ``wilks`` values the stored score (maybe 0 or
    negative).  Unknown lifts raise ``ValueError``.
    """
    eq = _normalize_equipment(equipment)
    items = []
    for lift in _check_lifts(lifts):
        c = lift_columns(lift)
        keep = F.col(c["measure"]) > 0
        if eq:
            keep = keep & F.col(c["equipment"]).isin(eq)
        if need_bodyweight:
            keep = keep & (F.col(c["bodyweight"]) > 0)
        keep = F.coalesce(keep, F.lit(False))
        for metric in metrics:
            if metric not in METRICS:
                raise ValueError(f"unknown metric {metric!r}; expected raw or wilks")
            value = F.col(c["measure"]) if metric == "raw" else F.col(c["score"])
            items.append(
                F.when(
                    keep,
                    F.struct(
                        F.lit(lift).alias("lift"),
                        F.lit(metric).alias("metric"),
                        value.cast("double").alias("value"),
                        F.col(c["bodyweight"]).alias("bodyweight"),
                        F.col(c["weight_class"]).alias("weight_class"),
                        F.col(c["equipment"]).alias("equipment"),
                    ),
                )
            )
    exploded = cohort.select(
        "Name", "Sex", *extra, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_m")
    )
    return exploded.select("Name", "Sex", *extra, "_m.*")


def scatter_series(slice_df: DataFrame) -> DataFrame:
    """Bodyweight-versus-value points labelled ``Male Lifters``, ``Female Lifters`` or
    ``<Sex> Lifters``; null series for a null sex."""
    series = (
        F.when(F.col("Sex") == "M", F.lit("Male Lifters"))
        .when(F.col("Sex") == "F", F.lit("Female Lifters"))
        .otherwise(F.concat(F.col("Sex"), F.lit(" Lifters")))
    )
    return slice_df.select(
        "Name",
        "Sex",
        "lift",
        "metric",
        series.alias("series"),
        F.col("bodyweight").alias("x"),
        F.col("value").alias("y"),
    )
