"""Wilks scores: ``lift * numerator / polynomial(bodyweight)`` with per-sex coefficients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftrank.preset import POWERLIFTING, Preset


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _horner(coefficients: tuple[float, ...], w: Column) -> Column:
    # c0 + w*(c1 + w*(c2 + w*(c3 + w*(c4 + w*c5))))
    expr = F.lit(float(coefficients[-1]))
    for c in reversed(coefficients[:-1]):
        expr = F.lit(float(c)) + w * expr
    return expr


def wilks_denominator(sex: Column | str, bodyweight: Column, preset: Preset = POWERLIFTING) -> Column:
    """Wilks polynomial at ``bodyweight``: male coefficients for ``M``, female otherwise."""
    return F.when(_as_col(sex) == "M", _horner(preset.wilks_male, bodyweight)).otherwise(
        _horner(preset.wilks_female, bodyweight)
    )


def wilks_score(
    value: Column | str, bodyweight: Column | str, sex: Column | str, preset: Preset = POWERLIFTING
) -> Column:
    """Score of a table row: 0 unless lift and bodyweight are > 0 (nulls count as 0).

    ``M`` takes the male coefficients and every other value, null included, the
    female ones.  No clamping: beyond the polynomial's zero crossings scores turn
    negative.  A zero denominator gives null instead of an error.
    """
    v = F.coalesce(_as_col(value), F.lit(0.0))
    w = F.coalesce(_as_col(bodyweight), F.lit(0.0))
    score = F.try_divide(v * F.lit(preset.wilks_numerator), wilks_denominator(sex, w, preset))
    return F.when((v > 0) & (w > 0), score).otherwise(F.lit(0.0))


def score_probe(
    value: Column | str, bodyweight: Column | str, sex: Column | str, preset: Preset = POWERLIFTING
) -> Column:
    """Score of one person's typed value: null if any input is null or sex is not M/F.

    Unlike :func:`wilks_score` there is no positivity check.
    """
    v, w, s = _as_col(value), _as_col(bodyweight), _as_col(sex)
    score = F.try_divide(v * F.lit(preset.wilks_numerator), wilks_denominator(s, w, preset))
    return F.when(v.isNotNull() & w.isNotNull() & s.isin("M", "F"), score).otherwise(
        F.lit(None).cast("double")
    )
