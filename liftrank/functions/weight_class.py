"""Weight-class labels as flat ``CASE WHEN`` expressions (no UDF, fully code-generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftrank.preset import POWERLIFTING, Preset


def _label(limit: float) -> str:
    return f"{int(limit)}kg" if float(limit).is_integer() else f"{limit}kg"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight_class(
    sex: Column | str,
    bodyweight: Column | str,
    age: Column | str | None = None,
    preset: Preset = POWERLIFTING,
) -> Column:
    """Class of a competition entry from its sex, bodyweight and (optionally) age.

    Missing bodyweight and age count as 0.  Classes are closed above: a bodyweight
    equal to a limit belongs to that limit's class.  Lifters with ``0 < age <
    junior_age`` and a bodyweight up to the junior limit get the junior class.
    Sexes other than exactly ``M`` or ``F``, and bodyweights <= 0, give null.
    """
    sex, bw = _as_col(sex), F.coalesce(_as_col(bodyweight), F.lit(0.0))
    junior = None
    if age is not None:
        a = F.coalesce(_as_col(age), F.lit(0.0))
        junior = (a > 0) & (a < preset.junior_age)

    def chain(limits: tuple[float, ...], junior_limit: float) -> Column:
        expr = None
        if junior is not None:
            expr = F.when(junior & (bw <= junior_limit), F.lit(_label(junior_limit)))
        for lim in limits:
            cond = bw <= lim
            expr = F.when(cond, F.lit(_label(lim))) if expr is None else expr.when(cond, F.lit(_label(lim)))
        return expr.otherwise(F.lit(_label(limits[-1]) + "+"))

    return (
        F.when(bw <= 0, F.lit(None).cast("string"))
        .when(sex == "M", chain(preset.male_limits, preset.male_junior_limit))
        .when(sex == "F", chain(preset.female_limits, preset.female_junior_limit))
        .otherwise(F.lit(None).cast("string"))
    )


def classify_probe(sex: Column | str, bodyweight: Column | str, preset: Preset = POWERLIFTING) -> Column:
    """Class a person's own bodyweight falls in, as shown on the comparison form.

    The first limit >= bodyweight (no lower bound, no junior rule); above the last
    limit ``<last>kg+``.  ``Unknown`` for sexes other than ``M``/``F``; null when the
    bodyweight is null.
    """
    sex, bw = _as_col(sex), _as_col(bodyweight)

    def chain(limits: tuple[float, ...]) -> Column:
        expr = None
        for lim in limits:
            cond = bw <= lim
            expr = F.when(cond, F.lit(_label(lim))) if expr is None else expr.when(cond, F.lit(_label(lim)))
        return expr.otherwise(F.lit(_label(limits[-1]) + "+"))

    return (
        F.when(bw.isNull(), F.lit(None).cast("string"))
        .when(sex == "M", chain(preset.male_limits))
        .when(sex == "F", chain(preset.female_limits))
        .otherwise(F.lit("Unknown"))
    )
