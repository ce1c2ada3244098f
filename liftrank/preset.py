"""Constants of the powerlifting comparison, gathered in one frozen preset.

Operators take a :class:`Preset` so that a deployment can change the score
coefficients, class limits or band width without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lifts in report order, with the bests columns that belong to each one.
LIFTS = ("squat", "bench", "deadlift", "total")
LIFT_PREFIX = {"squat": "Squat", "bench": "Bench", "deadlift": "Deadlift", "total": "Total"}
MEASURE = {
    "squat": "Best3SquatKg",
    "bench": "Best3BenchKg",
    "deadlift": "Best3DeadliftKg",
    "total": "TotalKg",
}
METRICS = ("raw", "wilks")


def lift_columns(lift: str) -> dict[str, str]:
    """Column names of one lift in the bests table; unknown lifts raise ``ValueError``."""
    if lift not in MEASURE:
        raise ValueError(f"unknown lift {lift!r}; expected one of {', '.join(LIFTS)}")
    p = LIFT_PREFIX[lift]
    return {
        "measure": MEASURE[lift],
        "equipment": f"{p}Equipment",
        "bodyweight": f"{p}BodyweightKg",
        "weight_class": f"{p}WeightClassKg",
        "score": f"{p}Wilks",
    }


# Column order of the bests table: Name, Sex, then five columns per lift.
BESTS_COLUMNS = ["Name", "Sex"] + [
    c
    for lift in LIFTS
    for c in (
        MEASURE[lift],
        f"{LIFT_PREFIX[lift]}Equipment",
        f"{LIFT_PREFIX[lift]}BodyweightKg",
        f"{LIFT_PREFIX[lift]}WeightClassKg",
        f"{LIFT_PREFIX[lift]}Wilks",
    )
]

BESTS_SCHEMA = ", ".join(
    f"{c} {'string' if c in ('Name', 'Sex') or c.endswith(('Equipment', 'WeightClassKg')) else 'double'}"
    for c in BESTS_COLUMNS
)

# Columns of a meet entry that the jobs use, with their types.
ENTRY_TEXT_COLUMNS = ("Name", "Sex", "Equipment")
ENTRY_NUMBER_COLUMNS = (
    "Age",
    "BodyweightKg",
    "Best3SquatKg",
    "Best3BenchKg",
    "Best3DeadliftKg",
    "TotalKg",
)


@dataclass(frozen=True)
class Preset:
    """Parameters of the comparison: Wilks coefficients, class limits, units, bands."""

    # Wilks coefficients c0..c5 of the 2020 revision, men and women.
    wilks_male: tuple[float, ...] = (
        47.46178854,
        8.472061379,
        0.07369410346,
        -0.001395833811,
        7.07665973070743e-06,
        -1.20804336482315e-08,
    )
    wilks_female: tuple[float, ...] = (
        -125.4255398,
        13.71219419,
        -0.03307250631,
        -0.001050400051,
        9.38773881462799e-06,
        -2.3334613884954e-08,
    )
    wilks_numerator: float = 600.0
    # Upper class limits in kg; above the last limit the class is "<last>kg+".
    male_limits: tuple[float, ...] = (59, 66, 74, 83, 93, 105, 120)
    female_limits: tuple[float, ...] = (47, 52, 57, 63, 69, 76, 84)
    # Junior class: limit for lifters with 0 < age < junior_age.
    male_junior_limit: float = 53
    female_junior_limit: float = 43
    junior_age: float = 23
    # Pounds per kilogram.
    lb_per_kg: float = 2.20462
    # Half-width of the peer bodyweight band, in kg.
    peer_band_kg: float = 5.0
    histogram_bins: int = 50
    trend_min_rows: int = 10
    trend_points: int = 100
    sample_size: int = 10_000
    equipment_values: tuple[str, ...] = field(
        default=("Raw", "Wraps", "Single-ply", "Multi-ply", "Unlimited", "Straps")
    )


POWERLIFTING = Preset()
