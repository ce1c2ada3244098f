"""Column expressions: weight classes, Wilks scores, numeric text cleaning, units."""
from liftrank.functions.weight_class import classify_probe, weight_class
from liftrank.functions.wilks import score_probe, wilks_denominator, wilks_score

__all__ = [
    "classify_probe",
    "weight_class",
    "score_probe",
    "wilks_denominator",
    "wilks_score",
]
