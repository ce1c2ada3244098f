import pytest

from liftrank.functions import classify_probe, score_probe, weight_class, wilks_score


def test_wilks_vectors(spark):
    df = spark.createDataFrame(
        [(500.0, 83.0, "M"), (300.0, 63.0, "F"), (500.0, 300.0, "M"), (0.0, 80.0, "M"), (100.0, None, "F")],
        "v double, w double, s string",
    )
    got = [r[0] for r in df.select(wilks_score("v", "w", "s").alias("x")).collect()]
    assert got[:3] == pytest.approx([400.8214, 383.5867, -599.4325], abs=1e-4)
    assert got[3:] == [0.0, 0.0]


def test_score_probe_nulls_and_sex(spark):
    df = spark.createDataFrame(
        [(500.0, 83.0, "M"), (500.0, 83.0, "All"), (500.0, 83.0, "Mx"), (None, 83.0, "M"), (500.0, None, "F"), (-5.0, 80.0, "M")],
        "v double, w double, s string",
    )
    got = [r[0] for r in df.select(score_probe("v", "w", "s").alias("x")).collect()]
    assert got[0] == pytest.approx(400.8214, abs=1e-4)
    assert got[1:5] == [None] * 4
    assert got[5] < 0  # no positivity check for a person's own values


def test_weight_class_rules(spark):
    rows = [
        ("M", 83.0, None, "83kg"),
        ("M", 83.01, 30.0, "93kg"),
        ("M", 50.0, 20.0, "53kg"),
        ("M", 50.0, 23.0, "59kg"),
        ("M", 121.0, None, "120kg+"),
        ("F", 42.5, 19.0, "43kg"),
        ("F", 90.0, None, "84kg+"),
        ("Mx", 70.0, None, None),
        ("m", 70.0, None, None),
        ("M", None, 20.0, None),
        ("M", 0.0, None, None),
        (None, 70.0, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, w double, a double, want string")
    got = df.select(weight_class("s", "w", "a").alias("c"), "want").collect()
    assert [r.c for r in got] == [r.want for r in got]


def test_classify_probe(spark):
    df = spark.createDataFrame(
        [(59.0, "M"), (59.5, "M"), (0.0, "F"), (70.0, "Mx"), (None, "M"), (130.0, "M"), (70.0, "All")],
        "w double, s string",
    )
    got = [r[0] for r in df.select(classify_probe("s", "w")).collect()]
    assert got == ["59kg", "66kg", "47kg", "Unknown", None, "120kg+", "Unknown"]
