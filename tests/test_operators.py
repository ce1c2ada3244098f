import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftrank.operators.histogram import histogram
from liftrank.operators.ranking import band_count_at_or_below, count_at_or_below
from liftrank.operators.sampling import sample_exact, sample_stratified
from liftrank.operators.trend import trend_fit, trend_line_points


def test_histogram_edges_and_bins(spark):
    df = spark.createDataFrame([("a", "M", v) for v in (100.0, 190.0, 300.0)], "lift string, Sex string, value double")
    rows = histogram(df, keys=["lift"]).orderBy("bin").collect()
    assert [r.bin for r in rows] == [0, 22, 49]
    assert rows[0].bin_lo == pytest.approx(96.0)
    assert rows[0].bin_hi - rows[0].bin_lo == pytest.approx(4.16)
    same = histogram(spark.createDataFrame([("a", "M", 5.0), ("a", "M", 5.0)], "lift string, Sex string, value double"), keys=["lift"]).collect()
    # lo = 4.98, width = 0.0008: the value 5 falls in bin 25, which starts at 5.0
    assert len(same) == 1 and same[0].bin == 25 and same[0].n == 2
    assert same[0].bin_lo == pytest.approx(4.98 + 25 * 0.0008) and same[0].bin_hi - same[0].bin_lo == pytest.approx(0.0008)
    zero = histogram(spark.createDataFrame([("a", "F", 0.0), ("a", "F", 100.0)], "lift string, Sex string, value double"), keys=["lift"])
    r = zero.orderBy("bin").collect()
    assert r[0].bin_lo == 0.0 and r[-1].bin == 49 and (r[0].bin_hi - r[0].bin_lo) == pytest.approx(2.04)


def test_histogram_drops_values_below_lo_and_keeps_null_sex(spark):
    df = spark.createDataFrame([("a", None, -50.0), ("a", None, 10.0), ("a", "M", 20.0)], "lift string, Sex string, value double")
    rows = histogram(df, keys=["lift"]).collect()
    assert sum(r.n for r in rows) == 2  # -50 lies below lo = 0
    assert {r.sex for r in rows} == {None, "M"}


def test_trend_fit_and_points(spark):
    rows = [("squat", "raw", "M", float(x), 2 * x + 10.0) for x in range(60, 110, 5)]
    df = spark.createDataFrame(rows, "lift string, metric string, Sex string, bodyweight double, value double")
    fit = trend_fit(df).collect()
    assert len(fit) == 1 and fit[0].slope == pytest.approx(2) and fit[0].intercept == pytest.approx(10) and fit[0].n == 10
    pts = trend_line_points(trend_fit(df)).orderBy("i").collect()
    assert len(pts) == 100 and pts[0].x == 60 and pts[-1].x == pytest.approx(105) and pts[-1].y_hat == pytest.approx(220)
    assert trend_fit(df.limit(9)).count() == 0
    flat = spark.createDataFrame([("squat", "raw", "F", 70.0, float(v)) for v in range(12)], df.schema)
    assert trend_fit(flat).count() == 0  # constant bodyweight: no line
    assert trend_fit(df.withColumn("Sex", F.lit("Mx"))).count() == 0


def test_percentile_vector(spark):
    pts = spark.createDataFrame([("g", v) for v in (100.0, 150.0, 150.0, 200.0)], "g string, value double")
    qs = spark.createDataFrame([("g", v) for v in (99.0, 150.0, 200.0)], "g string, value double")
    got = {r.value: r.cnt for r in count_at_or_below(pts, qs, ["g"], "value", buckets=2).collect()}
    assert got == {99.0: 0, 150.0: 3, 200.0: 4}


def test_peer_vector(spark):
    pts = spark.createDataFrame([("g", 74.5, 90.0), ("g", 75.0, 100.0), ("g", 85.0, 200.0), ("g", 85.5, 90.0)], "g string, bw double, value double")
    qs = spark.createDataFrame([("g", 80.0, 150.0)], "g string, bw double, value double")
    r = band_count_at_or_below(pts, qs, ["g"], "bw", "value", 5.0).collect()[0]
    assert (r.band_n, r.band_n_le) == (2, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_counts_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # made-up points: a hot value, ties, null groups and null values
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([50.0, 50.0, 50.0, None, rnd.randint(0, 40) * 2.5]), float(rnd.randint(60, 120))) for _ in range(400)]
    pts = spark.createDataFrame(rows, "g string, value double, bw double")
    got = {(r.g, r.value): r.cnt for r in count_at_or_below(pts, pts, ["g"], "value", buckets=5).collect()}
    for (g, v), c in got.items():
        assert c == sum(1 for (h, w, _) in rows if h == g and w is not None and w <= v)
    got_lt = {(r.g, r.value): r.cnt for r in count_at_or_below(pts, pts, ["g"], "value", strict=True, buckets=3).collect()}
    for (g, v), c in got_lt.items():
        assert c == sum(1 for (h, w, _) in rows if h == g and w is not None and w < v)
    band = band_count_at_or_below(pts, pts, ["g"], "bw", "value", 5.0, buckets=4).collect()
    for r in band:
        # points without a value are ignored; a query without a value gets only the band size
        peers = [w for (h, w, b) in rows if h == r.g and w is not None and r.bw - 5 <= b <= r.bw + 5]
        assert r.band_n == len(peers)
        assert r.band_n_le == (None if r.value is None else sum(1 for w in peers if w <= r.value))


def _quota_rows(spark, sizes):
    rows = []
    for sex, c in sizes:
        rows += [(f"{sex}{i}", sex, "total", "raw", float(i)) for i in range(c)]
    return spark.createDataFrame(rows, "Name string, Sex string, lift string, metric string, value double")


@pytest.mark.parametrize(
    "sizes,want",
    [
        ([("M", 70), ("F", 29), ("Mx", 1)], {"M": 7, "F": 2, "Mx": 1}),
        ([("M", 55), ("F", 45)], {"M": 5, "F": 4}),
        ([("M", 98), ("F", 1), ("Mx", 1)], {"M": 9, "F": 1, "Mx": 1}),
        ([("M", 80), (None, 20)], {"M": 8, None: 2}),
        ([("M", 6), ("F", 3)], {"M": 6, "F": 3}),
    ],
)
def test_stratified_quotas(spark, sizes, want):
    df = _quota_rows(spark, sizes)
    got = sample_stratified(df, ["Name", "Sex"], 10, seed=3).groupBy("Sex").count().collect()
    assert {r.Sex: r["count"] for r in got} == want


def test_samples_are_exact_distinct_and_partition_independent(spark):
    df = _quota_rows(spark, [("M", 5000), ("F", 3000)])
    a = sample_exact(df, ["Name", "Sex"], 1234, seed=9)
    b = sample_exact(df.repartition(17), ["Name", "Sex"], 1234, seed=9)
    assert a.count() == 1234 and a.distinct().count() == 1234
    assert a.exceptAll(b).count() == 0
    c = sample_exact(df, ["Name", "Sex"], 1234, seed=10)
    assert c.exceptAll(a).count() > 0
    assert sample_exact(df, ["Name", "Sex"], 10_000).count() == 8000
