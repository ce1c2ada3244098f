import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from liftrank.operators.ranking import release_cached
from liftrank.operators.sampling import sample_stratified, sample_unions
from liftrank.plans import jobs, reports
from liftrank.preset import Preset


def test_approx_standing_bounds(spark, sf001):
    bests = jobs.bests_of(spark, sf001)
    exact = reports.standing_all_lifters(bests)
    approx = reports.approx_standing_all_lifters(bests)
    a, e = approx.alias("a"), exact.alias("e")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in ("Name", "Sex", "lift", "metric")]
    j = a.join(e, on)
    assert j.count() == exact.count() == approx.count()
    worst = j.agg(F.max(F.abs(F.col("a.percentile") - F.col("e.percentile")))).collect()[0][0]
    assert worst <= 1.0
    assert j.where(F.col("a.n") != F.col("e.n")).count() == 0
    top = Window.partitionBy("lift", "metric", "Sex")
    tops = approx.withColumn("mx", F.max("value").over(top)).where(F.col("value") == F.col("mx"))
    assert tops.where(F.col("percentile") != 100.0).count() == 0
    order = Window.partitionBy("lift", "metric", "Sex").orderBy("value")
    prev = approx.withColumn("prev", F.lag("percentile").over(order)).where(F.col("prev") > F.col("percentile"))
    assert prev.count() == 0
    release_cached()


def test_sampled_percentiles_equal_exact_below_cap(spark, sf001):
    bests = jobs.bests_of(spark, sf001)
    probes = jobs.probes_of(spark, sf001)
    exact = reports.comparison_report(bests, probes).select("probe_id", "lift", "metric", "value", "n", "n_le", "percentile")
    sampled = reports.sampled_probe_percentiles(bests, probes)
    assert exact.where("n > 10000").count() == 0  # every slice at this size is below the cap
    assert sampled.exceptAll(exact).count() == 0 and exact.exceptAll(sampled).count() == 0
    release_cached()


def test_sampled_histograms_equal_exact_below_cap(spark, sf001):
    bests = jobs.bests_of(spark, sf001)
    exact = reports.distribution_report(bests)
    sampled = reports.sampled_distribution_report(bests)
    assert sampled.exceptAll(exact).count() == 0 and exact.exceptAll(sampled).count() == 0


def test_relationship_sample_cap_and_labels(spark, sf001):
    bests = jobs.bests_of(spark, sf001)
    pts = reports.relationship_sample(bests, preset=Preset(sample_size=300))
    sizes = {(r.lift, r.metric): r["count"] for r in pts.groupBy("lift", "metric").count().collect()}
    full = {(r.lift, r.metric): r["count"] for r in reports.scatter_points(bests).groupBy("lift", "metric").count().collect()}
    sexes = bests.select("Sex").distinct().count()
    for k, n in sizes.items():
        # quotas are floored per sex with at least one row each, so a slice may exceed the cap by
        # at most the number of sexes
        assert n <= 300 + sexes and n <= full[k]
    labels = {r.series for r in pts.select("series").distinct().collect()}
    assert labels <= {"Male Lifters", "Female Lifters", "Mx Lifters", None}


def test_slices_that_share_rows_are_sampled_like_separate_ones(spark):
    rows = spark.range(3000).selectExpr(
        "concat('n', id) as Name", "if(id % 3 = 0, 'F', if(id % 50 = 1, null, 'M')) as Sex", "id % 4 as cell", "cast(id % 700 as double) as value"
    )
    members = spark.createDataFrame([("a", 0), ("a", 1), ("b", 1), ("c", 0), ("c", 1), ("c", 2), ("c", 3), ("d", 9)], "u string, cell bigint")
    sample, slices = sample_unions(rows, members, "u", ["cell"], ["Name", "Sex"], 800, seed=5)
    got = sample.join(slices, "slice").select("u", "value")
    want = sample_stratified(rows.join(members, "cell"), ["Name", "Sex"], 800, seed=5, slices=["u"]).select("u", "value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {(r.u, r.n) for r in slices.collect()} == {(r.u, r["count"]) for r in want.groupBy("u").count().collect()}
    release_cached()


def test_lifters_prepared_once_serve_several_reports(spark, sf0001):
    bests, probes = jobs.bests_of(spark, sf0001), jobs.probes_of(spark, sf0001)
    whole, lifters = reports.comparison_report(bests, probes), reports.ranked_lifters(bests)
    parts = [reports.comparison_report(lifters, probes.where(F.col("probe_id") % 2 == k)) for k in (0, 1)]
    both = parts[0].unionByName(parts[1])
    assert both.count() == whole.count() and both.exceptAll(whole).count() == 0
    release_cached()
