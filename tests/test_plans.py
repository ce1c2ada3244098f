"""Physical-plan checks: pushdown, pruning, and no Python on the table paths."""

from liftrank.operators.bests import personal_bests, typed_entries
from liftrank.operators.cohort import filter_cohort
from liftrank.plans import jobs, reports
from liftrank.sources.archives import decode_archives
from liftrank.sources.snapshot import write_bucketed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filters_reach_the_parquet_scan(spark, sf0001, tmp_path):
    bests = personal_bests(typed_entries(spark.read.parquet(f"{sf0001}/meet_entries.parquet")))
    path = str(tmp_path / "snap")
    write_bucketed(bests, path)
    cohort = filter_cohort(spark.read.parquet(path), "F", ["Raw", "Wraps"], "63kg")
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # show the whole filter list
    try:
        plan = _plan(cohort)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0].split(", ReadSchema")[0]
    assert "EqualTo(Sex,F)" in pushed
    assert "In(SquatEquipment" in pushed or "SquatEquipment" in pushed
    assert "63kg" in pushed


def test_bests_scan_reads_only_needed_columns(spark, sf0001):
    bests = personal_bests(typed_entries(spark.read.parquet(f"{sf0001}/meet_entries.parquet")))
    plan = _plan(bests)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("Division", "Place", "Federation", "MeetName", "WeightClassKg", "loaded_at", "Event"):
        assert unused not in schema


def test_no_python_on_table_paths(spark, sf0001):
    bests = jobs.bests_of(spark, sf0001)
    for df in (
        bests,
        reports.standing_all_lifters(bests),
        reports.distribution_report(bests),
        reports.relationship_report(bests),
        reports.cohort_histograms_all(bests),
    ):
        plan = _plan(df)
        for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow"):
            assert node not in plan
    archives = spark.read.parquet(f"{sf0001}/result_archives.parquet")
    assert "MapInArrow" in _plan(decode_archives(archives))


def test_positive_measure_filter_reaches_the_scan(spark, sf0001):
    bests = personal_bests(typed_entries(spark.read.parquet(f"{sf0001}/meet_entries.parquet")))
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # show the whole filter list
    try:
        plan = _plan(bests)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "Or(" in pushed and "GreaterThan(Best3SquatKg,0.0)" in pushed


def test_trend_residuals_join_lines_by_filter_not_by_probe(spark, sf0001):
    plan = _plan(reports.probe_trend_residual(jobs.bests_of(spark, sf0001), jobs.probes_of(spark, sf0001)))
    assert "Join [filter_id" in plan and "Join [probe_id" not in plan
