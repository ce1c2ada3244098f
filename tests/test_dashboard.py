"""The dashboard's rows against the reports they gather, and probes that find no lifters at all."""

from collections import defaultdict

from pyspark.sql import functions as F

from liftrank.operators.ranking import release_cached
from liftrank.plans import jobs, reports


def test_dashboard_gathers_all_reports(spark, sf0001):
    board = jobs.probe_dashboard_job(spark, sf0001).collect()
    bests, probes = jobs.bests_of(spark, sf0001), jobs.probes_of(spark, sf0001)
    assert len(board) == len({(r.probe_id, r.lift, r.metric) for r in board}) == 8 * probes.count()
    standing = {(r.probe_id, r.lift, r.metric): r for r in reports.comparison_report(bests, probes).collect()}
    text = {r.probe_id: r.text for r in reports.cohort_summary(bests, probes, jobs.dt.datetime(2026, 12, 31)).collect()}
    asked = {r.probe_id: r for r in probes.collect()}
    panels = {"histogram": defaultdict(list), "trends": defaultdict(list)}
    for name, rows in (("histogram", reports.probe_histograms(bests, probes)), ("trends", reports.probe_trends(bests, probes))):
        for r in rows.collect():
            panels[name][r.probe_id, r.lift, r.metric].append(tuple(r)[3:])
    for r in board:
        key = (r.probe_id, r.lift, r.metric)
        s, probe = standing[key], asked[r.probe_id]
        assert (r.text, r.value, r.n, r.percentile, r.peer_n, r.peer_percentile) == (text[r.probe_id], s.value, s.n, s.percentile, s.peer_n, s.peer_percentile)
        scored = r.metric == "raw" or (probe.bodyweight is not None and probe.sex != "All")
        for name, shown in (("histogram", scored), ("trends", scored and probe.bodyweight is not None)):
            want = sorted(panels[name][key], key=lambda p: (p[0] is not None, p[0] or "", p[1])) if shown else None
            got = r[name] if r[name] is None else [tuple(x) for x in r[name]]
            assert (got is None) == (want is None) and len(got or []) == len(want or [])
            for a, b in zip(got or [], want or []):
                assert a[:2] == b[:2] and all(abs(p - q) <= 1e-6 * max(1, abs(q)) for p, q in zip(a[2:], b[2:]))
    release_cached()


def test_probes_without_any_lifter_keep_their_rows(spark, sf0001):
    bests, probes = jobs.bests_of(spark, sf0001).limit(0), jobs.probes_of(spark, sf0001)
    found = reports.comparison_report(bests, probes)
    assert found.count() == 8 * probes.count() and found.where("n <> 0 or percentile is not null").count() == 0
    board = reports.probe_dashboard(bests, probes)
    assert board.count() == 8 * probes.count() and board.where(F.size("histogram") > 0).count() == 0
    release_cached()


def test_reports_store_their_other_tables(spark, sf0001, tmp_path):
    jobs.comparison_report_job(spark, sf0001, f"{tmp_path}/c")
    jobs.relationship_report_job(spark, sf0001, f"{tmp_path}/r")
    rows = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("c/status", "c/histograms", "c/trends", "r/points", "r/trend_lines")}
    assert rows["c/status"].count() == jobs.probes_of(spark, sf0001).count()
    assert rows["c/histograms"].columns == ["probe_id", *reports.HIST_COLUMNS] and rows["c/trends"].columns == ["probe_id", *reports.TREND_COLUMNS]
    assert rows["r/trend_lines"].count() % 100 == 0 < rows["r/trend_lines"].count()
    assert {"series", "x", "y"} <= set(rows["r/points"].columns) and all(df.count() for df in rows.values())
    release_cached()
