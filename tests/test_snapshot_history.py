"""The snapshot store over time: order of versions, merges into a backup, damaged snapshots, and the version log."""

import datetime as dt

from pyspark.sql import functions as F

from liftrank.operators.bests import personal_bests, typed_entries
from liftrank.plans.bests_job import build_personal_bests
from liftrank.plans.fallback import load_bests
from liftrank.plans.merge import merge_entries
from liftrank.plans.versions import RUN_TIMES, upkeep_runs, version_log
from liftrank.sources import snapshot
from liftrank.sources.snapshot import SnapshotStore, new_version, write_bucketed


def _entries(spark, folder):
    return spark.read.parquet(f"{folder}/meet_entries.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_merge_after_a_marker_with_a_later_time_counts(spark, sf0001, tmp_store):
    entries = _entries(spark, sf0001)
    build_personal_bests(spark, entries.where("row_id % 2 = 0"), tmp_store, refreshed_at=dt.datetime(2090, 1, 1))
    merge_entries(spark, tmp_store, entries.where("row_id % 2 = 1"))
    assert _same(SnapshotStore(spark, tmp_store).read(), personal_bests(typed_entries(entries)))


def test_a_merge_into_a_csv_backup_keeps_lifters_without_a_sex(spark, sf0001, tmp_store, monkeypatch):
    entries = _entries(spark, sf0001).withColumn("Sex", F.when(F.col("row_id") % 5 > 0, F.col("Sex")))
    with monkeypatch.context() as m:
        m.setattr(snapshot, "write_bucketed", lambda *a, **k: 1 / 0)
        assert build_personal_bests(spark, entries.where("row_id % 2 = 0"), tmp_store).format == "csv"
    merge_entries(spark, tmp_store, entries.where("row_id % 2 = 1"))
    stored = SnapshotStore(spark, tmp_store).read()
    assert stored.where("Sex is null").count() > 0
    assert _same(stored, personal_bests(typed_entries(entries)))


def test_a_snapshot_without_a_column_is_not_used(spark, sf0001, tmp_store, tmp_path):
    bests = personal_bests(typed_entries(_entries(spark, sf0001)), with_row_ids=True)
    store, version = SnapshotStore(spark, tmp_store), new_version()
    write_bucketed(bests.drop("TotalWilks"), store.version_path(version))
    store.stamp(version, "parquet", store.version_path(version), dt.datetime(2026, 1, 1), snapshot.MIN_BUCKETS)
    loaded = load_bests(spark, tmp_store, str(tmp_path / "no-backup"), lambda: _entries(spark, sf0001))
    assert [r.source for r in loaded.select("source").distinct().collect()] == ["rebuilt"]
    assert loaded.where("TotalWilks is null").count() == 0


def test_version_log(spark, sf0001, tmp_store):
    entries = _entries(spark, sf0001)
    log = version_log(upkeep_runs(spark, entries, tmp_store)).orderBy("version").collect()
    assert [(r.version, r.kind, r.format) for r in log] == [(k + 1, "merge" if k else "refresh", "parquet") for k in range(5)]
    for row, time in zip(log, RUN_TIMES):
        known = personal_bests(typed_entries(entries.where(F.col("loaded_at") <= F.lit(f"{time}"))))
        assert row.lifters == known.count()
    # A second pass over the same runs adds no version, and the first version still reads as it was.
    store = upkeep_runs(spark, entries, tmp_store)
    assert len(store.markers()) == 5
    first = personal_bests(typed_entries(entries.where(F.col("loaded_at") <= F.lit(f"{RUN_TIMES[0]}"))))
    assert _same(store.read(store.markers()[0]), first)


def test_runs_without_new_entries_store_a_version(spark, sf0001, tmp_store):
    none = _entries(spark, sf0001).limit(0)
    log = version_log(upkeep_runs(spark, none, tmp_store, RUN_TIMES[:2])).collect()
    assert sorted((r.version, r.kind, r.lifters) for r in log) == [(1, "refresh", 0), (2, "merge", 0)]


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 8).selectExpr("concat('Lifter ', id) AS Name", "'F' AS Sex", "id AS SquatRowId")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        write_bucketed(rows, str(tmp_path / "bests"), buckets=1)
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "bests" / "bucket=0").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "bests")).drop("bucket").exceptAll(rows).isEmpty()
    assert spark.read.parquet(str(tmp_path / "bests")).count() == 20_000
