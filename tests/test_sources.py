import datetime as dt
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from liftrank.operators.bests import personal_bests, typed_entries
from liftrank.plans.bests_job import build_personal_bests, refresh_if_stale
from liftrank.plans.fallback import load_bests
from liftrank.plans.ingest import ingest_result_archives, read_quarantine
from liftrank.plans.merge import merge_entries
from liftrank.preset import BESTS_COLUMNS
from liftrank.sources.csv_files import scan_csv_typed
from liftrank.sources.snapshot import SnapshotStore, write_csv_backup


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def test_archive_decoding_and_quarantine(spark, tmp_path):
    # made-up archives: extra members, quoting, CRLF line ends, a missing column, a broken file
    good = _zip([
        ("README.txt", "notes"),
        ("results.csv", 'Sex,Name,BodyweightKg,Equipment,TotalKg,Place\r\nM,"Doe, J",  83.5,Raw,500,1\r\nF,"A ""B"" C",,Wraps,,2\r\n'),
        ("other.csv", "Name\nX\n"),
    ])
    upper = _zip([("RESULTS.CSV", "Name\nY\n")])
    broken = good[: len(good) // 2]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("r.csv", "Name,TotalKg\n" + "\n".join(f"N{i},{i}" for i in range(500)))
    damaged = bytearray(buf.getvalue())
    for i in range(60, 90):  # corrupt the compressed bytes, keep the directory intact
        damaged[i] ^= 0xFF
    rows = [
        (1, "a.zip", dt.datetime(2026, 1, 1), good),
        (2, "b.zip", dt.datetime(2026, 1, 2), upper),
        (3, "c.zip", dt.datetime(2026, 1, 3), broken),
        (4, "d.zip", dt.datetime(2026, 1, 4), bytes(damaged)),
    ]
    archives = spark.createDataFrame(rows, "archive_id bigint, file_name string, published_at timestamp, content binary")
    root = str(tmp_path / "ingest")
    out = ingest_result_archives(spark, archives, root).orderBy("line").collect()
    assert [(r.archive_id, r.line, r.Name, r.Sex) for r in out] == [(1, 1, "Doe, J", "M"), (1, 2, 'A "B" C', "F")]
    assert out[0].BodyweightKg == 83.5 and out[0].TotalKg == 500.0 and out[0].Age is None
    assert out[1].BodyweightKg is None and out[1].Equipment == "Wraps"
    q = {r.archive_id: r.reason for r in read_quarantine(spark, root).collect()}
    assert q[2] == "no_csv_member" and q[3].startswith("unreadable") and q[4].startswith("unreadable")
    again = ingest_result_archives(spark, archives, root)
    assert again.count() == 2  # a rerun adds nothing


def _entries(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/meet_entries.parquet")


def test_snapshot_fallbacks(spark, sf0001, tmp_path):
    entries = _entries(spark, sf0001)
    want = personal_bests(typed_entries(entries))
    root = tmp_path / "fb"
    load = lambda store: load_bests(spark, str(root / store), str(root / "csv"), lambda: entries)
    source = lambda df: df.select("source").distinct().collect()[0][0]
    # nothing usable: rebuild, and find the rebuilt snapshot the next time
    got = load("store")
    assert source(got) == "rebuilt" and got.drop("source").exceptAll(want).count() == 0
    again = load("store")
    assert source(again) == "parquet" and again.drop("source").exceptAll(want).count() == 0
    # a CSV backup without the score columns: scores recomputed
    write_csv_backup(want.drop("SquatWilks", "BenchWilks", "DeadliftWilks", "TotalWilks"), str(root / "csv"))
    got = load("store2")
    assert source(got) == "csv"
    a = got.drop("source").select(*BESTS_COLUMNS)
    diff = a.join(want, ["Name", "Sex"]).where(F.abs(a["TotalWilks"] - want["TotalWilks"]) > 1e-9)
    assert diff.count() == 0 and a.count() == want.count()
    # a snapshot with one damaged file is not used
    damaged = sorted(Path(SnapshotStore(spark, str(root / "store")).current().path).rglob("*.parquet"))[-1]
    damaged.write_bytes(b"PAR1" + b"x" * 64)
    assert source(load("store")) == "csv"


def test_parquet_write_failure_falls_back_to_csv(spark, sf0001, tmp_path, monkeypatch):
    import liftrank.sources.snapshot as snapshot

    def failing_write(df, path, *args, **kwargs):
        raise OSError("simulated storage failure")

    monkeypatch.setattr(snapshot, "write_bucketed", failing_write)
    built = build_personal_bests(spark, _entries(spark, sf0001), str(tmp_path / "store"))
    assert built.format == "csv" and "/backup/" in built.path
    want = personal_bests(typed_entries(_entries(spark, sf0001)))
    assert built.snapshot.exceptAll(want).count() == 0 and want.exceptAll(built.snapshot).count() == 0
    assert SnapshotStore(spark, str(tmp_path / "store")).current().format == "csv"


def test_refresh_timing(spark, sf0001, tmp_path):
    entries = _entries(spark, sf0001)
    root = str(tmp_path / "refresh")
    t0 = dt.datetime(2026, 12, 30, 4, 0)
    first = refresh_if_stale(spark, entries, root, now=t0).status.collect()[0]
    assert first.rebuilt and first.marker_before is None and first.marker_after == t0
    again = refresh_if_stale(spark, entries, root, now=t0).status.collect()[0]
    assert not again.rebuilt and again.marker_after == t0
    fresh = refresh_if_stale(spark, entries, root, now=t0 + dt.timedelta(hours=23, minutes=59)).status.collect()[0]
    assert not fresh.rebuilt
    stale = refresh_if_stale(spark, entries, root, now=t0 + dt.timedelta(hours=24)).status.collect()[0]
    assert stale.rebuilt and stale.marker_before == t0
    snap = SnapshotStore(spark, root).read()
    assert snap.exceptAll(personal_bests(typed_entries(entries))).count() == 0


def test_merge_writes_only_touched_buckets(spark, sf0001, tmp_path):
    entries = _entries(spark, sf0001)
    root = str(tmp_path / "merge")
    cutoff = dt.datetime(2024, 1, 1)
    build_personal_bests(spark, entries.where(F.col("loaded_at") <= F.lit(cutoff)), root)
    store = SnapshotStore(spark, root)
    before = set(store.current().folders)
    opened = store.read()
    rows = opened.count()
    late = entries.where(F.col("loaded_at") > F.lit(cutoff)).orderBy("row_id").limit(3)
    merge_entries(spark, root, late)
    after = set(store.current().folders)
    assert 0 < len(after - before) <= 3 and len(before - after) <= 3
    assert opened.count() == rows  # a reader from before the merge still works
    # merging the remaining late rows gives the full build; merging again changes nothing
    merge_entries(spark, root, entries.where(F.col("loaded_at") > F.lit(cutoff)))
    want = personal_bests(typed_entries(entries))
    got = store.read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    merge_entries(spark, root, entries.where(F.col("loaded_at") > F.lit(cutoff)))
    assert store.read().exceptAll(want).count() == 0


def test_merge_stopped_before_its_marker_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    entries = _entries(spark, sf0001)
    root = str(tmp_path / "stopped")
    early = entries.where("row_id % 2 = 0")
    build_personal_bests(spark, early, root)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(SnapshotStore, "stamp", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_entries(spark, root, entries)
    store = SnapshotStore(spark, root)
    assert store.read().exceptAll(personal_bests(typed_entries(early))).count() == 0
    merge_entries(spark, root, entries)
    want = personal_bests(typed_entries(entries))
    assert want.exceptAll(store.read()).count() == 0 == store.read().exceptAll(want).count()


def test_empty_build_reads_as_no_rows_and_can_be_merged_into(spark, sf0001, tmp_path):
    entries = _entries(spark, sf0001)
    root = str(tmp_path / "empty")
    assert build_personal_bests(spark, entries.limit(0), root).snapshot.count() == 0
    merge_entries(spark, root, entries)
    assert personal_bests(typed_entries(entries)).exceptAll(SnapshotStore(spark, root).read()).count() == 0


def test_csv_columns_are_bound_by_name_in_every_file(spark, tmp_path):
    # Made-up exports: another column order, an extra column, a missing one, a quoted line break.
    (tmp_path / "a 1.csv").write_text('row_id,Name,Sex,TotalKg\n1,"A, B",M,500\n')
    (tmp_path / "b.csv").write_text('TotalKg,Extra,Name,row_id\n600,"x\ny",C,2\n,z,D,3\n')
    got = scan_csv_typed(spark, str(tmp_path)).select("row_id", "Name", "Sex", "TotalKg", "Age").orderBy("row_id").collect()
    assert [tuple(r) for r in got] == [(1, "A, B", "M", 500.0, None), (2, "C", None, 600.0, None), (3, "D", None, None, None)]


def test_archive_with_a_very_long_field_is_ingested(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:  # a made-up export
        z.writestr("results.csv", "Name,Division,TotalKg\nA," + "d" * 200_000 + ",500\nB,x,400\n")
    archives = spark.createDataFrame([(1, bytearray(content.getvalue()))], "archive_id long, content binary")
    assert [r.TotalKg for r in ingest_result_archives(spark, archives, str(tmp_path / "in")).orderBy("line").collect()] == [500.0, 400.0]
    assert ingest_result_archives(spark, archives, str(tmp_path / "in")).count() == 2


def test_large_csv_is_split_unless_a_field_has_line_breaks(spark, tmp_path):
    names = [f'N "{i}", Jr' for i in range(2000)]  # made-up lifters
    line = lambda name: '"' + name.replace('"', '""') + '",100'
    for folder, rows in (("plain", names), ("broken", [*names, "Two\nlines"])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "r.csv").write_text("\n".join(["Name,TotalKg", *map(line, rows)]) + "\n")
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "8192")
    try:
        plain, broken = (scan_csv_typed(spark, str(tmp_path / folder)) for folder in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 1 and broken.rdd.getNumPartitions() == 1
        assert sorted(r.Name for r in plain.collect()) == sorted(names)
        assert sorted(r.Name for r in broken.collect()) == sorted([*names, "Two\nlines"])
    finally:
        spark.conf.unset(size)
