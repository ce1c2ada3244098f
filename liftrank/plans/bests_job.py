"""The bests build as a job: quality report, one-shuffle aggregate, snapshot write, marker."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from liftrank.operators.bests import personal_bests, typed_entries
from liftrank.operators.quality import entry_quality
from liftrank.preset import POWERLIFTING, Preset
from liftrank.sources.snapshot import BUCKET_ROWS, MIN_BUCKETS, SnapshotStore, is_missing, new_version, write_csv_backup, write_parquet_zstd


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class BuildResult:
    format: str  # 'parquet' or 'csv': which store was written
    version: str
    path: str
    snapshot: DataFrame  # rows read back from what was written


def build_personal_bests(
    spark: SparkSession,
    entries: DataFrame,
    store_root: str,
    refreshed_at: dt.datetime | None = None,
    preset: Preset = POWERLIFTING,
) -> BuildResult:
    """Build the bests snapshot from raw meet entries and make it current.

    Steps: count entry-quality rules and keep them with the version; reduce the
    entries (typed by column name) to bests; write them as Parquet with zstd
    level 9 into a new version folder, falling back to a CSV backup if that write
    fails; stamp the marker only after the write succeeded; return a scan of what
    was written, so later work reads the snapshot, not the source.
    """
    store = SnapshotStore(spark, store_root)
    refreshed_at = refreshed_at or utc_now()
    version = new_version()
    typed = typed_entries(entries)
    quality = entry_quality(typed)
    try:
        write_parquet_zstd(quality, store.quality_path(version))
    except Exception:
        write_csv_backup(quality, store.quality_path(version) + "-csv")
    buckets = max(MIN_BUCKETS, -(-entries.count() // BUCKET_ROWS))  # there are no more lifters than entries
    fmt, path = store.write(personal_bests(typed, preset=preset, with_row_ids=True), version, buckets)
    store.stamp(version, fmt, path, refreshed_at, buckets)
    marker = store.current()
    return BuildResult(fmt, version, path, store.read(marker))


def whole_days(later: dt.datetime, earlier: dt.datetime) -> int:
    """Whole days elapsed between two times: floor((later - earlier) / 24 h)."""
    return int((later - earlier) // dt.timedelta(days=1))


@dataclass
class RefreshResult:
    status: DataFrame  # one row: rebuilt, marker_before, marker_after
    snapshot: DataFrame  # scan of the current snapshot after the run


def _naive_utc(t: dt.datetime | None) -> dt.datetime | None:
    if t is None or t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def refresh_if_stale(
    spark: SparkSession,
    entries: DataFrame,
    store_root: str,
    now: dt.datetime | None = None,
    interval_days: int = 1,
    preset: Preset = POWERLIFTING,
) -> RefreshResult:
    """Rebuild the snapshot when it or its marker is missing or ``interval_days`` whole
    days old, then stamp the marker with ``now``; otherwise change nothing.

    The state is checked on every call.  A marker whose snapshot cannot be read
    counts as missing.  Running twice with the same ``now`` rebuilds at most once.
    """
    now = _naive_utc(now) or utc_now()
    store = SnapshotStore(spark, store_root)
    marker = store.current()
    before = _naive_utc(marker.refreshed_at) if marker else None
    readable = False
    if marker is not None:
        try:
            store.read(marker).schema  # resolves the files; fails if they are gone
            readable = True
        except AnalysisException as error:
            if not is_missing(error):
                raise
    stale = marker is None or not readable or before is None or whole_days(now, before) >= interval_days
    if stale:
        result = build_personal_bests(spark, entries, store_root, refreshed_at=now, preset=preset)
        after, snapshot = now, result.snapshot
    else:
        after, snapshot = before, store.read(marker)
    status = spark.createDataFrame(
        [(stale, *(t and t.replace(tzinfo=dt.timezone.utc) for t in (before, after)))],
        "rebuilt boolean, marker_before timestamp, marker_after timestamp",
    )
    return RefreshResult(status, snapshot)
