"""Incremental upkeep of the bests snapshot: merge new entries without a full rebuild.

The stored snapshot keeps, per lift, the winning entry's ``row_id``.  A batch of
new entries is reduced to its own bests (one shuffle, like the full build) and
combined with the stored rows lift by lift: the larger measure wins, a tie goes
to the lower ``row_id``, and the winner's context and score come along.  Taking
a maximum is idempotent, so replaying a batch changes nothing, and the result
equals a full rebuild over all entries read so far.

Only the snapshot buckets holding a lifter of the batch are read, and their merged
rows go to a new version folder; the marker written after that names those folders
and the untouched ones.  A small batch costs a few buckets, not the whole snapshot,
and a merge stopped before its marker leaves the snapshot as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.operators.bests import LIFTER_KEY, personal_bests, typed_entries
from liftrank.plans.bests_job import build_personal_bests, utc_now
from liftrank.preset import BESTS_COLUMNS, LIFT_PREFIX, LIFTS, MEASURE, POWERLIFTING, Preset
from liftrank.sources.snapshot import MIN_BUCKETS, SnapshotStore, is_missing, lifter_bucket, new_version, write_bucketed

PROGRESS_SCHEMA = "version string, high_water timestamp"


def _lift_struct(df: DataFrame, lift: str) -> Column:
    p = LIFT_PREFIX[lift]
    m = df[MEASURE[lift]]
    return F.when(
        m > 0,
        F.struct(
            m.alias("v"),
            (-df[f"{p}RowId"]).alias("neg_row_id"),
            df[f"{p}Equipment"].alias("eq"),
            df[f"{p}BodyweightKg"].alias("bw"),
            df[f"{p}WeightClassKg"].alias("cls"),
            df[f"{p}Wilks"].alias("score"),
        ),
    )


def combine_bests(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Lift-by-lift maximum of two bests tables that carry ``<Lift>RowId`` columns.

    Lifters only in ``stored`` pass through unchanged; lifters only in ``batch`` are
    inserted.
    """
    s, b = stored.alias("s"), batch.alias("b")
    cond = F.lit(True)
    for k in LIFTER_KEY:
        cond = cond & s[k].eqNullSafe(b[k])
    j = s.join(b, cond, "full")
    present = F.col("s.Name").isNotNull()
    out = [F.when(present, s[k]).otherwise(b[k]).alias(k) for k in LIFTER_KEY]
    for lift in LIFTS:
        p = LIFT_PREFIX[lift]
        best = F.greatest(_lift_struct(s, lift), _lift_struct(b, lift))
        out += [
            F.coalesce(best["v"], F.lit(0.0)).alias(MEASURE[lift]),
            best["eq"].alias(f"{p}Equipment"),
            best["bw"].alias(f"{p}BodyweightKg"),
            best["cls"].alias(f"{p}WeightClassKg"),
            F.when(best.isNull(), 0.0).otherwise(best["score"]).alias(f"{p}Wilks"),
        ]
    out += [(-F.greatest(_lift_struct(s, lift), _lift_struct(b, lift))["neg_row_id"]).alias(f"{LIFT_PREFIX[lift]}RowId") for lift in LIFTS]
    return j.select(*out)


def merge_entries(
    spark: SparkSession, store_root: str, entries: DataFrame, refreshed_at: dt.datetime | None = None, preset: Preset = POWERLIFTING
) -> str:
    """Merge new raw entries into the current snapshot (or build it if there is none).

    Writes a new version and stamps the marker after the write; returns the version.  Entries
    that hold no best give a version with the same rows.
    """
    store = SnapshotStore(spark, store_root)
    refreshed_at = refreshed_at or utc_now()
    if store.current() is None:
        return build_personal_bests(spark, entries, store_root, refreshed_at, preset).version
    batch = personal_bests(typed_entries(entries), preset=preset, with_row_ids=True).persist(StorageLevel.MEMORY_AND_DISK)
    rewrite_lifters(store, batch, lambda stored: combine_bests(stored, batch), refreshed_at, "merge")
    batch.unpersist()
    return store.current().version


def rewrite_lifters(
    store: SnapshotStore, lifters: DataFrame, change: Callable[[DataFrame], DataFrame], refreshed_at: dt.datetime, kind: str
) -> None:
    """Store a new version in which ``change`` has been applied to the buckets that hold ``lifters (Name, Sex)``.

    The other buckets are taken over as they are.  A CSV backup has no buckets and is changed as a whole.
    """
    marker, version = store.current(), new_version()
    if marker.format != "parquet":
        fmt, path = store.write(change(store.read_with_row_ids(marker)), version)
        store.stamp(version, fmt, path, refreshed_at, MIN_BUCKETS, kind=kind)
        return
    touched = {r[0] for r in lifters.select(lifter_bucket(marker.buckets)).distinct().collect()}  # at most one for each bucket
    hit = [f for f in marker.folders if int(f.rpartition("=")[2]) in touched]
    path = store.version_path(version)
    if touched:
        write_bucketed(change(store.read_stored(hit)), path, marker.buckets)
    store.stamp(version, "parquet", path, refreshed_at, marker.buckets, kept=[f for f in marker.folders if f not in hit], kind=kind)


def withdraw_entries(
    spark: SparkSession, store_root: str, entries: DataFrame, withdrawn: Column, refreshed_at: dt.datetime | None = None, preset: Preset = POWERLIFTING
) -> DataFrame:
    """Take the entries for which ``withdrawn`` holds out of the stored bests; returns the snapshot after that.

    ``entries`` are all those that the snapshot was built from.  Only lifters with a withdrawn entry are
    reduced anew, from their other entries; one without any best left disappears.  Doing it again changes
    nothing, but adds a version.
    """
    store = SnapshotStore(spark, store_root)
    gone = F.coalesce(withdrawn, F.lit(False))
    lifters = entries.where(gone).select(*LIFTER_KEY).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    concerned = lambda df, how: df.join(lifters, [df[k].eqNullSafe(lifters[k]) for k in LIFTER_KEY], how)
    left = personal_bests(typed_entries(concerned(entries.where(~gone), "left_semi")), preset=preset, with_row_ids=True)
    rewrite_lifters(store, lifters, lambda stored: concerned(stored, "left_anti").unionByName(left), refreshed_at or utc_now(), "withdrawal")
    lifters.unpersist()
    return store.read()


def high_water(store: SnapshotStore) -> dt.datetime | None:
    try:
        rows = store.spark.read.schema(PROGRESS_SCHEMA).json(store.progress_path).agg(F.max("high_water")).collect()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    return rows[0][0] if rows else None


def record_high_water(store: SnapshotStore, version: str, mark: dt.datetime) -> None:
    store.spark.createDataFrame([(version, mark)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(store.progress_path)


def merge_late_entries(
    spark: SparkSession,
    entries: DataFrame,
    store_root: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 1),
    preset: Preset = POWERLIFTING,
) -> DataFrame:
    """Keep a snapshot current from ``loaded_at``: build the base from rows loaded up to
    ``cutoff`` (first run), then merge rows loaded after the recorded high-water mark
    and record the new mark.  A rerun over the same rows changes nothing."""
    store = SnapshotStore(spark, store_root)
    mark = high_water(store)
    if store.current() is None or mark is None:
        base = entries.where(F.col("loaded_at") <= F.lit(cutoff))
        version = build_personal_bests(spark, base, store_root, preset=preset).version
        mark = base.agg(F.max("loaded_at")).collect()[0][0] or cutoff
        record_high_water(store, version, mark)
    new = entries.where(F.col("loaded_at") > F.lit(mark))
    newest = new.agg(F.max("loaded_at")).collect()[0][0]
    if newest is not None:
        version = merge_entries(spark, store_root, new, preset=preset)
        record_high_water(store, version, newest)
    return store.read().select(*BESTS_COLUMNS)
