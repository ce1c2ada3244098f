"""The history of the stored bests: scheduled refreshes and merges on one lasting store, and their log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.plans.bests_job import build_personal_bests
from liftrank.plans.merge import merge_entries
from liftrank.operators.bests import LIFTER_KEY
from liftrank.preset import LIFTS, POWERLIFTING, Preset, lift_columns
from liftrank.sources.snapshot import Marker, SnapshotStore

#: Midnight UTC of these days.
RUN_TIMES = tuple(dt.datetime(year, 1, 1) for year in (2015, 2018, 2021, 2024, 2027))


def _utc(time: dt.datetime):
    return F.lit(f"{time.isoformat()}Z").cast("timestamp")


def upkeep_runs(
    spark: SparkSession, entries: DataFrame, store_root: str, times: Sequence[dt.datetime] = RUN_TIMES, preset: Preset = POWERLIFTING
) -> SnapshotStore:
    """Keep a store current at each of ``times``, oldest first: a build, then merges of what has arrived since.

    A run takes the entries whose ``loaded_at`` lies after the run before it and up to its own time, and
    starts from the version that run has stored.  Runs up to the store's last marker are done already
    and change nothing.
    """
    store = SnapshotStore(spark, store_root)
    for time in sorted(times):
        last = store.current()
        arrived = F.col("loaded_at") <= _utc(time)
        if last is None:
            build_personal_bests(spark, entries.where(arrived), store_root, time, preset)
        elif last.refreshed_at < time:
            merge_entries(spark, store_root, entries.where(arrived & (F.col("loaded_at") > _utc(last.refreshed_at))), time, preset)
    return store


def version_log(store: SnapshotStore) -> DataFrame:
    """``version, kind, marker_time, format, lifters``: every version of a store, with its stored rows counted."""
    spark = store.spark
    empty = spark.createDataFrame([], "version bigint, kind string, marker_time timestamp, format string, lifters bigint")
    counted = [
        store.read(m).agg(
            F.lit(m.number).cast("bigint").alias("version"), F.lit(m.kind).alias("kind"), _utc(m.refreshed_at).alias("marker_time"),
            F.lit(m.format).alias("format"), F.count("*").alias("lifters"),
        )
        for m in store.markers()
    ]
    return reduce(DataFrame.union, counted, empty)


def _changes(store: SnapshotStore, old: Marker, new: Marker) -> DataFrame:
    """What differs between two versions, lift by lift; bucket folders that both name are not read."""
    before, after = store.read_with_row_ids(old), store.read_with_row_ids(new)
    if old.format == new.format == "parquet" and old.buckets == new.buckets:
        before = store.read_stored([f for f in old.folders if f not in new.folders])
        after = store.read_stored([f for f in new.folders if f not in old.folders])
    o, n = before.alias("o"), after.alias("n")
    both = o.join(n, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in LIFTER_KEY], "full")
    lifts = []
    for lift in LIFTS:
        c = lift_columns(lift)
        told = [c["measure"], c["equipment"], c["bodyweight"], c["weight_class"]]
        differs = ~F.struct(*[F.col(f"o.{x}") for x in told]).eqNullSafe(F.struct(*[F.col(f"n.{x}") for x in told]))
        kg = [F.when(F.col(f"{side}.{c['measure']}") > 0, F.col(f"{side}.{c['measure']}")) for side in "on"]
        lifts.append(F.when(differs, F.struct(F.lit(lift).alias("lift"), kg[0].alias("old_kg"), kg[1].alias("new_kg"))))
    here = F.col("n.Name").isNotNull()
    keys = [F.when(here, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in LIFTER_KEY]
    kind = (
        F.when(F.col("old_kg").isNull(), "new").when(F.col("new_kg") > F.col("old_kg"), "raised")
        .when(F.col("new_kg") == F.col("old_kg"), "context").otherwise("lowered")
    )
    found = both.select(*keys, F.explode(F.array_compact(F.array(*lifts))).alias("of")).select(*LIFTER_KEY, "of.*").where("old_kg is not null or new_kg is not null")
    return found.select(F.lit(new.number).cast("bigint").alias("version"), *LIFTER_KEY, "lift", kind.alias("kind"), "old_kg", "new_kg")


def bests_changes(store: SnapshotStore) -> DataFrame:
    """Per version from the second on: every lifter's lift whose measure or context is not that of the version before.

    ``kind`` is ``new``, ``raised``, ``context`` (the same measure, credited to another entry) or, after a
    withdrawal, ``lowered``, with a null ``new_kg`` where nothing is left.
    """
    markers = store.markers()
    empty = store.spark.createDataFrame([], "version bigint, Name string, Sex string, lift string, kind string, old_kg double, new_kg double")
    return reduce(DataFrame.union, [_changes(store, old, new) for old, new in zip(markers, markers[1:], strict=False)], empty)
