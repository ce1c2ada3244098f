"""Loading the bests with fallbacks: Parquet snapshot, else CSV backup, else a rebuild."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.plans.bests_job import build_personal_bests
from liftrank.preset import POWERLIFTING, Preset
from liftrank.sources.snapshot import SnapshotStore, bests_from_csv


def _decoded(df: DataFrame) -> DataFrame:
    """``df`` once every row of it has been read: a damaged file fails here, not in the caller's job."""
    df.agg(F.bit_xor(F.xxhash64(*df.columns))).collect()
    return df


def load_bests(
    spark: SparkSession,
    store_root: str,
    csv_path: str,
    entries: Callable[[], DataFrame],
    preset: Preset = POWERLIFTING,
) -> DataFrame:
    """The bests with a ``source`` column naming the path taken.

    ``parquet`` when the store's current snapshot has all columns and reads; else ``csv`` when the store's backup, or the
    one at ``csv_path``, reads (typed by column name, missing Wilks columns recomputed); else
    ``rebuilt``: the bests are built from ``entries()`` and become the store's current snapshot.
    A source that exists but is unusable counts as absent; errors of the rebuild itself surface.
    """
    store = SnapshotStore(spark, store_root)
    marker = store.current()

    def stored() -> DataFrame:
        store.check_columns(marker)
        return store.read(marker)

    sources = [(marker.format, stored)] if marker else []
    for source, read in [*sources, ("csv", lambda: bests_from_csv(spark, csv_path, preset))]:
        try:
            return _decoded(read()).withColumn("source", F.lit(source))
        except (PySparkException, Py4JJavaError, ValueError):
            continue
    built = build_personal_bests(spark, entries(), store_root, preset=preset)
    return built.snapshot.withColumn("source", F.lit("rebuilt"))
