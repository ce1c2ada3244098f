"""A bests snapshot store on shared storage: versioned data folders plus an append-only marker.

Layout under ``root``::

    versions/<version>/   Parquet snapshot (zstd level 9), written completely first,
                          partitioned as bucket=<k> by a hash of the lifter key
    backup/<version>/     CSV backup with a header, written only if the Parquet write fails
    quality/<version>/    entry-quality counts taken before the build
    markers/              one small JSON file per successful write: its number, version, kind, format, time, bucket folders
    progress/             high-water marks of incremental merges

A new snapshot never overwrites the one readers use: it lands in a new version
folder, and only after the write succeeded does a new marker file appear.  Markers
are numbered, and a reader takes the last one, so it sees either the old or the new
snapshot, never a partial one; a job stopped before its marker leaves the previous
state.  The markers are the store's log: each older version can still be read, until
the storage's retention policy removes its files.

Incremental merges do not copy the snapshot: they write the buckets holding lifters they
touch to a new version folder, and the next marker names those in place of the old ones
(see ``liftrank.plans.merge``).  Nothing that a marker has named is ever changed, so open
readers keep working and a merge stopped at any point loses nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.functions.wilks import wilks_score
from liftrank.sources.csv_files import read_csv_folder
from liftrank.preset import BESTS_COLUMNS, BESTS_SCHEMA, LIFT_PREFIX, LIFTS, MEASURE, POWERLIFTING, Preset

#: Times are kept as ISO text in UTC, which no time zone setting shifts and which sorts by time.
MARKER_SCHEMA = "number bigint, version string, kind string, format string, path string, refreshed_at string, buckets int, folders array<string>"
#: What snapshot files hold: the bests, and the entry each lift was set in.
ROW_ID_COLUMNS = [f"{LIFT_PREFIX[l]}RowId" for l in LIFTS]
STORED_SCHEMA = BESTS_SCHEMA + "".join(f", {c} bigint" for c in ROW_ID_COLUMNS)


def new_version(now: dt.datetime | None = None) -> str:
    """A sortable, unique version name."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Marker:
    number: int
    version: str
    kind: str  # 'refresh' for a full build, 'merge' or 'withdrawal' for a change of the version before
    format: str
    path: str
    refreshed_at: dt.datetime | None
    buckets: int
    folders: list[str]


def write_parquet_zstd(df: DataFrame, path: str, level: int = 9) -> None:
    """Write ``df`` as Parquet with zstd at ``level``, replacing ``path``."""
    (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(level))
        .parquet(path)
    )


#: Lifters that a bucket holds, about, and the least number of buckets.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 16


def lifter_bucket(buckets: int = MIN_BUCKETS):
    """Stable bucket of a lifter key, the snapshot's partition column."""
    return F.pmod(F.xxhash64(F.col("Name"), F.col("Sex")), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, buckets: int = MIN_BUCKETS, level: int = 9) -> None:
    """Write bests to a new folder as zstd Parquet, partitioned by lifter bucket.

    Tasks get even shares: small buckets are written together, and a large one by several tasks.
    """
    (
        df.withColumn("bucket", lifter_bucket(buckets))
        .hint("rebalance", "bucket")
        .write.option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(level))
        .partitionBy("bucket")
        .parquet(path)
    )


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, rather than for a fault of the storage."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_csv_backup(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing ``path``; text is kept exactly
    (Spark's writer would otherwise trim leading and trailing spaces)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def bests_from_csv(spark: SparkSession, path: str, preset: Preset = POWERLIFTING, with_row_ids: bool = False) -> DataFrame:
    """A CSV backup typed to the bests schema by column name.

    Missing Wilks columns are recomputed from each lift's measure, bodyweight and sex.
    With ``with_row_ids`` the entry each lift was set in comes along, where the file has it.
    Raises if the folder cannot be read or lacks another bests column.
    """
    raw = read_csv_folder(spark, path)
    types = dict(item.strip().split(" ") for item in BESTS_SCHEMA.split(","))
    missing = [c for c in BESTS_COLUMNS if c not in raw.columns and not c.endswith("Wilks")]
    if missing:
        raise ValueError(f"CSV backup at {path} lacks columns {missing}")
    cols = []
    for c in BESTS_COLUMNS:
        if c in raw.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            lift = next(l for l in LIFTS if c == f"{LIFT_PREFIX[l]}Wilks")
            cols.append(
                wilks_score(
                    F.col(MEASURE[lift]).cast("double"),
                    F.col(f"{LIFT_PREFIX[lift]}BodyweightKg").cast("double"),
                    F.col("Sex"),
                    preset,
                ).alias(c)
            )
    if with_row_ids:
        cols += [(F.col(c) if c in raw.columns else F.lit(None)).cast("bigint").alias(c) for c in ROW_ID_COLUMNS]
    return raw.select(*cols)


class SnapshotStore:
    """Versioned bests snapshots with an append-only refresh marker (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def backup_path(self, version: str) -> str:
        return f"{self.root}/backup/{version}"

    def quality_path(self, version: str) -> str:
        return f"{self.root}/quality/{version}"

    @property
    def marker_path(self) -> str:
        return f"{self.root}/markers"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    # -- marker --------------------------------------------------------------
    def markers(self) -> list[Marker]:
        """Every version's marker, oldest first: one row for each write of the store."""
        try:
            rows = self.spark.read.schema(MARKER_SCHEMA).json(self.marker_path).where(F.col("version").isNotNull()).collect()
        except AnalysisException as error:
            if is_missing(error):
                return []
            raise
        at = lambda text: dt.datetime.fromisoformat(text) if text else None
        found = [
            Marker(r["number"] or 0, r["version"], r["kind"] or "refresh", r["format"], r["path"], at(r["refreshed_at"]), r["buckets"] or 0, r["folders"] or [])
            for r in rows
        ]
        return sorted(found, key=lambda m: (m.number, m.version))

    def current(self) -> Marker | None:
        """The last marker, or None when there is none."""
        return next(reversed(self.markers()), None)

    def stamp(
        self, version: str, fmt: str, path: str, refreshed_at: dt.datetime, buckets: int = 0, kept: Sequence[str] = (), kind: str = "refresh"
    ) -> None:
        """Append a marker that makes ``version`` current.  Call only after a complete write.

        A Parquet snapshot is the bucket folders under ``path``, if that was written, and the ``kept`` ones
        of earlier versions.  The marker's number, not its time, puts it after those before it.
        """
        folders = [*kept, *(f"{path}/bucket={k}" for k in self.buckets_in(path))] if fmt == "parquet" else []
        last = self.current()
        at = refreshed_at.isoformat(timespec="microseconds")
        row = (last.number + 1 if last else 1, version, kind, fmt, path, at, buckets, folders)
        self.spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("append").json(self.marker_path)

    def buckets_in(self, path: str) -> list[int]:
        """The buckets that a version folder holds, from its folder names; none for an empty build or an unwritten one."""
        try:
            written = self.spark.read.schema(f"{STORED_SCHEMA}, bucket int").parquet(path)
        except AnalysisException as error:
            if is_missing(error):
                return []
            raise
        return sorted(r["bucket"] for r in written.select("bucket").distinct().collect())

    # -- data ----------------------------------------------------------------
    def write(self, bests: DataFrame, version: str, buckets: int = MIN_BUCKETS) -> tuple[str, str]:
        """Write a snapshot: Parquet (zstd 9), else a CSV backup.  Returns (format, path)."""
        path = self.version_path(version)
        try:
            write_bucketed(bests, path, buckets)
            return "parquet", path
        except Exception:
            backup = self.backup_path(version)
            write_csv_backup(bests, backup)
            return "csv", backup

    def read_stored(self, folders: Sequence[str]) -> DataFrame:
        """The rows of some bucket folders, with the entry each lift was set in."""
        if not folders:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*folders)

    def check_columns(self, marker: Marker) -> None:
        """Raise ``ValueError`` if a Parquet snapshot's files lack a column, which reading would fill with nulls.

        The buckets of one version are written together, so one file of each version tells for all.
        """
        one_each = {folder.rpartition("/")[0]: folder for folder in marker.folders}
        for folder in one_each.values():
            missing = set(BESTS_COLUMNS) - set(self.spark.read.parquet(folder).columns)
            if missing:
                raise ValueError(f"snapshot files in {folder} lack columns {sorted(missing)}")

    def read_with_row_ids(self, marker: Marker) -> DataFrame:
        """A version's rows with the entry each lift was set in."""
        if marker.format == "parquet":
            return self.read_stored(marker.folders)
        return bests_from_csv(self.spark, marker.path, with_row_ids=True)

    def read(self, marker: Marker | None = None) -> DataFrame:
        """The snapshot a marker names (the current one by default)."""
        marker = marker or self.current()
        if marker is None:
            raise FileNotFoundError(f"no snapshot marker under {self.root}")
        return self.read_with_row_ids(marker).select(*BESTS_COLUMNS)
