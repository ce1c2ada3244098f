"""Archive ingest job: decode new ZIP exports, append typed rows, quarantine the rest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.sources.archives import ARCHIVE_ENTRY_COLUMNS, decode_archives, quarantined, typed_archive_entries
from liftrank.sources.snapshot import is_missing


def _ids(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("archive_id")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise  # a passing fault of the storage must not make every archive look new


def ingest_result_archives(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Append the rows of archives not ingested before to ``<root>/entries`` and record
    unreadable ones in ``<root>/quarantine``; return the whole entries table.

    Archives already present in either table are skipped (anti join on
    ``archive_id``), so a rerun or a replayed stream batch adds no rows.
    """
    entries_path, quarantine_path = f"{root}/entries", f"{root}/quarantine"
    new = archives
    for seen in (_ids(spark, entries_path), _ids(spark, quarantine_path)):
        if seen is not None:
            new = new.join(seen.distinct(), "archive_id", "left_anti")
    decoded = decode_archives(new).persist(StorageLevel.MEMORY_AND_DISK)
    typed_archive_entries(decoded).write.mode("append").parquet(entries_path)
    quarantined(decoded).withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(quarantine_path)
    decoded.unpersist()
    return spark.read.parquet(entries_path).select(*ARCHIVE_ENTRY_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")


HISTORY_SCHEMA = "archive_id bigint, run_year int, status string, lines bigint, content_key string, published_at timestamp"


def _record_run(spark: SparkSession, archives: DataFrame, root: str, year: int) -> None:
    """Ingest the archives published in ``year`` that have no history row yet, and add theirs."""
    history = f"{root}/history"
    new = archives.where(F.year("published_at") == year)
    if (seen := _ids(spark, history)) is not None:
        new = new.join(seen, "archive_id", "left_anti")
    if new.isEmpty():
        return
    lines = ingest_result_archives(spark, new, root).groupBy("archive_id").agg(F.count("*").alias("lines"))
    status = F.when(F.col("reason").isNull(), "ingested").when(F.col("reason") == "no_csv_member", "no_csv").otherwise("unreadable")
    known = new.select("archive_id", "published_at", F.sha2("content", 256).alias("content_key"))
    told = known.join(lines, "archive_id", "left").join(read_quarantine(spark, root).select("archive_id", "reason"), "archive_id", "left")
    rows = told.select(
        "archive_id", F.lit(year).cast("int").alias("run_year"), status.alias("status"), F.coalesce("lines", F.lit(0)).alias("lines"), "content_key", "published_at"
    )
    # The history is read while new rows are added to it, so those are complete before the first is written.
    rows.persist(StorageLevel.MEMORY_AND_DISK).write.mode("append").parquet(history)
    rows.unpersist()


def ingest_by_year(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """One ingest run per calendar year (UTC) of publication, oldest first, on one lasting store.

    Returns what became of every archive: ``archive_id, run_year, status, lines, copy_of``.  ``status`` is
    ``ingested``, ``no_csv`` or ``unreadable``, ``lines`` the rows it added, and ``copy_of`` the first published
    archive with the same content.  Entries and history stay under ``root``: archives that have a
    history row are not read again, and a run stopped before it wrote its history goes on where it was.
    """
    years = [r[0] for r in archives.select(F.year("published_at")).distinct().collect()]  # one row for each year
    for year in sorted(years):
        _record_run(spark, archives, root, year)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history") if years else spark.createDataFrame([], HISTORY_SCHEMA)
    first = history.groupBy("content_key").agg(F.min(F.struct("published_at", "archive_id"))["archive_id"].alias("first_id"), F.count("*").alias("copies"))
    copies = history.join(first.where("copies > 1"), "content_key", "left")
    copy_of = F.when(F.col("first_id") != F.col("archive_id"), F.col("first_id"))
    return copies.select("archive_id", "run_year", "status", "lines", copy_of.alias("copy_of"))
