"""The three streaming jobs (see the package docstring)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftrank.operators.probes import intake_probes
from liftrank.operators.ranking import release_cached
from liftrank.plans.ingest import ingest_result_archives
from liftrank.plans.merge import merge_entries
from liftrank.plans.reports import comparison_report, ranked_lifters
from liftrank.preset import BESTS_COLUMNS, POWERLIFTING, Preset
from liftrank.sources.snapshot import SnapshotStore


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()  # raises what the stream failed with


def stream_personal_bests(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    preset: Preset = POWERLIFTING,
) -> DataFrame:
    """Keep the bests snapshot current from a folder of arriving meet-entry files.

    Each batch's entries are reduced to their own bests and merged lift by lift
    into the stored snapshot; the marker is stamped after each committed batch.
    Late rows are never dropped: there is no watermark, since a personal best may
    arrive years after the meet.  Returns a scan of the final snapshot.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        merge_entries(spark, store_root, batch, preset=preset)

    _run(stream, handle, checkpoint)
    return SnapshotStore(spark, store_root).read().select(*BESTS_COLUMNS)


def stream_archive_ingest(
    spark: SparkSession, source: str, schema: StructType, root: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Ingest archive files as they are published; returns the entries table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(batch: DataFrame, epoch: int) -> None:
        ingest_result_archives(spark, batch, root)

    _run(stream, handle, checkpoint)
    return spark.read.parquet(f"{root}/entries")


def stream_probe_standing(
    spark: SparkSession,
    source: str,
    schema: StructType,
    bests: DataFrame,
    results: str,
    checkpoint: str,
    files_per_batch: int = 1,
    preset: Preset = POWERLIFTING,
) -> DataFrame:
    """Rank arriving form submissions against a fixed bests snapshot, which is prepared once for all batches.

    Each batch's standing rows go to ``<results>/epoch=<n>``, overwritten if the
    batch is replayed, so every probe is answered exactly once.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        out = comparison_report(lifters, intake_probes(batch), preset=preset)
        out.write.mode("overwrite").parquet(f"{results}/epoch={epoch}")
        release_cached()

    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    lifters = ranked_lifters(bests, keep)
    _run(stream, handle, checkpoint)
    for df in kept:
        df.unpersist()
    return spark.read.parquet(results).drop("epoch")
