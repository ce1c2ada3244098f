"""Folders of results CSV files, typed by header name."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.preset import ENTRY_NUMBER_COLUMNS, ENTRY_TEXT_COLUMNS

ENTRY_CSV_COLUMNS = ("row_id", *ENTRY_TEXT_COLUMNS, *ENTRY_NUMBER_COLUMNS)


def _files_by_layout(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under ``path`` by their first line and whether a quoted field goes over a line's end.

    Where one does, the line that it begins in has an odd number of quotes.
    """
    start = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), start.alias("start"), "value")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    files: dict[tuple[str, bool], list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "start").alias("header"), F.max(odd).alias("broken")).collect():  # one row for each file
        files.setdefault((r["header"], r["broken"]), []).append(unquote(r["file"]))
    return {layout: sorted(files[layout]) for layout in sorted(files)}


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV under ``path`` with a header row, all columns as text and matched by name.

    Files may differ in the order and choice of their columns; what a file lacks is null.  Spark
    binds the columns of one read by position, so files are read together only where their headers
    are equal.  RFC 4180 quoting (doubled quotes), UTF-8, spaces kept, an empty field null.  Large
    files are split among tasks, but for those with quoted line breaks: one task reads such a file whole.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    layouts = _files_by_layout(spark, path).items()
    tables = [reader.option("multiLine", broken).csv(files) for (_, broken), files in layouts] or [reader.csv(path)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def type_entry_columns(raw: DataFrame) -> DataFrame:
    """The entry columns by header name: ``row_id`` bigint, text kept, numbers double
    (trimmed; unparsable is null).  Missing columns are null; others are dropped."""
    def col(name: str):
        return F.col(f"`{name}`") if name in raw.columns else F.lit(None).cast("string")

    cols = [F.trim(col("row_id")).try_cast("bigint").alias("row_id")]
    cols += [col(c).alias(c) for c in ENTRY_TEXT_COLUMNS]
    cols += [F.trim(col(c)).try_cast("double").alias(c) for c in ENTRY_NUMBER_COLUMNS]
    return raw.select(*cols)


def scan_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Meet entries from a folder of CSV files, typed by header name."""
    return type_entry_columns(read_csv_folder(spark, path))


def write_csv_folder(df: DataFrame, path: str, files: int = 4) -> None:
    """Write ``df`` as ``files`` CSV files with a header, RFC 4180 quoting and spaces kept."""
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
