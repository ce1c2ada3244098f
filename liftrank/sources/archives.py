"""Published ZIP exports: decoded on the executors, one Arrow record batch of archives at a time.

Each archive row is read with :mod:`zipfile`; its first member (in archive
order) whose name ends with ``.csv`` is parsed with :mod:`csv` as UTF-8 with a
header row.  Unreadable archives and archives without such a member are
reported as quarantine rows instead of failing the job.  A ZIP cannot be split,
so parallelism is one task per group of archives, which is what the input
table's partitions give.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.sources.csv_files import ENTRY_CSV_COLUMNS

ARCHIVE_FIELDS = [c for c in ENTRY_CSV_COLUMNS if c != "row_id"]
DECODED_SCHEMA = "archive_id bigint, line bigint, reason string, " + ", ".join(f"`{c}` string" for c in ARCHIVE_FIELDS)
ARCHIVE_ENTRY_COLUMNS = ["archive_id", "line", *ARCHIVE_FIELDS]


# Failures that mean "this archive cannot be read", as opposed to a bug: broken or
# truncated ZIP structure, corrupt compressed data, unsupported or encrypted members,
# bytes that are not UTF-8.
UNREADABLE = (
    zipfile.BadZipFile,
    zipfile.LargeZipFile,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    KeyError,
    NotImplementedError,
    RuntimeError,
)


#: Rows that leave the decoder at once; a large archive is never held as rows.
BATCH_ROWS = 10_000


def _records(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[list[str]]:
    """The member's CSV records, unpacked while they are read."""
    csv.field_size_limit(max(csv.field_size_limit(), min(member.file_size, sys.maxsize)))  # a field may be as long as its file
    with archive.open(member) as packed:
        yield from csv.reader(io.TextIOWrapper(packed, encoding="utf-8-sig", newline=""))


def _entries(archive_id: int, records: Iterator[list[str]]) -> Iterator[dict]:
    header = next(records, [])
    index = {name: i for i, name in reversed(list(enumerate(header)))}
    for line, record in enumerate(filter(None, records), 1):
        cells = ((f, index.get(f)) for f in ARCHIVE_FIELDS)
        yield {"archive_id": archive_id, "line": line, **{f: (record[i] or None) if i is not None and i < len(record) else None for f, i in cells}}


def _decode_one(archive_id: int, content: bytes) -> Iterator[list[dict]]:
    """One archive's rows in batches, or one row that says why it has none.

    It is read twice: a fault anywhere in the file must show before any of its rows has left.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next((i for i in archive.infolist() if i.filename.endswith(".csv")), None)
        if member is None:
            yield [{"archive_id": archive_id, "reason": "no_csv_member"}]
            return
        for _ in _records(archive, member):
            pass
    except csv.Error as exc:
        yield [{"archive_id": archive_id, "reason": f"unreadable_csv: {exc}"}]
        return
    except UNREADABLE as exc:
        yield [{"archive_id": archive_id, "reason": f"unreadable: {type(exc).__name__}"}]
        return
    rows = _entries(archive_id, _records(archive, member))
    while batch := list(islice(rows, BATCH_ROWS)):
        yield batch


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("archive_id", pa.int64()), ("line", pa.int64()), ("reason", pa.string())]
        + [(f, pa.string()) for f in ARCHIVE_FIELDS]
    )
    for batch in batches:
        for aid, content in zip(batch.column("archive_id"), batch.column("content"), strict=True):
            for rows in _decode_one(aid.as_py(), content.as_py() or b""):
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Entry rows (``reason`` null) and quarantine rows (``line`` null) of each archive.

    The decoder is shipped to the Python workers by value, so executors need only
    pandas and the standard library, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return archives.select("archive_id", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def typed_archive_entries(decoded: DataFrame) -> DataFrame:
    """Entry rows typed: text kept (empty is null), numbers trimmed and parsed as double."""
    nums = {"Age", "BodyweightKg", "Best3SquatKg", "Best3BenchKg", "Best3DeadliftKg", "TotalKg"}
    cols = [F.col("archive_id"), F.col("line")]
    cols += [
        (F.trim(F.col(c)).try_cast("double") if c in nums else F.col(c)).alias(c) for c in ARCHIVE_FIELDS
    ]
    return decoded.where(F.col("reason").isNull()).select(*cols)


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("archive_id", "reason")


def with_entry_order(rows: DataFrame) -> DataFrame:
    """Archive rows with a ``row_id`` that grows with the archive, then the line, whatever numbers archives have.

    It orders these rows among themselves only: with more archives, the same row may get another one.
    """
    return rows.sort("archive_id", "line").withColumn("row_id", F.monotonically_increasing_id())
