"""Lifters whose results are split over several spellings of one name."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """A name in composed Unicode form and lower case, with single spaces between its words."""
    return pa.array([n and " ".join(unicodedata.normalize("NFC", n).split()).lower() for n in names.to_pylist()], pa.string())


def lifter_name_variants(entries: DataFrame) -> DataFrame:
    """``Name, Sex, entries, preferred_name`` of names that differ from another only in white space, case or Unicode form.

    Names match only within one sex, null being one too.  ``entries`` counts distinct ``row_id``; the spelling
    with the most is preferred, and of several the first in code point order.  Entries are counted per
    stored name first, so only distinct names are normalised and compared.
    """
    counted = entries.where("Name is not null").groupBy("Name", "Sex").agg(F.count_distinct("row_id").alias("entries"))
    alike = Window.partitionBy("plain", "Sex")
    found = counted.withColumn("plain", plain_name("Name")).select(
        "Name", "Sex", "entries", F.min(F.struct(-F.col("entries"), "Name")).over(alike)["Name"].alias("preferred_name"), F.count("*").over(alike).alias("spellings")
    )
    return found.where("spellings > 1").drop("spellings")
