"""Where jobs keep their state: the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return d.rstrip("/")
