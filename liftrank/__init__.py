"""liftrank: cohort benchmarking of strength-sport results on Apache Spark.

The package reduces raw meet entries to each lifter's personal bests, scores
them with the Wilks formula, and answers "where does this person stand?" for
whole tables of lifters or form submissions at once: percentiles, peer
percentiles within a bodyweight band, histograms, linear trends and samples.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.  Sub-packages:

``functions``  column expressions (weight classes, Wilks scores, text cleaning, units)
``operators``  table operators (bests, cohort filters, ranking, histograms, trends, sampling)
``sources``    readers and writers (typed CSV, ZIP archives, the bests snapshot store)
``plans``      end-to-end jobs and reports composed from the operators
``streaming``  Structured Streaming versions of the ingest, bests and probe jobs
"""

from liftrank.preset import POWERLIFTING, Preset

__all__ = ["POWERLIFTING", "Preset"]
