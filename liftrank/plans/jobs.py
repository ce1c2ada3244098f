"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``meet_entries.parquet``, ``probes.parquet`` and
``result_archives.parquet``.  Jobs that keep state (snapshots, stream
checkpoints) put it into ``state``, a folder that later runs can go on from, or by
default into a new one under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.functions.units import convert_units
from liftrank.operators.bests import bests_per_equipment, personal_bests, typed_entries
from liftrank.operators.cohort import filter_cohort, select_metric
from liftrank.operators.counts import class_counts, cohort_counts_all, group_counts
from liftrank.operators.class_rules import published_class_check
from liftrank.operators.entries import entry_weight_classes, entry_wilks_scores
from liftrank.operators.history import lifter_progression, record_history
from liftrank.operators.names import lifter_name_variants
from liftrank.operators.probes import intake_probes
from liftrank.operators.quality import entry_quality
from liftrank.operators.ranking import hold
from liftrank.operators.sampling import sample_exact, sample_stratified
from liftrank.operators.standards import strength_standards
from liftrank.operators.trend import trend_line_points
from liftrank.plans import reports
from liftrank.plans.bests_job import build_personal_bests, refresh_if_stale
from liftrank.plans.ingest import ingest_by_year, ingest_result_archives
from liftrank.plans.fallback import load_bests
from liftrank.plans.merge import merge_late_entries, withdraw_entries
from liftrank.plans.versions import bests_changes, upkeep_runs, version_log
from liftrank.session import shared_dir
from liftrank.sources.archives import with_entry_order
from liftrank.sources.snapshot import SnapshotStore
from liftrank.sources.tables import read_table

SAMPLE_KEY = ["Name", "Sex", "lift", "metric"]
SAMPLE_COLUMNS = ["Name", "Sex", "lift", "metric", "value"]


def entries_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meet_entries")


def bests_of(spark: SparkSession, folder: str) -> DataFrame:
    """The bests built from the folder's meet entries (in memory, not stored).

    Held in the cache because reports read them several times (value summaries
    are separate small jobs); without it each read would redo the aggregation.
    """
    return hold(personal_bests(typed_entries(entries_of(spark, folder))))


def probes_of(spark: SparkSession, folder: str) -> DataFrame:
    return intake_probes(read_table(spark, folder, "probes"))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's state under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/liftrank/{job}/{uuid.uuid4().hex}"


# -- bests and entries -------------------------------------------------------------

def build_personal_bests_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_personal_bests(spark, entries_of(spark, folder), run_dir(spark, "bests")).snapshot


def refresh_if_stale_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return refresh_if_stale(spark, entries_of(spark, folder), state or run_dir(spark, "refresh")).status


def assign_weight_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return entry_weight_classes(entries_of(spark, folder))


def wilks_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return entry_wilks_scores(entries_of(spark, folder))


def bests_per_equipment_job(spark: SparkSession, folder: str) -> DataFrame:
    return bests_per_equipment(typed_entries(entries_of(spark, folder)))


def validate_meet_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return entry_quality(typed_entries(entries_of(spark, folder)))


# -- cohorts and slices ---------------------------------------------------------------

def filter_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_cohort(bests_of(spark, folder), "M", ["Raw"], "all")


def select_metric_job(spark: SparkSession, folder: str) -> DataFrame:
    cohort = filter_cohort(bests_of(spark, folder), "M", ["Raw"], "all")
    return select_metric(cohort, ["Raw"]).select("Name", "Sex", "lift", "metric", "value", "bodyweight", "weight_class")


def convert_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return convert_units(bests_of(spark, folder))


def scatter_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scatter_points(bests_of(spark, folder))


def sample_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    cohort = filter_cohort(bests_of(spark, folder), "M", ["Raw"], "all")
    sl = select_metric(cohort, ["Raw"], lifts=["total"], metrics=["raw"]).select(*SAMPLE_COLUMNS)
    return sample_exact(sl, SAMPLE_KEY, 10_000, seed=0)


def sample_stratified_job(spark: SparkSession, folder: str) -> DataFrame:
    cohort = filter_cohort(bests_of(spark, folder), "All", ["Raw"], "all")
    sl = select_metric(cohort, ["Raw"], lifts=["total"], metrics=["raw"]).select(*SAMPLE_COLUMNS)
    return sample_stratified(sl, SAMPLE_KEY, 10_000, seed=0)


# -- reports ------------------------------------------------------------------------------

def distribution_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distribution_report(bests_of(spark, folder))


def sampled_distribution_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sampled_distribution_report(bests_of(spark, folder))


def relationship_report_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Trend lines of the cohort; the chart's sampled ``points`` and ``trend_lines`` are stored beside them in ``state``."""
    bests, root = bests_of(spark, folder), state or run_dir(spark, "relationship")
    fits = hold(reports.relationship_report(bests))
    reports.relationship_sample(bests).write.parquet(f"{root}/points")
    trend_line_points(fits).write.parquet(f"{root}/trend_lines")
    return fits


def trend_line_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return trend_line_points(reports.relationship_report(bests_of(spark, folder)))


def cohort_histograms_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_histograms_all(bests_of(spark, folder))


def trend_fits_by_equipment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trend_fits_by_equipment(bests_of(spark, folder))


def group_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_counts(select_metric(bests_of(spark, folder), metrics=["raw"]))


def class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return class_counts(select_metric(bests_of(spark, folder), metrics=["raw"]))


def cohort_counts_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_counts_all(bests_of(spark, folder))


def standing_all_lifters_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.standing_all_lifters(bests_of(spark, folder))


def approx_standing_all_lifters_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_standing_all_lifters(bests_of(spark, folder))


def peer_standing_all_lifters_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peer_standing_all_lifters(bests_of(spark, folder))


def class_standing_all_lifters_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_standing_all_lifters(bests_of(spark, folder))


# -- probes ------------------------------------------------------------------------------

def intake_probes_job(spark: SparkSession, folder: str) -> DataFrame:
    return probes_of(spark, folder).select(
        "probe_id", "sex", "bodyweight", "squat", "bench", "deadlift", "total", "probe_class", "total_wilks"
    )


def comparison_report_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every probe's standing; its ``status`` line, ``histograms`` and ``trends`` are stored beside it in ``state``."""
    tables, root = reports.comparison_tables(bests_of(spark, folder), probes_of(spark, folder)), state or run_dir(spark, "comparison")
    for name in ("status", "histograms", "trends"):
        tables[name].write.parquet(f"{root}/{name}")
    return tables["standing"]


def probe_standing_in_own_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.probe_standing_in_own_class(bests_of(spark, folder), probes_of(spark, folder))


def cohort_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status lines against a freshly built snapshot, reporting its refresh time."""
    root = run_dir(spark, "summary")
    built = build_personal_bests(spark, entries_of(spark, folder), root)
    marker = SnapshotStore(spark, root).current()
    return reports.cohort_summary(built.snapshot, probes_of(spark, folder), marker.refreshed_at if marker else None)


def probe_histograms_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.probe_histograms(bests_of(spark, folder), probes_of(spark, folder))


def probe_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.probe_trends(bests_of(spark, folder), probes_of(spark, folder))


def probe_trend_residual_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.probe_trend_residual(bests_of(spark, folder), probes_of(spark, folder))


def probe_peer_histograms_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.probe_peer_histograms(bests_of(spark, folder), probes_of(spark, folder))


def probe_dashboard_job(spark: SparkSession, folder: str, refreshed_at: dt.datetime = dt.datetime(2026, 12, 31)) -> DataFrame:
    return reports.probe_dashboard(bests_of(spark, folder), probes_of(spark, folder), refreshed_at)


def sampled_probe_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sampled_probe_percentiles(bests_of(spark, folder), probes_of(spark, folder))


# -- sources and incremental upkeep ----------------------------------------------------------

def ingest_result_archives_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return ingest_result_archives(spark, read_table(spark, folder, "result_archives"), state or run_dir(spark, "archives"))


def archive_ingest_history_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return ingest_by_year(spark, read_table(spark, folder, "result_archives"), state or run_dir(spark, "archive-history"))


def merge_late_entries_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return merge_late_entries(spark, entries_of(spark, folder), state or run_dir(spark, "merge"))


def scan_with_fallback_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    root = state or run_dir(spark, "fallback")
    return load_bests(spark, f"{root}/store", f"{root}/backup", lambda: entries_of(spark, folder))


def snapshot_versions_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The log of a store kept current by one build and four merges, years apart."""
    return version_log(upkeep_runs(spark, entries_of(spark, folder), state or run_dir(spark, "versions")))


def bests_changes_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Who had a new or better best after each of those merges."""
    return bests_changes(upkeep_runs(spark, entries_of(spark, folder), state or run_dir(spark, "versions")))


def withdraw_results_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The stored bests after results struck out for doping (place ``DD``) were taken back."""
    root, entries = state or run_dir(spark, "withdrawal"), entries_of(spark, folder)
    if SnapshotStore(spark, root).current() is None:
        build_personal_bests(spark, entries, root)
    return withdraw_entries(spark, root, entries, F.col("Place") == "DD")


def bests_from_archives_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """From published archives to stored bests; unreadable archives are quarantined beside them."""
    root = state or run_dir(spark, "archive-bests")
    entries = ingest_result_archives(spark, read_table(spark, folder, "result_archives"), f"{root}/ingest")
    return build_personal_bests(spark, with_entry_order(entries), f"{root}/bests").snapshot


# -- over the years, and upkeep of the data --------------------------------------------------

def strength_standards_job(spark: SparkSession, folder: str) -> DataFrame:
    slice_df = select_metric(bests_of(spark, folder), metrics=["raw"])
    return strength_standards(slice_df.where("weight_class is not null"))


def record_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_history(entries_of(spark, folder))


def lifter_progression_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifter_progression(entries_of(spark, folder))


def lifter_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifter_name_variants(entries_of(spark, folder))


def published_class_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return published_class_check(entries_of(spark, folder), read_table(spark, folder, "class_limits"))


def relationship_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.relationship_points(bests_of(spark, folder))
