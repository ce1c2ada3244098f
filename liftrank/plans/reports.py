"""Reports over the bests: distributions, trends, standings and per-probe comparisons.

Each function takes the bests table (a snapshot scan or a freshly built
DataFrame) and returns a result table; nothing is collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftrank.operators.cohort import filter_cohort, scatter_series, select_metric
from liftrank.operators.histogram import bin_edges, histogram
from liftrank.operators.probes import (
    CELL,
    CellNumbers,
    cohort_cells,
    cohort_points,
    cohort_sizes,
    domains,
    filter_cells,
    lifter_classes,
    probe_filters,
    probe_values,
)
from liftrank.operators.ranking import (
    BUCKET,
    band_ranges,
    bucketize,
    count_at_or_below,
    histograms_in_bands,
    hold,
    in_bands,
    join_on,
    value_splits,
)
from liftrank.operators.sampling import sample_stratified, sample_unions
from liftrank.operators.standing import approx_standing, peer_standing, percentile, standing
from liftrank.operators.trend import trend_fit, trend_line_points
from liftrank.preset import METRICS, POWERLIFTING, Preset

HIST_COLUMNS = ["lift", "metric", "sex", "bin", "bin_lo", "bin_hi", "n"]
TREND_COLUMNS = ["lift", "metric", "sex", "n", "slope", "intercept", "x_min", "x_max"]
STANDING_COLUMNS = ["probe_id", "lift", "metric", "value", "n", "n_le", "percentile", "peer_n", "peer_n_le", "peer_percentile"]

#: Value ranges that lifters are ranked in, for each lift and metric.
RANK_RANGES = 24


# -- one cohort ------------------------------------------------------------------

def cohort_slice(
    bests: DataFrame,
    sex: str | None = "All",
    equipment: Sequence[str] | None = ("Raw",),
    weight_class: str | None = "all",
    need_bodyweight: bool = False,
) -> DataFrame:
    return select_metric(filter_cohort(bests, sex, equipment, weight_class), equipment, need_bodyweight=need_bodyweight)


def distribution_report(bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all", preset: Preset = POWERLIFTING) -> DataFrame:
    """Histograms of every lift and metric of a cohort, per sex, over shared edges."""
    sl = cohort_slice(bests, sex, equipment, weight_class)
    return histogram(sl, bins=preset.histogram_bins).select(*HIST_COLUMNS)


def relationship_report(bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all", preset: Preset = POWERLIFTING) -> DataFrame:
    """Least-squares line of each lift and metric on bodyweight, for men and women."""
    sl = cohort_slice(bests, sex, equipment, weight_class, need_bodyweight=True)
    return trend_fit(sl, min_rows=preset.trend_min_rows).select(*TREND_COLUMNS)


def relationship_sample(bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all", seed: int = 0, preset: Preset = POWERLIFTING) -> DataFrame:
    """Chart points: at most ``sample_size`` lifters per lift and metric, stratified by sex."""
    sl = cohort_slice(bests, sex, equipment, weight_class, need_bodyweight=True)
    sample = sample_stratified(sl, ["Name", "Sex", "lift", "metric"], preset.sample_size, seed, slices=["lift", "metric"])
    return scatter_series(sample)


def relationship_points(bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all", preset: Preset = POWERLIFTING) -> DataFrame:
    """Every point of the relationship slice, labelled by series, with the height ``trend_y`` of its group's trend line there.

    ``trend_y`` is null for groups without a trend.
    """
    sl = hold(cohort_slice(bests, sex, equipment, weight_class, need_bodyweight=True))
    # One row for each lift, metric and fitted sex: as many as the report has lines.
    fits = F.broadcast(trend_fit(sl, min_rows=preset.trend_min_rows).select("lift", "metric", F.col("sex").alias("Sex"), "slope", "intercept"))
    trend_y = F.col("intercept") + F.col("slope") * F.col("x")
    return scatter_series(sl).join(fits, ["lift", "metric", "Sex"], "left").select("Name", "Sex", "lift", "metric", "series", "x", "y", trend_y.alias("trend_y"))


def scatter_points(bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all") -> DataFrame:
    """Every point of the relationship slice, labelled by series."""
    return scatter_series(cohort_slice(bests, sex, equipment, weight_class, need_bodyweight=True))


def trend_lines(bests: DataFrame, preset: Preset = POWERLIFTING, **cohort) -> DataFrame:
    return trend_line_points(relationship_report(bests, preset=preset, **cohort), points=preset.trend_points)


def sampled_distribution_report(
    bests: DataFrame, sex="All", equipment=("Raw",), weight_class="all", seed: int = 0, preset: Preset = POWERLIFTING
) -> DataFrame:
    """Histograms drawn from a stratified sample of at most ``sample_size`` lifters per
    lift and metric (edges from the sample), as an interactive view draws them."""
    sl = cohort_slice(bests, sex, equipment, weight_class)
    sample = sample_stratified(sl, ["Name", "Sex", "lift", "metric"], preset.sample_size, seed, slices=["lift", "metric"])
    return histogram(sample, bins=preset.histogram_bins).select(*HIST_COLUMNS)


# -- all cohorts at once ------------------------------------------------------------

def cohort_histograms_all(bests: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """Histograms of every (single equipment, class or ``all``) cohort with sex ``All``.

    Each slice row is copied to ``all`` and to each class its lifter holds, so every
    cohort's slice is one group; edges and counts are computed per group.
    """
    sl = select_metric(bests.withColumn("__classes", lifter_classes(bests)), extra=["__classes"])
    exp = sl.select("*", F.explode(F.concat(F.array(F.lit("all")), F.col("__classes"))).alias("weight_class_key"))
    exp = exp.select(F.col("equipment").alias("equipment_key"), "weight_class_key", "Sex", "lift", "metric", "value")
    keys = ["equipment_key", "weight_class_key", "lift", "metric"]
    h = histogram(exp, keys=keys, bins=preset.histogram_bins)
    return h.select(
        F.col("equipment_key").alias("equipment"), F.col("weight_class_key").alias("weight_class"), *HIST_COLUMNS
    )


def trend_fits_by_equipment(bests: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """Trend lines per equipment category (sex ``All``, class ``all``)."""
    sl = select_metric(bests, need_bodyweight=True)
    fits = trend_fit(sl, keys=["equipment", "lift", "metric"], min_rows=preset.trend_min_rows)
    return fits.select("equipment", *TREND_COLUMNS)


# -- every lifter ----------------------------------------------------------------------

def standing_all_lifters(bests: DataFrame) -> DataFrame:
    s = standing(hold(select_metric(bests)))
    return s.select("Name", "Sex", "lift", "metric", "value", "n", "n_le", "percentile")


def approx_standing_all_lifters(bests: DataFrame) -> DataFrame:
    s = approx_standing(select_metric(bests))
    return s.select("Name", "Sex", "lift", "metric", "value", "n", "percentile")


def peer_standing_all_lifters(bests: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    s = peer_standing(hold(select_metric(bests, need_bodyweight=True)), half_width=preset.peer_band_kg)
    return s.select("Name", "Sex", "lift", "metric", "value", "bodyweight", "peer_n", "peer_n_le", "peer_percentile")


def class_standing_all_lifters(bests: DataFrame) -> DataFrame:
    sl = hold(select_metric(bests).where(F.col("weight_class").isNotNull()))
    s = standing(sl, group=["lift", "metric", "Sex", "weight_class", "equipment"])
    return s.select("Name", "Sex", "lift", "metric", "weight_class", "equipment", "value", "n", "n_le", "percentile")


# -- every probe ------------------------------------------------------------------------

@dataclass(frozen=True)
class RankedLifters:
    """What probes are ranked against: the same for all probes, so that it can serve any number of reports."""

    numbers: CellNumbers
    points: DataFrame  # one row per lifter and lift
    splits: list[float]  # between the value ranges
    counts: DataFrame  # lifters by lift, metric, value range and cell


def _by_metric(points: DataFrame, *extra: str) -> DataFrame:
    one_each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("of")
    return points.select("lift", "cells", *extra, one_each).select("lift", "cells", *extra, "of.*").where(F.col("value").isNotNull())


def _ranged(df: DataFrame, splits: list[float]) -> DataFrame:
    return bucketize(df, "value", splits).withColumn("range", F.coalesce(F.col(BUCKET), F.lit(0)).cast("int")).drop(BUCKET)


def ranked_lifters(bests: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> RankedLifters:
    """Prepare the bests for :func:`comparison_report`; ``keep`` may cache the tables made."""
    numbers = CellNumbers(bests)
    points = keep(cohort_points(bests, numbers))
    splits = value_splits(_by_metric(points), "value", RANK_RANGES)
    each = _ranged(_by_metric(points), splits).select("lift", "metric", "range", F.explode("cells").alias("cell"))
    return RankedLifters(numbers, points, splits, keep(each.groupBy("lift", "metric", "range", "cell").agg(F.count("*").alias("n"))))


def _cohort_ranks(lifters: RankedLifters, filters: DataFrame, values: DataFrame) -> DataFrame:
    """``probe_id, lift, metric, value, bodyweight`` with ``n`` and ``n_le`` in two parts, which add up: those of
    the value ranges below the probe's, and those of its own range.

    The first come from a small table, counts by cell and range, summed once for each distinct filter.
    """
    points, values = _ranged(_by_metric(lifters.points), lifters.splits), _ranged(values, lifters.splits)
    panel = ["lift", "metric"]

    of_filter = filters.select("filter_id", "cells").distinct().select("filter_id", F.explode("cells").alias("cell"))
    per_range = of_filter.join(lifters.counts, "cell").groupBy("filter_id", *panel, "range").agg(F.sum("n").alias("n"))
    listed = per_range.groupBy("filter_id", *panel).agg(F.sum("n").alias("n"), F.collect_list(F.struct("range", "n")).alias("ranges"))
    below = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda total, r: total + F.when(r["range"] < F.col("range"), r["n"]).otherwise(0))
    sums = listed.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(lifters.splits)))).alias("range")).select("filter_id", *panel, "range", "n", below.alias("n_le"))

    columns = ["probe_id", *panel, "value", "bodyweight", "n", "n_le"]
    lower = values.join(sums, ["filter_id", *panel, "range"], "left").select(*columns)
    at_zero = F.lit(0.0).alias("x")  # one stretch for each cell: all bodyweights count
    same = in_bands(
        points.select("*", at_zero), values.where(F.col("value") > 0).select("*", at_zero), [*panel, "range"], ["value"], ["probe_id", *panel], math.inf
    ).withColumnRenamed("value_le", "n_le")
    return lower.unionByName(same.drop("band_n"), allowMissingColumns=True)


def _peer_ranks(points: DataFrame, values: DataFrame, half_width: float) -> DataFrame:
    """``probe_id, lift, metric, peer_n, peer_n_le`` of the probes with a bodyweight and a lift."""
    width = F.lit(half_width)
    points = points.where(F.col("x") > 0).withColumn("range", F.floor(F.col("x") / width))
    pair = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS]
    asked = values.where((F.col("value") > 0) & (F.col("bodyweight") > 0)).groupBy("probe_id", "lift", "cells", F.col("bodyweight").alias("x")).agg(*pair)
    asked = asked.select("*", F.explode(band_ranges(F.col("x"), half_width)).alias("range"))
    found = in_bands(points, asked, ["lift", "range"], METRICS, ["probe_id", "lift"], half_width)
    summed = found.groupBy("probe_id", "lift").agg(*[F.sum(c).alias(c) for c in ("band_n", *(f"{m}_le" for m in METRICS))])
    one_each = [F.struct(F.lit(m).alias("metric"), F.col("band_n").alias("peer_n"), F.col(f"{m}_le").alias("peer_n_le")) for m in METRICS]
    return summed.select("probe_id", "lift", F.explode(F.array(*one_each)).alias("of")).select("probe_id", "lift", "of.*")


def comparison_report(
    bests: DataFrame | RankedLifters, clean_probes: DataFrame, class_override: str | None = None, preset: Preset = POWERLIFTING
) -> DataFrame:
    """Each probe's percentile in its cohort and among peers within the band, per lift
    and metric (``STANDING_COLUMNS``).

    Per probe, lift and metric the slice is a disjoint union of cohort cells.  Lifters and probes carry the
    numbers of their cells; those of one value range, or one bodyweight range, are counted together.  Bests that serve several reports can be
    prepared once by :func:`ranked_lifters`.
    """
    lifters = bests if isinstance(bests, RankedLifters) else ranked_lifters(bests)
    filters = hold(probe_filters(clean_probes, class_override).withColumn("cells", lifters.numbers.of_filter()))
    values = probe_values(filters, preset, ["cells"])
    ranks = _cohort_ranks(lifters, filters, values).unionByName(_peer_ranks(lifters.points, values, preset.peer_band_kg), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    agg = ranks.groupBy("probe_id", "lift", "metric").agg(
        F.max("value").alias("value"), F.max("bodyweight").alias("bodyweight"), *map(total, ("n", "n_le", "peer_n", "peer_n_le"))
    )
    ok = F.col("value") > 0
    peer_ok = ok & (F.col("bodyweight") > 0)
    out = agg.select(
        "probe_id", "lift", "metric", "value", "n", F.when(ok & (F.col("n") > 0), F.col("n_le")).alias("n_le"),
        *[F.when(peer_ok, F.col(c)).alias(c) for c in ("peer_n", "peer_n_le")],
    )
    return out.withColumns({"percentile": percentile("n_le", "n"), "peer_percentile": percentile("peer_n_le", "peer_n")}).select(*STANDING_COLUMNS)


def probe_standing_in_own_class(bests: DataFrame, clean_probes: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """The comparison report with each probe's class filter set to its own class."""
    own = hold(clean_probes).where(F.col("probe_class").isNotNull() & (F.col("probe_class") != "Unknown"))
    return comparison_report(bests, own, class_override="probe_class", preset=preset)


def cohort_summary(bests: DataFrame, clean_probes: DataFrame, refreshed_at=None) -> DataFrame:
    """Per probe: its cohort's lifter count and the status line shown with it.

    ``refreshed_at`` is a time in UTC and shown as such.
    """
    filters = probe_filters(clean_probes)
    sized = join_on(filters, cohort_sizes(bests, filters), ["filter_id"], "left")
    when = F.lit("Unknown" if refreshed_at is None else f"{refreshed_at:%Y-%m-%d %H:%M}")
    sex, eq, wc = F.col("sex"), F.col("equipment"), F.col("weight_class")
    text = F.concat(
        F.lit("Data last updated: "),
        when,
        F.lit(" | Showing "),
        F.format_number(F.col("n_lifters"), 0),
        F.lit(" lifters"),
        F.when(sex.isNull() | (sex == "All"), F.lit("")).otherwise(F.concat(F.lit(" ("), sex, F.lit(")"))),
        F.when(F.coalesce(F.size(eq), F.lit(0)) > 0, F.concat(F.lit(", Equipment: "), F.array_join(eq, ", "))).otherwise(F.lit("")),
        F.when(F.coalesce(F.length(wc), F.lit(0)) > 0, F.concat(F.lit(", Weight Class: "), wc)).otherwise(F.lit("")),
        F.lit(" | Units: "),
        F.when(F.col("units") == "imperial", F.lit("lbs")).otherwise(F.lit("kg")),
    )
    return sized.select("probe_id", F.coalesce(F.col("n_lifters"), F.lit(0)).cast("bigint").alias("n_lifters"), text.alias("text"))


def _filter_rows(bests: DataFrame, filters: DataFrame, need_bodyweight: bool) -> DataFrame:
    """Cells some distinct probe filter reads, and the filter-to-cell table."""
    fc = hold(filter_cells(filters, *domains(bests)))
    cells = cohort_cells(bests, fc, need_bodyweight=need_bodyweight)
    return cells, fc


def _filter_histograms(cells: DataFrame, fc: DataFrame, preset: Preset) -> DataFrame:
    """The histograms of each distinct filter's cohort.

    The filters' cells and edges are sent to the tasks, as there are no more than form choices make: so values
    are counted bin by bin where they are, and their copies for each filter are not shuffled.
    """
    fc, keys = F.broadcast(fc), ["filter_id", "lift", "metric"]
    ends = cells.groupBy(*CELL, "lift", "metric").agg(F.array(F.min("value"), F.max("value")).alias("ends"))
    edges = bin_edges(join_on(ends, fc, CELL).select(*keys, F.explode("ends").alias("value")), keys, bins=preset.histogram_bins)
    per_value = cells.groupBy(*CELL, "lift", "metric", "Sex", "value").agg(F.count(F.lit(1)).alias("__w"))
    return histogram(join_on(per_value, fc, CELL), keys, weight="__w", bins=preset.histogram_bins, edges=F.broadcast(edges))


def probe_histograms(bests: DataFrame, clean_probes: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """The histogram panels of each probe's cohort, computed once per distinct filter."""
    filters = probe_filters(clean_probes)
    h = _filter_histograms(*_filter_rows(bests, filters, need_bodyweight=False), preset)
    return filters.select("probe_id", "filter_id").join(h, "filter_id").select("probe_id", *HIST_COLUMNS)


def probe_peer_histograms(bests: DataFrame, clean_probes: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """For each probe, lift and metric with a peer percentile: the histogram of those peers.

    Edges come from the peers alone.  Probes with equal filter and bodyweight are one question.  Lifters go to
    each bodyweight range whose questions may have them in their band, and a range's bins are counted from
    sorted values, so that the work does not grow with the pairs of question and peer.
    """
    width, numbers = preset.peer_band_kg, CellNumbers(bests)
    points = _by_metric(cohort_points(bests, numbers), "x").where(F.col("x") > 0).withColumn("range", F.explode(band_ranges(F.col("x"), width)))
    filters = probe_filters(clean_probes).withColumn("cells", numbers.of_filter())
    asked = hold(probe_values(filters, preset, ["cells"]).where((F.col("value") > 0) & (F.col("bodyweight") > 0)).withColumnRenamed("bodyweight", "x"))
    key = ["filter_id", "x", "lift", "metric"]
    questions = asked.dropDuplicates(key).select(*key, "cells", F.floor(F.col("x") / F.lit(width)).alias("range"))
    panels = histograms_in_bands(points, questions, ["lift", "metric", "range"], key, width, preset.histogram_bins, numbers.of_one_sex)
    sexes = F.array(F.lit(None).cast("string"), *map(F.lit, numbers.sexes))
    of_probe = asked.select("probe_id", *key).join(panels, key).select("*", F.posexplode("counts").alias("bin", "n")).where("n > 0")
    lo = F.col("lo") + F.col("bin") * F.col("width")
    return of_probe.select(
        "probe_id", "lift", "metric", F.get(sexes, F.col("group").cast("int")).alias("sex"), F.col("bin").cast("bigint").alias("bin"),
        lo.alias("bin_lo"), (lo + F.col("width")).alias("bin_hi"), "n",
    )


def _filter_trends(cells: DataFrame, fc: DataFrame, preset: Preset) -> DataFrame:
    """The trend lines of each distinct filter's cohort.

    Each cell gives its count, means and centred sums; a filter's few cells (one for each equipment) are then
    combined around their common mean, which stays exact where bodyweights are nearly equal.
    """
    x, y = F.col("bodyweight"), F.col("value")
    per_cell = cells.where(F.col("Sex").isin("M", "F")).groupBy(*CELL, "lift", "metric", F.col("Sex").alias("sex")).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"), F.min(x).alias("x_min"), F.max(x).alias("x_max"),
        ).alias("of")
    )
    per = join_on(per_cell, fc, CELL).groupBy("filter_id", "lift", "metric", "sex").agg(
        F.sum("of.n").alias("n"), F.sum(F.col("of.n") * F.col("of.x")).alias("sx"), F.sum(F.col("of.n") * F.col("of.y")).alias("sy"),
        F.min("of.x_min").alias("x_min"), F.max("of.x_max").alias("x_max"), F.collect_list("of").alias("cells"),
    ).where((F.col("n") >= preset.trend_min_rows) & (F.col("x_min") < F.col("x_max")))
    mean_x, mean_y = F.col("sx") / F.col("n"), F.col("sy") / F.col("n")
    per = per.withColumns({"mean_x": mean_x, "mean_y": mean_y})
    about = lambda c, own, other: own + c["n"] * (c["x"] - F.col("mean_x")) * other
    sxx = F.aggregate("cells", F.lit(0.0), lambda total, c: total + about(c, c["sxx"], c["x"] - F.col("mean_x")))
    sxy = F.aggregate("cells", F.lit(0.0), lambda total, c: total + about(c, c["sxy"], c["y"] - F.col("mean_y")))
    fitted = per.withColumn("slope", sxy / sxx)
    return fitted.select(
        "filter_id", "lift", "metric", "sex", F.col("n").cast("bigint").alias("n"), "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"), "x_min", "x_max",
    )


def probe_trends(bests: DataFrame, clean_probes: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """The trend lines of each probe's cohort, fitted once per distinct filter."""
    filters = probe_filters(clean_probes)
    per = _filter_trends(*_filter_rows(bests, filters, need_bodyweight=True), preset)
    return filters.select("probe_id", "filter_id").join(per, "filter_id").select("probe_id", *TREND_COLUMNS)


def _cohort_panels(bests: DataFrame, filters: DataFrame, preset: Preset) -> tuple[DataFrame, DataFrame]:
    """Each distinct filter's histograms and trend lines.

    The cohort cells are made anew for each from the bests, which are many times smaller.
    """
    cells, fc = _filter_rows(bests, filters, need_bodyweight=False)
    return _filter_histograms(cells, fc, preset), _filter_trends(cells.where(F.col("bodyweight") > 0), fc, preset)


def comparison_tables(bests: DataFrame, clean_probes: DataFrame, refreshed_at=None, preset: Preset = POWERLIFTING) -> dict[str, DataFrame]:
    """All that the comparison shows, one table each: ``standing``, ``status``, ``histograms`` and ``trends``."""
    filters = probe_filters(clean_probes)
    histograms, trends = _cohort_panels(bests, filters, preset)
    of_probe = lambda panels, columns: filters.select("probe_id", "filter_id").join(panels, "filter_id").select("probe_id", *columns)
    return {
        "standing": comparison_report(bests, clean_probes, preset=preset),
        "status": cohort_summary(bests, clean_probes, refreshed_at),
        "histograms": of_probe(histograms, HIST_COLUMNS),
        "trends": of_probe(trends, TREND_COLUMNS),
    }


def probe_dashboard(bests: DataFrame, clean_probes: DataFrame, refreshed_at=None, preset: Preset = POWERLIFTING) -> DataFrame:
    """The whole answer to each form submission: eight rows, one per lift and metric.

    ``text`` is the status line; ``value`` to ``peer_percentile`` are the comparison report's; ``histogram`` and
    ``trends`` list the panels' rows, sex by sex.  A panel that the form does not show is null: trends without a
    bodyweight, and both panels of scores without a bodyweight or for sex ``All``.  Panels are
    made once for each distinct filter.
    """
    filters = probe_filters(clean_probes)
    histograms, trends = _cohort_panels(bests, filters, preset)
    panel = ["filter_id", "lift", "metric"]

    def listed(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        return rows.groupBy(*panel).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))  # bounded by sexes and bins

    histograms = listed(histograms, HIST_COLUMNS[2:], "histogram")
    trends = listed(trends, TREND_COLUMNS[2:], "trends")
    standing = comparison_report(bests, clean_probes, preset=preset)
    about = filters.select("probe_id", "filter_id", "sex", "bodyweight").join(cohort_summary(bests, clean_probes, refreshed_at), "probe_id")
    rows = standing.join(about, "probe_id").join(histograms, panel, "left").join(trends, panel, "left")
    scored = (F.col("metric") == "raw") | (F.col("bodyweight").isNotNull() & ~F.col("sex").eqNullSafe("All"))
    shown = lambda name, condition: F.when(condition, F.coalesce(F.col(name), F.array().cast(rows.schema[name].dataType))).alias(name)
    return rows.select(
        "probe_id", "lift", "metric", "text", "value", "n", "percentile", "peer_n", "peer_percentile",
        shown("histogram", scored), shown("trends", scored & F.col("bodyweight").isNotNull()),
    )


def probe_trend_residual(bests: DataFrame, clean_probes: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """How far each probe's values lie from its cohort's trend at its own bodyweight.

    Each value meets the lines of its filter, not a copy of them for its probe.  The lines are sent to the
    tasks: there are no more than form choices, lifts, metrics and sexes make, whereas probes may be many.
    """
    filters = probe_filters(hold(clean_probes))
    eligible = filters.where(F.col("sex").isin("M", "F") & (F.col("bodyweight") > 0))
    vals = probe_values(eligible, preset).where(F.col("value") > 0)
    trends = _filter_trends(*_filter_rows(bests, filters, need_bodyweight=True), preset)
    j = vals.join(F.broadcast(trends), ["filter_id", "lift", "metric", "sex"])
    expected = F.col("intercept") + F.col("slope") * F.col("bodyweight")
    return j.select("probe_id", "lift", "metric", "value", expected.alias("expected"), (F.col("value") - expected).alias("residual"))


def sampled_probe_percentiles(
    bests: DataFrame, clean_probes: DataFrame, seed: int = 0, preset: Preset = POWERLIFTING
) -> DataFrame:
    """Probe percentiles over a stratified sample of at most ``sample_size`` rows per
    probe slice (exact for smaller slices), as an interactive view computes them."""
    filters = probe_filters(clean_probes)
    cells, fc = _filter_rows(bests, filters, need_bodyweight=False)
    panel = ["lift", "metric"]
    sample, slices = sample_unions(cells, fc, "filter_id", CELL, ["Name", "Sex", *panel], preset.sample_size, seed, slices=panel)
    values = hold(probe_values(filters, preset).join(F.broadcast(slices), ["filter_id", *panel], "left").select("probe_id", *panel, "value", "slice", "n"))
    le = count_at_or_below(hold(sample), values.where((F.col("value") > 0) & F.col("slice").isNotNull()), ["slice"], "value", out="__le")
    q = values.join(le, ["slice", "value"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    ok = (F.col("value") > 0) & (n > 0)
    out = q.select("probe_id", *panel, "value", n.alias("n"), F.when(ok, F.coalesce(F.col("__le"), F.lit(0))).cast("bigint").alias("n_le"))
    return out.withColumn("percentile", percentile("n_le", "n"))
