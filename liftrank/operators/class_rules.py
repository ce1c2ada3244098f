"""Published weight classes checked against the limits that the federations had in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _class_of(rule: Column, bodyweight: Column) -> Column:
    """The label of the lowest limit not below ``bodyweight``, or of the open class; null for a rule without limits."""
    fitting = F.filter(rule["limits"], lambda limit: limit["kg"] >= bodyweight)
    return F.when(F.size(rule["limits"]) > 0, F.coalesce(F.get(fitting, F.lit(0))["label"], F.concat(F.element_at(rule["limits"], -1)["label"], F.lit("+"))))


def published_class_check(entries: DataFrame, class_limits: DataFrame) -> DataFrame:
    """``row_id, rule_id, expected_class, status`` of every distinct entry.

    In force is the federation's latest rule for the sex on the day of the meet, of several for one day the
    one with the highest ``rule_id``.  ``status`` is ``unpublished``, ``unchecked`` (no class expected), ``right``,
    ``outdated`` (right by an earlier rule) or ``wrong``.  Each federation and sex has one row with all its
    rules, so entries are joined once and never multiplied.
    """
    label = lambda kg: F.regexp_replace(kg.cast("string"), r"\.0$", "")
    limits = F.transform(F.array_sort(F.filter("limits_kg", lambda kg: kg.isNotNull())), lambda kg: F.struct(kg.alias("kg"), label(kg).alias("label")))
    rules = class_limits.groupBy(F.col("Federation").alias("of"), F.col("Sex").alias("of_sex")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "rule_id", limits.alias("limits")))).alias("rules")
    )
    known = entries.join(rules, (F.col("Federation") == F.col("of")) & (F.col("Sex") == F.col("of_sex")), "left")
    applying = F.filter("rules", lambda rule: rule["valid_from"] <= F.col("Date"))
    in_force = known.select("row_id", "WeightClassKg", "BodyweightKg", applying.alias("applying")).withColumn("rule", F.when(F.size("applying") > 0, F.element_at("applying", -1)))
    expected = F.when(F.col("BodyweightKg") > 0, _class_of(F.col("rule"), F.col("BodyweightKg")))
    earlier = F.exists("applying", lambda rule: (rule["valid_from"] < F.col("rule.valid_from")) & (_class_of(rule, F.col("BodyweightKg")) == F.col("WeightClassKg")))
    status = (
        F.when(F.col("WeightClassKg").isNull(), "unpublished").when(F.col("expected_class").isNull(), "unchecked")
        .when(F.col("expected_class") == F.col("WeightClassKg"), "right").when(earlier, "outdated").otherwise("wrong")
    )
    checked = in_force.withColumn("expected_class", expected)
    return checked.select("row_id", "rule.rule_id", "expected_class", status.alias("status")).dropDuplicates(["row_id"])
