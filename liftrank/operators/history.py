"""Results over the years: how records advanced, and how lifters did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftrank.functions.weight_class import weight_class
from liftrank.preset import LIFTS, MEASURE, POWERLIFTING, Preset

RECORD_GROUP = ["lift", "Sex", "weight_class", "Equipment"]


def record_history(entries: DataFrame, preset: Preset = POWERLIFTING) -> DataFrame:
    """Every raise of the record of a lift, sex, weight class and equipment, with who raised it.

    Each group's entries are first reduced to the best of each day, the lowest ``row_id`` winning ties,
    so repeated rows change nothing.  A day raises the record if its best exceeds all before it: the best
    of earlier years, carried over from one row for each year, and that of the year's earlier days.  Entries
    without a weight class are left out.
    """
    lifts = F.array(*[F.struct(F.lit(lift).alias("lift"), F.col(MEASURE[lift]).cast("double").alias("kg")) for lift in LIFTS])
    lifted = entries.select("row_id", "Name", "Sex", "Equipment", "Date", weight_class("Sex", "BodyweightKg", "Age", preset).alias("weight_class"), F.explode(lifts).alias("of"))
    lifted = lifted.where("weight_class is not null and of.kg > 0").select("*", "of.*")
    best = F.max(F.struct("kg", (-F.col("row_id")).alias("first"), "Name"))
    days = lifted.groupBy(*RECORD_GROUP, "Date").agg(best.alias("best")).withColumn("year", F.year("Date"))

    of_year = days.groupBy(*RECORD_GROUP, "year").agg(F.max("best.kg").alias("year_kg"))
    before_year = Window.partitionBy(*RECORD_GROUP).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    earlier_years = of_year.select(*[F.col(c).alias(f"y_{c}") for c in (*RECORD_GROUP, "year")], F.max("year_kg").over(before_year).alias("carried"))
    same = [days[c].eqNullSafe(earlier_years[f"y_{c}"]) for c in (*RECORD_GROUP, "year")]
    before_day = Window.partitionBy(*RECORD_GROUP, "year").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    record = F.greatest("carried", F.max("best.kg").over(before_day))  # ignores nulls
    raised = days.join(earlier_years, same).withColumn("previous_kg", record).where("previous_kg is null or best.kg > previous_kg")
    return raised.select(
        "lift", F.col("Sex").alias("sex"), "weight_class", F.col("Equipment").alias("equipment"), F.col("Date").alias("date"),
        "best.Name", (-F.col("best.first")).alias("row_id"), "best.kg", "previous_kg",
    )


def lifter_progression(entries: DataFrame) -> DataFrame:
    """Each lifter's best total of every year with one, and its change since the last such year.

    ``change`` reaches across years without a total and is null in the first year with one.
    """
    yearly = entries.where("TotalKg > 0").groupBy("Name", "Sex", F.year("Date").alias("year")).agg(F.max("TotalKg").cast("double").alias("best_total"))
    last = F.lag("best_total").over(Window.partitionBy("Name", "Sex").orderBy("year"))
    return yearly.withColumn("change", F.col("best_total") - last)
