"""Whether people can work the hours that mods book for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS_A_DAY = 8
LOAD = "decimal(38,6)"


def booked_per_day(staff_hours: DataFrame, mods: DataFrame) -> DataFrame:
    """Each mod's hours for a person as ``staff``, ``first``, ``last`` and hours ``a_day``, spread evenly over the mod's
    period. A period that ends before it starts counts as its first day. Rows without a name and mods without hours for the
    person are left out."""
    totals = staff_hours.filter(F.col("staff").isNotNull()).groupBy("workbook_id", "staff").agg(
        F.sum("hours").alias("total")).filter("total <> 0")
    last = F.greatest("start_date", "end_date")
    days = F.date_diff(last, "start_date") + 1
    return totals.join(mods.select("workbook_id", "start_date", "end_date"), "workbook_id").select(
        "staff", F.col("start_date").alias("first"), last.alias("last"),
        F.round(F.col("total") / days, 6).cast(LOAD).alias("a_day"))


def overbooked_staff(staff_hours: DataFrame, mods: DataFrame, limit: int = HOURS_A_DAY) -> DataFrame:
    """Per person, every longest run of days on which overlapping mods book more than ``limit`` hours: the greatest load,
    the hours beyond the limit, and the number of mods that book the person on any of these days.

    A person's load only changes where a mod starts or has ended. These changes are summed per day before they are
    put in order, so a name that all mods share still has no more rows than the calendar has days.
    """
    booked = booked_per_day(staff_hours, mods)
    one, none = F.lit(1), F.lit(0)
    changes = booked.select("staff", F.stack(
        F.lit(2), "first", "a_day", one, none, F.date_add("last", 1), -F.col("a_day"), none, one)
        .alias("day", "change", "starts", "ends"))
    daily = changes.groupBy("staff", "day").agg(*[F.sum(c).alias(c) for c in ("change", "starts", "ends")])

    order = Window.partitionBy("staff").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    spans = daily.select("staff", "day", "starts", F.date_sub(F.lead("day").over(order), 1).alias("last"),
                         F.sum("change").over(so_far).cast(LOAD).alias("load"),
                         F.sum(F.col("starts") - F.col("ends")).over(so_far).alias("active"))
    over = F.col("load") > limit
    runs = spans.withColumn("run", F.count_if(~over).over(so_far)).filter(over)
    excess = (F.col("load") - limit) * (F.date_diff("last", "day") + 1)
    before = F.min(F.struct("day", (F.col("active") - F.col("starts")).alias("mods")))["mods"]
    return runs.groupBy("staff", "run").agg(
        F.min("day").alias("first_day"), F.max("last").alias("last_day"), F.max("load").alias("peak"),
        F.sum(excess).cast(LOAD).alias("excess"), (before + F.sum("starts")).alias("mods")).drop("run")
