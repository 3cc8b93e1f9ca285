"""Looking up what was in force on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(asked: DataFrame, dated: DataFrame, on: Sequence[str], day: str, since: str) -> DataFrame:
    """Each distinct (``on``, ``day``) of ``asked`` with the row of ``dated`` that is in force then: the one of the same
    ``on`` with the latest ``since`` not after ``day``. Days on which nothing is in force yet, and null keys, give no row.

    ``dated`` has one row for each ``on`` and ``since``; its other columns are returned. Asked days and dated rows go through
    one ordered stream per key, which carries the last dated row forward. A key holds at most two rows
    for each day of the calendar, however many rows ask for it, and no day is paired with every date.
    """
    values = [c for c in dated.columns if c not in on]
    known = dated.select(*on, F.col(since).alias("_at"), F.lit(0).alias("_asks"), F.struct(*values).alias("_value"))
    wanted = asked.select(*on, F.col(day).alias("_at")).distinct().select(
        "*", F.lit(1).alias("_asks"), F.lit(None).cast(known.schema["_value"].dataType).alias("_value"))
    both = known.union(wanted).dropna(subset=[*on, "_at"])
    so_far = Window.partitionBy(*on).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
    return found.filter("_asks = 1 AND _value IS NOT NULL").select(*on, F.col("_at").alias(day), "_value.*")
