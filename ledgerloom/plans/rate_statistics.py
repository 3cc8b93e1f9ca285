"""Statistics of the rate history that grow with it, without reading it again.

Each load adds a small summary of every rate sheet it stores: the number of lines, a sketch of the distinct names, and
how many rates fall into each of many narrow ranges. Summaries of any number of sheets merge into one,
so head counts and medians come from the summaries alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import stable_id

# Each range of rates ends this much above its start, so a median is off by half as much at most.
RANGE_WIDTH = 1.02

# The estimated number of names has a standard error of about 0.8 %.
NAME_SKETCH_BITS = 14


def _range(rate: Column) -> Column:
    """The number of the range that holds ``rate``. Ranges are ordered like rates, with 0 for none and negative ones mirrored."""
    size = F.floor(F.log(F.abs(rate).cast("double")) / math.log(RANGE_WIDTH)) + 10_000
    return (F.signum(rate.cast("double")) * F.when(rate == 0, 0).otherwise(size)).cast("int")


def _middle(number: Column) -> Column:
    middle = F.pow(F.lit(RANGE_WIDTH), F.abs(number) - 10_000 + 0.5)
    return F.when(number == 0, 0.0).otherwise(F.signum(number.cast("double")) * middle)


def sheet_statistics(staff: DataFrame) -> DataFrame:
    """A summary for each rate sheet (``file_id``) and company in stored rate lines."""
    per_range = staff.groupBy("file_id", "company_id", _range(F.col("rate")).alias("range")).agg(
        F.count("*").alias("lines"), F.hll_sketch_agg("name", NAME_SKETCH_BITS).alias("names"))
    return per_range.groupBy("file_id", "company_id").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("names").alias("names"),
        F.map_from_entries(F.collect_list(F.struct("range", "lines"))).alias("rates")).select(
        stable_id("rate_statistics", "file_id", "company_id").alias("statistics_id"), "company_id", "lines", "names", "rates")


def company_statistics(summaries: DataFrame) -> DataFrame:
    """Per company: ``lines``, the estimated number of distinct ``names``, and the estimated ``median`` rate, the smallest
    that at least half of the lines don't exceed."""
    totals = summaries.groupBy("company_id").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("names")).cast("double").alias("names"))
    ranges = summaries.select("company_id", F.explode("rates").alias("range", "n")).groupBy("company_id", "range").agg(
        F.sum("n").alias("n"))
    company = Window.partitionBy("company_id")  # holds one row per range
    so_far = F.sum("n").over(company.orderBy("range"))
    median = (ranges.withColumn("reached", 2 * so_far >= F.sum("n").over(company)).filter("reached")
              .groupBy("company_id").agg(_middle(F.min("range")).alias("median")))
    return totals.join(median, totals["company_id"].eqNullSafe(median["company_id"])).select(
        totals["company_id"], "lines", "names", "median")
