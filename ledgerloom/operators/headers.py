"""Header records of mod and rate workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    colon_field, last_three_digits, nth_digit_run, nth_short_date, numeric_order,
)


def mod_header(profile: DataFrame) -> DataFrame:
    """Each mod workbook's header, from C1 (title), C2 (project) and C3 (period).

    task_no and event_no are the first and second digit runs of the title, name is its
    text after the first ':' (up to a second one), proj_no the last three digits of the
    project text, and the dates the first two mm/dd/yy matches of the period. A workbook
    missing any of these has no header row.
    """
    mods = profile.filter(F.col("has_setup"))
    out = mods.select(
        "workbook_id",
        nth_digit_run(F.col("c1"), 0).alias("task_no"),
        nth_digit_run(F.col("c1"), 1).alias("event_no"),
        last_three_digits(F.col("c2")).alias("proj_no"),
        colon_field(F.col("c1")).alias("name"),
        nth_short_date(F.col("c3"), 0).alias("start_date"),
        nth_short_date(F.col("c3"), 1).alias("end_date"),
        F.lit(True).alias("active"),
    ).withColumn(
        "stored_file_name",
        F.concat(F.lit("MOD"), "event_no", F.lit("_"), "proj_no", F.lit("-"), "task_no"),
    )
    complete = (F.col("event_no").isNotNull() & F.col("proj_no").isNotNull()
                & F.col("name").isNotNull() & F.col("start_date").isNotNull()
                & F.col("end_date").isNotNull())
    return out.filter(complete)


def with_event_order(df: DataFrame) -> DataFrame:
    """Adds ``event_num``, the event number as a number, for 'first mod' rules."""
    return df.withColumn("event_num", numeric_order(F.col("event_no")))


def rate_header(profile: DataFrame) -> DataFrame:
    """Each rate workbook's company (B4 after 'Company:') and effective date (first mm/dd/yy
    in B5). A workbook missing either has no header row."""
    rates = profile.filter(F.col("has_rates"))
    out = rates.select(
        "workbook_id",
        colon_field(F.col("b4")).alias("company"),
        nth_short_date(F.col("b5"), 0).alias("effective_date"),
    )
    return out.filter(F.col("company").isNotNull() & F.col("effective_date").isNotNull())
