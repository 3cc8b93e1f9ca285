"""Cost-line lookups and rate comparisons that join lines to the master or the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.as_of import as_of
from ledgerloom.operators.master import CompanyMaster


def company_lookup(labor_cost: DataFrame, travel: DataFrame, expenses: DataFrame,
                   master: CompanyMaster) -> DataFrame:
    """Labor, travel and expense cost lines with the master id of their exact company."""
    cols = ["workbook_id", "row_no", "company", "cost"]
    lines = (labor_cost.select(*cols, F.lit("labor").alias("line_type"))
             .unionByName(travel.select(*cols, F.lit("travel").alias("line_type")))
             .unionByName(expenses.select(*cols, F.lit("expense").alias("line_type"))))
    names = master.by_name().select(F.col("name").alias("master_name"), "company_id")
    out = lines.join(names, lines["company"] == names["master_name"], "left")
    return out.select("workbook_id", "line_type", "row_no", "company", "company_id",
                      F.col("company_id").isNotNull().alias("matched"),
                      F.col("cost").cast("decimal(38,10)").alias("cost"))


def labor_rate_drift(roster: DataFrame, header: DataFrame, staff: DataFrame,
                     master: CompanyMaster) -> DataFrame:
    """Each priced staff column of a mod against the stored rate effective at its start.

    The history is first reduced to one rate per name, company and date. The rate in force is
    looked up once per person, company and start date, however many mods share them.
    """
    cols = roster.filter(F.col("staff").isNotNull() & F.col("rate").isNotNull()).join(
        header.select("workbook_id", "start_date"), "workbook_id")
    names = master.by_name().select(F.col("name").alias("master_name"), "company_id")
    cols = cols.join(names, cols["company"] == names["master_name"], "left").drop(
        "master_name")
    dated = staff.groupBy(F.col("name").alias("staff"), "company_id", "effective_date").agg(
        F.max("rate").alias("stored_rate"))
    person = ["staff", "company_id"]
    in_force = as_of(cols, dated, person, "start_date", "effective_date").drop("effective_date")
    out = cols.join(in_force, [*person, "start_date"], "left")
    stored = F.col("stored_rate")
    status = (F.when(F.col("company_id").isNull(), F.lit("no_company"))
              .when(stored.isNull(), F.lit("no_rate"))
              .when(F.col("rate") == stored, F.lit("match")).otherwise(F.lit("differs")))
    return out.select("workbook_id", "col_no", "staff", "company_id", "rate",
                      stored.alias("stored_rate"),
                      (F.col("rate") - stored).cast("decimal(19,6)").alias("diff"),
                      status.alias("status"))


def level_rate_card(level: DataFrame, checked: DataFrame) -> DataFrame:
    """Each company's latest published rate per exact level from accepted rate sheets."""
    ok = checked.filter(F.col("status") == "ok").select("workbook_id", "company_id",
                                                        "effective_date")
    rates = level.join(ok, "workbook_id")
    best = rates.groupBy("company_id", "level").agg(
        F.max(F.struct("effective_date", "rate")).alias("b"))
    return best.select("company_id", "level", F.col("b.rate").alias("rate"),
                       F.col("b.effective_date").alias("effective_date"))


def level_rate_exceptions(staff_lines: DataFrame, level: DataFrame) -> DataFrame:
    """Staff lines priced above their level's rate in the same rate workbook."""
    caps = level.groupBy("workbook_id", "level").agg(F.max("rate").alias("level_rate"))
    out = staff_lines.join(caps, ["workbook_id", "level"]).filter(
        F.col("rate") > F.col("level_rate"))
    return out.select("workbook_id", "row_no", "name", "level", "rate", "level_rate",
                      (F.col("rate") - F.col("level_rate")).cast("decimal(19,6)").alias(
                          "excess"))


def staff_hours_by_company(hours: DataFrame) -> DataFrame:
    """Priced hours and cost per exact staff and company text; null texts group too."""
    cost = F.col("hours") * F.col("rate")
    return hours.groupBy("staff", "company").agg(
        F.sum("hours").alias("hours"), F.sum(cost).cast("decimal(38,10)").alias("cost"),
        F.count_distinct("workbook_id").alias("mods"))


def unpriced_hours(hours: DataFrame) -> DataFrame:
    """Nonzero hours in staff columns lacking a rate or a company."""
    no_rate = F.col("rate").isNull()
    no_company = F.col("company").isNull()
    problem = (F.when(no_rate & no_company, F.lit("both")).when(no_rate, F.lit("no_rate"))
               .when(no_company, F.lit("no_company")))
    out = hours.filter((no_rate | no_company) & (F.col("hours") != 0))
    return out.select("workbook_id", "row_no", "col_no", "staff", "company", "hours",
                      problem.alias("problem"))


def rate_sheet_coverage(drift: DataFrame) -> DataFrame:
    """Per mod workbook: priced staff columns, how many have a stored rate effective at the
    mod's start for the same name and company, and that share."""
    out = drift.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count("stored_rate").alias("covered"),
        F.sum(F.when(F.col("status") == "match", 1).otherwise(0)).cast("bigint").alias(
            "matching"))
    return out.withColumn("coverage", F.col("covered") / F.col("columns"))
