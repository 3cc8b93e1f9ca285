"""Pricing the labor sheet: staff columns, work rows, hours, costs and their sums.

The sheet is a matrix of work rows by staff columns. One aggregate turns its cells into one
row per sheet row, with the hours as an array. Joined once to what holds for its whole sheet (end marks,
staff columns), each row then prices itself: hours, costs and sums per company need no further
shuffle, and hours become rows of their own only where a result asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import layouts as L
from ledgerloom.functions import print_number, to_decimal, truncate_toward_zero
from ledgerloom.functions.numbers import COST, HOURS, RATE, STAFF_COST
from ledgerloom.sources.cells import region, sheet_cells


def labor_roster(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per staff column, F up to the column before the '-' end mark in row 8:
    company (row 7), staff (row 8) and rate (row 9, numeric) as the sheet has them."""
    cols = profile.filter(F.col("has_labor") & F.col("end_col").isNotNull()).select(
        "workbook_id",
        F.explode(F.when(F.col("end_col") > L.LABOR_FIRST_STAFF_COL,
                         F.sequence(F.lit(L.LABOR_FIRST_STAFF_COL), F.col("end_col") - 1))
                  ).alias("col_no"),
    )
    head = sheet_cells(cells, L.LABOR_SHEET, L.LABOR_COMPANY_ROW, L.LABOR_RATE_ROW).filter(
        F.col("col_no").between(L.LABOR_FIRST_STAFF_COL, L.LABOR_LAST_COL - 1))
    row = F.col("row_no")
    head = head.groupBy("workbook_id", "col_no").agg(
        F.max(F.when(row == L.LABOR_COMPANY_ROW, F.col("text"))).alias("company"),
        F.max(F.when(row == L.LABOR_STAFF_ROW, F.col("text"))).alias("staff"),
        F.max(F.when(row == L.LABOR_RATE_ROW, F.col("num"))).alias("rate_num"),
    )
    return cols.join(head, ["workbook_id", "col_no"], "left").select(
        "workbook_id", "col_no", "company", "staff",
        to_decimal(F.col("rate_num"), RATE).alias("rate"),
    )


def labor_sheets(profile: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per labor sheet that has both end marks: ``dot_row``, and its staff columns from F on
    as an array. Write it as a table before joining rows to it: Spark then knows its size, broadcasts it if it is
    small, and can otherwise split the rows of a hot workbook."""
    columns = roster.groupBy("workbook_id").agg(
        F.sort_array(F.collect_list(F.struct("col_no", "staff", "company", "rate"))).alias("columns"))
    marked = profile.filter("has_labor AND end_col IS NOT NULL AND dot_row IS NOT NULL")
    return marked.select("workbook_id", "dot_row").join(columns, "workbook_id", "left")


def labor_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Candidate work rows: from row 7 to four rows above the first '.' in column C, with B present and
    E not the number 0. ``b_num`` is null when B holds text.

    ``hours`` has an entry for each filled cell under a staff column, from left to right: ``col_no``, ``staff``,
    ``company``, the column's ``rate``, ``hours`` (null for text) and their ``cost``. Other columns of ``sheets`` are kept.
    """
    col = F.col("col_no")
    hours = F.collect_set(F.when(col >= L.LABOR_FIRST_STAFF_COL, F.struct("col_no", "num")))
    rows = region(cells, L.LABOR_SHEET, L.LABOR_FIRST_ROW, L.LABOR_ROW_COLS, numeric=["b", "e"],
                  more_columns=range(L.LABOR_FIRST_STAFF_COL, L.LABOR_LAST_COL), more=[hours.alias("filled")])
    rows = rows.join(sheets, "workbook_id")
    keep = ((F.col("row_no") < F.col("dot_row") - L.LABOR_TAIL_ROWS)
            & F.col("b").isNotNull() & ~F.col("e_num").eqNullSafe(F.lit(0.0)))

    def entry(cell: Column) -> Column:
        column = F.get("columns", cell["col_no"] - L.LABOR_FIRST_STAFF_COL)
        hours = to_decimal(cell["num"], HOURS)
        return F.struct(cell["col_no"].alias("col_no"), column["staff"].alias("staff"), column["company"].alias("company"),
                        column["rate"].alias("rate"), hours.alias("hours"), (hours * column["rate"]).alias("cost"),
                        cell["num"].isNull().alias("is_text"))

    under_staff = F.filter(F.sort_array("filled"), lambda c: c["col_no"] < L.LABOR_FIRST_STAFF_COL + F.size("columns"))
    return (rows.filter(keep).withColumn("hours", F.coalesce(F.transform(under_staff, entry), F.array()))
            .drop("filled", "columns", "dot_row", "e", "e_num"))


def labor_work_items(rows: DataFrame, *more: str) -> DataFrame:
    """Priced work rows (numeric B): outline number printed shortest, subtask number,
    description and deliverable, and the columns named in ``more``."""
    return rows.filter(F.col("b_num").isNotNull()).select(
        "workbook_id", "row_no",
        truncate_toward_zero(F.col("b_num")).alias("sub_no"),
        print_number(F.col("b_num")).alias("work_no"),
        F.col("c").alias("work_name"),
        F.col("d").alias("deliv_name"),
        F.lit(True).alias("active"), *more,
    )


def labor_staff_hours(rows: DataFrame) -> DataFrame:
    """Long-form hours: one row per work row and staff column whose cell is a number
    (zero kept)."""
    cells = rows.filter(F.col("b_num").isNotNull()).select("workbook_id", "row_no", F.explode("hours").alias("cell"))
    return cells.filter("NOT cell.is_text").select(
        "workbook_id", "row_no", "cell.col_no", "cell.staff", "cell.company", "cell.hours", "cell.rate")


def labor_staff_cost(hours: DataFrame) -> DataFrame:
    """Hours times the column's rate (exact decimal), for columns that have a rate."""
    return hours.filter(F.col("rate").isNotNull()).select(
        "workbook_id", "row_no", "col_no", "staff", "company", "hours", "rate",
        (F.col("hours") * F.col("rate")).alias("cost"),
    )


def company_costs(hours: Column) -> Column:
    """Cost per company text of one work row, as an array; every column counts, even a repeated name."""
    priced = F.filter(hours, lambda h: h["company"].isNotNull() & h["cost"].isNotNull())

    def total(company: Column) -> Column:
        own = F.filter(priced, lambda h: h["company"] == company)
        return F.aggregate(own, F.lit(0).cast(COST), lambda sum, h: (sum + h["cost"]).cast(COST))

    companies = F.array_distinct(F.transform(priced, lambda h: h["company"]))
    return F.transform(companies, lambda c: F.struct(c.alias("company"), total(c).alias("cost")))


def labor_company_cost(rows: DataFrame, *more: str) -> DataFrame:
    """Cost per work row and company text, with the columns named in ``more``."""
    return rows.filter(F.col("b_num").isNotNull()).select(
        "workbook_id", "row_no", F.inline(company_costs(F.col("hours"))), *more)


def labor_summary(rows: DataFrame) -> DataFrame:
    """One row per work item with the maps staff_hours, staff_cost and company_cost.

    Columns with a null staff name stay out of the staff maps; for a repeated name the rightmost
    column with a value wins. A work row with nothing priced gets empty maps, never nulls.
    """
    def by_staff(value: str, dtype: str) -> Column:
        named = F.filter("hours", lambda h: h["staff"].isNotNull() & h[value].isNotNull())
        last = F.filter(named, lambda h: ~F.exists(
            named, lambda other: (other["staff"] == h["staff"]) & (other["col_no"] > h["col_no"])))
        return F.map_from_entries(F.transform(last, lambda h: F.struct(h["staff"], h[value].cast(dtype))))

    return labor_work_items(
        rows.withColumn("staff_hours", by_staff("hours", HOURS))
        .withColumn("staff_cost", by_staff("cost", STAFF_COST))
        .withColumn("company_cost", F.map_from_entries(company_costs(F.col("hours")))),
        "staff_hours", "staff_cost", "company_cost")
