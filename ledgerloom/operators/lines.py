"""Line items of the setup, travel, expense and rate sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.functions import truncate_toward_zero, to_decimal
from ledgerloom.functions.numbers import COST, RATE, text_number
from ledgerloom.sources.cells import region


def subtask_lines(cells: DataFrame) -> DataFrame:
    """Subtasks declared on the setup sheet: B a number, C a name other than '.'.
    A '.' row is skipped and reading goes on below it."""
    rows = region(cells, L.SETUP_SHEET, L.SUBTASK_FIRST_ROW, L.SUBTASK_COLS, numeric=["b"])
    keep = (F.col("b_num").isNotNull() & F.col("c").isNotNull()
            & (F.col("c") != F.lit(L.SEPARATOR)))
    return rows.filter(keep).select(
        "workbook_id", "row_no",
        truncate_toward_zero(F.col("b_num")).alias("sub_no"),
        F.col("c").alias("name"),
        F.lit(True).alias("active"),
    )


def _cost_lines(cells: DataFrame, sheet: str, first_row: int, cols: dict,
                number: str) -> DataFrame:
    rows = region(cells, sheet, first_row, cols, numeric=["cost"])
    outline = text_number(F.col("a"))
    complete = (F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("d").isNotNull()
                & F.col("cost").isNotNull() & outline.isNotNull())
    return rows.filter(complete).select(
        "workbook_id", "row_no",
        F.col("a").alias(number),
        F.col("b").alias("company"),
        F.col("d").alias("name"),
        to_decimal(F.col("cost_num"), COST).alias("cost"),
        truncate_toward_zero(outline).alias("sub_no"),
    )


def travel_lines(cells: DataFrame) -> DataFrame:
    """Complete travel lines (A, B, D and U present, A a number or a text
    that is one). cost is null when U
    holds text."""
    return _cost_lines(cells, L.TRAVEL_SHEET, L.TRAVEL_FIRST_ROW, L.TRAVEL_COLS, "travel_no")


def expense_lines(cells: DataFrame) -> DataFrame:
    """Complete expense lines (A, B, D and G present, A a number or a text
    that is one). cost is null when G
    holds text."""
    return _cost_lines(cells, L.EXPENSES_SHEET, L.EXPENSES_FIRST_ROW, L.EXPENSES_COLS,
                       "expense_no")


def staff_rate_rows(cells: DataFrame) -> DataFrame:
    """Rows of the rates sheet with name, level and rate present, rate text or number."""
    rows = region(cells, L.RATES_SHEET, L.STAFF_FIRST_ROW, L.STAFF_COLS, numeric=["c"])
    return rows.filter(F.col("a").isNotNull() & F.col("b").isNotNull()
                       & F.col("c").isNotNull())


def staff_rates(cells: DataFrame) -> DataFrame:
    """Complete staff rate lines: name, level and a numeric rate."""
    return staff_rate_rows(cells).filter(F.col("c_num").isNotNull()).select(
        "workbook_id", "row_no",
        F.col("a").alias("name"),
        F.col("b").alias("level"),
        to_decimal(F.col("c_num"), RATE).alias("rate"),
    )


def level_rates(cells: DataFrame) -> DataFrame:
    """The per-level rate table: level text in D and a numeric rate in E."""
    rows = region(cells, L.RATES_SHEET, L.LEVEL_FIRST_ROW, L.LEVEL_COLS, numeric=["e"])
    return rows.filter(F.col("d").isNotNull() & F.col("e_num").isNotNull()).select(
        "workbook_id", "row_no",
        F.col("d").alias("level"),
        to_decimal(F.col("e_num"), RATE).alias("rate"),
    )
