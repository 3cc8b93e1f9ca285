"""One row per workbook with what the load needs to classify it.

A single aggregation over the cell table yields, per workbook: which sheets it has, the
labor sheet's end markers, and the header cells of both workbook kinds. The aggregation is
partial per task before its shuffle, so a workbook holding a large share of all cells
costs no more than others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L


def _at(sheet: str, row: int, col: int):
    return (F.col("sheet") == sheet) & (F.col("row_no") == row) & (F.col("col_no") == col)


def _header_spots() -> dict:
    return {
        "c1": _at(L.SETUP_SHEET, 1, L.SETUP_TEXT_COL),
        "c2": _at(L.SETUP_SHEET, 2, L.SETUP_TEXT_COL),
        "c3": _at(L.SETUP_SHEET, 3, L.SETUP_TEXT_COL),
        "b4": _at(L.RATES_SHEET, L.RATE_COMPANY_ROW, L.RATE_HEADER_COL),
        "b5": _at(L.RATES_SHEET, L.RATE_DATE_ROW, L.RATE_HEADER_COL),
    }


def header_cells(cells: DataFrame) -> DataFrame:
    """The cells that hold header texts. A profile of them is enough to read headers, and the
    filter reaches the Parquet scan."""
    return cells.filter(reduce(or_, _header_spots().values()))


def workbook_profile(cells: DataFrame) -> DataFrame:
    """Columns: workbook_id, has_setup, has_labor, has_travel, has_expenses, has_rates,
    end_col (first '-' in labor row 8 within A..Z), dot_row (first '.' in labor column C
    from row 7), c1, c2, c3 (setup header texts), b4, b5 (rate header texts)."""
    sheet = F.col("sheet")
    labor = sheet == L.LABOR_SHEET
    end_mark = (labor & (F.col("row_no") == L.LABOR_STAFF_ROW)
                & F.col("col_no").between(1, L.LABOR_LAST_COL)
                & (F.col("text") == L.LABOR_END_MARK))
    dot = (labor & (F.col("col_no") == 3) & (F.col("row_no") >= L.LABOR_FIRST_ROW)
           & (F.col("text") == L.SEPARATOR))
    flags = cells.groupBy("workbook_id").agg(
        F.max(sheet == L.SETUP_SHEET).alias("has_setup"),
        F.max(labor).alias("has_labor"),
        F.max(sheet == L.TRAVEL_SHEET).alias("has_travel"),
        F.max(sheet == L.EXPENSES_SHEET).alias("has_expenses"),
        F.max(sheet == L.RATES_SHEET).alias("has_rates"),
        F.min(F.when(end_mark, F.col("col_no"))).alias("end_col"),
        F.min(F.when(dot, F.col("row_no"))).alias("dot_row"),
    )
    # Header texts come from five fixed cells, so only those few rows reach the string
    # aggregate; the pass over all cells above stays a hash aggregate of flags and numbers.
    texts = header_cells(cells).groupBy("workbook_id").agg(
        *[F.max(F.when(cond, F.col("text"))).alias(name) for name, cond in _header_spots().items()])
    return flags.join(texts, "workbook_id", "left")
