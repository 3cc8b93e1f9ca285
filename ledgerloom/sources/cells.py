"""Reading the sparse cell table: sheet filters, rectangular regions and de-duplication.

The cell table has one row per non-empty cell:
``workbook_id, sheet, row_no, col_no, text, num``. A cell may be delivered more than once;
copies are equal in every column. Regions are built with one conditional aggregate per
field, grouped by ``(workbook_id, row_no)``, so copies collapse for free and a workbook
with many rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["workbook_id", "sheet", "row_no", "col_no"]


def sheet_cells(cells: DataFrame, sheet: str, first_row: int | None = None,
                last_row: int | None = None, cols: Iterable[int] | None = None) -> DataFrame:
    """Cells of one sheet, optionally bounded by rows and columns. The predicates reach
    the Parquet scan."""
    cond = F.col("sheet") == F.lit(sheet)
    if first_row is not None:
        cond &= F.col("row_no") >= first_row
    if last_row is not None:
        cond &= F.col("row_no") <= last_row
    if cols is not None:
        cond &= F.col("col_no").isin(sorted(set(cols)))
    return cells.filter(cond)


def region(cells: DataFrame, sheet: str, first_row: int, fields: Mapping[str, int],
           last_row: int | None = None, numeric: Iterable[str] = (),
           more_columns: Iterable[int] = (), more: Iterable[Column] = ()) -> DataFrame:
    """One row per workbook and sheet row having a cell in the listed columns.

    ``fields`` maps a field name to a column number. Each field gives a text column named
    after it; fields listed in ``numeric`` also give ``<name>_num`` holding the cell's
    number (null for text cells). ``more`` holds further aggregates over a row's cells, which
    may also use those of ``more_columns``.
    """
    numeric = set(numeric)
    aggs = []
    for name, col in fields.items():
        here = F.col("col_no") == F.lit(col)
        aggs.append(F.max(F.when(here, F.col("text"))).alias(name))
        if name in numeric:
            aggs.append(F.max(F.when(here, F.col("num"))).alias(f"{name}_num"))
    picked = sheet_cells(cells, sheet, first_row, last_row, [*fields.values(), *more_columns])
    return picked.groupBy("workbook_id", "row_no").agg(*aggs, *more)


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Each workbook cell once; any copy may be kept since copies are equal."""
    return cells.dropDuplicates(CELL_KEY)


def sheet_region(cells: DataFrame, sheet: str, first_row: int,
                 fields: Mapping[str, int]) -> DataFrame:
    """A rectangular region of ``sheet`` from row ``first_row`` down, one string column per
    field (null where the cell is absent). Text is returned exactly."""
    return region(cells, sheet, first_row, fields).select(
        "workbook_id", "row_no", *fields.keys())
