"""Small invented workbooks in cell form. All names, companies and figures are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from ledgerloom.sources.tables import ProjectTables

CELLS = T.StructType([
    T.StructField("workbook_id", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("num", T.DoubleType()),
])
COMPANIES = "company_id bigint, name string, abrv string, class_id bigint"
CLASSES = "class_id bigint, abrv string"
FILES = ("workbook_id string, file_name string, modification_time timestamp, length bigint, "
         "received_at timestamp")
REGISTER = "file_id bigint, file_type_id int, file_name string, path string"
STAFF = ("staff_id bigint, name string, level string, rate decimal(18,6), company_id bigint, "
         "effective_date date, file_id bigint")

LABOR = "Labor Hours and Deliverables"
SETUP = "Task Order Setup"


def col(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def cell(wb, sheet, ref, value):
    """One cell from an Excel reference such as 'C1'; numbers print as a sheet shows them."""
    letters = "".join(ch for ch in ref if ch.isalpha())
    row = int(ref[len(letters):])
    if isinstance(value, (int, float)):
        text = str(int(value)) if float(value).is_integer() else repr(float(value))
        return (wb, sheet, row, col(letters), text, float(value))
    return (wb, sheet, row, col(letters), value, None)


def grid(wb, sheet, first_row, rows):
    """Cells of a block of rows; each row maps column letters to values."""
    out = []
    for i, row in enumerate(rows):
        for letters, value in row.items():
            if value is not None:
                out.append(cell(wb, sheet, f"{letters}{first_row + i}", value))
    return out


def mod_workbook(wb, title="Task 07 Mod 2: Site study", project="Project 4123",
                 period="10/01/19 to 09/30/20", subtasks=((1, "Field work"), (3, "."),
                                                          (2, "Reporting")),
                 labor=None, travel=None, expenses=None, sheets=("labor", "travel",
                                                                 "expenses")):
    """A mod workbook like the worked example, with parts replaceable."""
    out = []
    for ref, value in (("C1", title), ("C2", project), ("C3", period)):
        if value is not None:
            out.append(cell(wb, SETUP, ref, value))
    out += grid(wb, SETUP, 7, [{"B": n, "C": name} for n, name in subtasks])
    if "labor" in sheets:
        rows = labor if labor is not None else [
            {"F": "Acme", "G": "Acme", "H": "Borealis"},
            {"F": "Staff A", "G": "Staff B", "H": "Staff C", "I": "-"},
            {"F": 100, "G": 150.5, "H": 80},
            {"B": 1, "C": "Field work", "E": 0},
            {"B": 1.1, "C": "Survey", "D": "Survey report", "E": 16, "F": 10, "G": 2, "H": 4},
            {"B": 1.2, "C": "Analysis", "F": 0},
            {"C": "Subtotal", "E": 16},
            {"B": 2.1, "C": "Write-up", "E": 5, "H": 5},
            {"B": 2.2, "C": "Cut off", "E": 1, "F": 1},
            {}, {},
            {"C": "."},
        ]
        out += grid(wb, LABOR, 7, rows)
    if "travel" in sheets:
        rows = travel if travel is not None else [
            {"A": 1.1, "B": "Acme", "D": "Site visit", "U": 450.25},
            {"A": 2.1, "B": "Unlisted", "D": "Workshop", "U": 300},
            {"A": 2.2, "B": "Acme", "U": 10},
        ]
        out.append(cell(wb, "Travel", "A2", "Travel Budget"))
        out += grid(wb, "Travel", 23, rows)
    if "expenses" in sheets:
        rows = expenses if expenses is not None else [
            {"A": 2.1, "B": "Borealis", "D": "Sensors", "G": 1200},
        ]
        out.append(cell(wb, "Expenses", "A2", "Expenses Budget"))
        out += grid(wb, "Expenses", 19, rows)
    return out


def rate_workbook(wb, company_line, date_line, staff_rows, level_rows=()):
    out = [cell(wb, "Rates", "B4", company_line), cell(wb, "Rates", "B5", date_line)]
    out += grid(wb, "Rates", 8, [{"D": lv, "E": r} for lv, r in level_rows])
    out += grid(wb, "Rates", 10, [{"A": n, "B": lv, "C": r} for n, lv, r in staff_rows])
    return out


def tables(spark, cells, companies=None, classes=None, register=(), staff=(), files=None):
    companies = companies if companies is not None else [
        (1, "Acme", "ACM", 1), (2, "Borealis", "BOR", 3)]
    classes = classes if classes is not None else [(1, "Prime"), (2, "OBE"), (3, "SBE")]
    books = sorted({c[0] for c in cells})
    when = dt.datetime(2020, 1, 1)
    files = files if files is not None else [(b, b.rsplit("/", 1)[-1], when, 1, when)
                                             for b in books]
    return ProjectTables(
        cells=spark.createDataFrame(cells, CELLS),
        files=spark.createDataFrame(files, FILES),
        companies=spark.createDataFrame(companies, COMPANIES),
        company_classes=spark.createDataFrame(classes, CLASSES),
        staff_rate_log=spark.createDataFrame(list(staff), STAFF),
        file_register=spark.createDataFrame(list(register), REGISTER),
    )
