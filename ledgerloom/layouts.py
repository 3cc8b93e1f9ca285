"""Where things sit in the two workbook kinds. Rows and columns count from 1 (A = 1)."""

# Sheet names of a mod workbook.
SETUP_SHEET = "Task Order Setup"
LABOR_SHEET = "Labor Hours and Deliverables"
TRAVEL_SHEET = "Travel"
EXPENSES_SHEET = "Expenses"
# Sheet name of a rate workbook.
RATES_SHEET = "Rates"

# Setup sheet: C1 title, C2 project text, C3 period text; subtasks from row 7 in B and C.
SETUP_TEXT_COL = 3
SUBTASK_FIRST_ROW = 7
SUBTASK_COLS = {"b": 2, "c": 3}
SEPARATOR = "."

# Labor sheet: rows 7, 8, 9 hold company, staff name and rate per staff column from F;
# the staff columns end at the first '-' in row 8 within A..Z. Work rows start at row 7
# and end three rows above the first '.' in column C. Those before row 10 hold headings.
LABOR_COMPANY_ROW, LABOR_STAFF_ROW, LABOR_RATE_ROW = 7, 8, 9
LABOR_FIRST_STAFF_COL = 6
LABOR_LAST_COL = 26
LABOR_FIRST_ROW = 7
LABOR_FIRST_WORK_ROW = 10
LABOR_END_MARK = "-"
LABOR_TAIL_ROWS = 3
LABOR_ROW_COLS = {"b": 2, "c": 3, "d": 4, "e": 5}

# Travel and expense lines: outline number, company, description, cost.
TRAVEL_FIRST_ROW = 23
TRAVEL_COLS = {"a": 1, "b": 2, "d": 4, "cost": 21}
EXPENSES_FIRST_ROW = 19
EXPENSES_COLS = {"a": 1, "b": 2, "d": 4, "cost": 7}

# Rates sheet: B4 "Company: NAME", B5 text holding the effective date; staff lines from
# row 10 in A, B, C; level rates from row 8 in D, E.
RATE_HEADER_COL = 2
RATE_COMPANY_ROW, RATE_DATE_ROW = 4, 5
STAFF_FIRST_ROW = 10
STAFF_COLS = {"a": 1, "b": 2, "c": 3}
LEVEL_FIRST_ROW = 8
LEVEL_COLS = {"d": 4, "e": 5}

# File types in the file register.
RATE_FILE_TYPE = 1
MOD_FILE_TYPE = 2
