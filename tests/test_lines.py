from ledgerloom import layouts as L
from ledgerloom.operators.lines import expense_lines, travel_lines
from ledgerloom.session import checkpoint_root


def test_outline_numbers_may_be_text(spark):
    # Made-up outline numbers: (text, number); only whole decimal numbers count.
    outlines = [("2.10", None), ("1.1", 1.1), ("1.1a", None), ("1.1d", None), ("NaN", None), (" 3 ", None), ("-1.9", None)]
    cells = []
    for sheet, first, cost in ((L.TRAVEL_SHEET, L.TRAVEL_FIRST_ROW, 21), (L.EXPENSES_SHEET, L.EXPENSES_FIRST_ROW, 7)):
        for i, (text, num) in enumerate(outlines):
            cells += [("w", sheet, first + i, 1, text, num), ("w", sheet, first + i, 2, "Acme", None),
                      ("w", sheet, first + i, 4, "Trip", None), ("w", sheet, first + i, cost, "5", 5.0)]
    df = spark.createDataFrame(cells, "workbook_id string, sheet string, row_no int, col_no int, text string, num double")
    want = [("2.10", 2), ("1.1", 1), (" 3 ", 3), ("-1.9", -1)]
    assert [(r.travel_no, r.sub_no) for r in travel_lines(df).orderBy("row_no").collect()] == want
    assert [(r.expense_no, r.sub_no) for r in expense_lines(df).orderBy("row_no").collect()] == want


def test_checkpoint_folder_stays_the_same(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
