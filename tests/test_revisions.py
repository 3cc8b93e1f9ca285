"""Repeated workbooks: true copies and changed versions, on hand-built cells."""

from ledgerloom.plans.revisions import repeated_workbook_changes
from tests.fixtures import CELLS, mod_workbook, rate_workbook


def test_copies_and_changed_versions(spark):
    first = mod_workbook("file:/b")

    def version(name, change=lambda cells: cells):
        return change([(name, *c[1:]) for c in first])

    # Made-up corrections: one cell with another text, one more cell and one less.
    def corrected(cells):
        return [*(c[:4] + ("Survey ",) + c[5:] if c[4] == "Survey" else c for c in cells if c[4] != "Sensors"),
                (cells[0][0], "Notes", 1, 1, "new", None)]

    rates = [("Ann", "Senior", 100)]
    stored = [*first, *first[:9], *reversed(version("file:/c")), *version("file:/d", corrected),
              *rate_workbook("file:/r1", "Company: Acme", "04/01/19", rates),
              *rate_workbook("file:/r0", "Company: acme", "04/01/19", rates),
              *mod_workbook("file:/other", title="Task 07 Mod 02: Site study"), *mod_workbook("file:/x", period="TBD"),
              *mod_workbook("file:/y", period="TBD")]
    uploaded = [*version("file:/a", corrected), *version("file:/a2"),
                *rate_workbook("file:/q", "Company: Acme", "From 04/01/19", rates),
                *mod_workbook("file:/n2", title="Task 9 Mod 1: New"), *mod_workbook("file:/n1", title="Task 9 Mod 1: New")]
    found = repeated_workbook_changes(spark.createDataFrame(stored, CELLS).repartition(5),
                                      spark.createDataFrame(uploaded, CELLS))
    assert sorted(map(tuple, found.collect())) == [
        ("file:/a", "mod", "file:/b", False, 1, 1, 1), ("file:/a2", "mod", "file:/b", True, 0, 0, 0),
        ("file:/c", "mod", "file:/b", True, 0, 0, 0), ("file:/d", "mod", "file:/b", False, 1, 1, 1),
        ("file:/n2", "mod", "file:/n1", True, 0, 0, 0), ("file:/q", "rate", "file:/r1", False, 0, 0, 1)]


def test_nothing_repeated(spark):
    empty = spark.createDataFrame([], CELLS)
    assert repeated_workbook_changes(spark.createDataFrame(mod_workbook("file:/b"), CELLS), empty).collect() == []
