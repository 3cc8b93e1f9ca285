"""The rate load and the current rate sheet on hand-built rate workbooks."""

import datetime as dt

from ledgerloom.jobs import _store
from ledgerloom.plans.rate_load import RateLoad
from tests.fixtures import rate_workbook, tables

BOOKS = (
    rate_workbook("file:/r1", "Company: Acme", "Effective 01/01/19",
                  [("Staff A", "Senior", 90), ("Staff B", "Lead", 150.5)]),
    rate_workbook("file:/r2", "Company: Acme", "Effective 10/01/19", [("Staff A", "Senior", 100)],
                  level_rows=[("Senior", 95)]),
    rate_workbook("file:/r3", "Company:  Borealis ", "Effective 10/01/19",
                  [("Staff A", "Analyst", 85), ("Staff C", "Analyst", None)]),
    rate_workbook("file:/r4", "Company: Unlisted", "Effective 10/01/19", [("Staff D", "Analyst", 70)]),
)


def worked(spark):
    cells = [c for book in BOOKS for c in book]
    return tables(spark, cells)


def test_rerun_and_duplicates(spark):
    t = worked(spark)
    store = _store(spark, "test")
    RateLoad(t, store).write()
    n = (store.read("staff").count(), store.read("files").count(), store.read("rejects").count())
    again = RateLoad(t, store)
    again.write()
    assert (store.read("staff").count(), store.read("files").count(),
            store.read("rejects").count()) == n
    st = {r.workbook_id: r.status for r in again.statuses().collect()}
    assert st["file:/r1"] == "duplicate_rate_sheet"
    assert st["file:/r4"] == "unknown_company"


def test_same_sheet_twice_in_batch_and_against_register(spark):
    cells = [c for c in BOOKS[1]] + [("file:/r0",) + c[1:] for c in BOOKS[1]]
    load = RateLoad(tables(spark, cells), _store(spark, "test"))
    st = {r.workbook_id: r.status for r in load.statuses().collect()}
    assert st == {"file:/r0": "loaded", "file:/r2": "duplicate_rate_sheet"}
    reg = RateLoad(tables(spark, list(BOOKS[1]), register=[(5, 1, "ACM-191001", "/s")]),
                   _store(spark, "test"))
    d = reg.duplicates.collect()[0]
    assert d.registered and d.original is None


def test_header_parsing(spark):
    cells = (rate_workbook("file:/a", "Company: Acme: west", "as of 10/01/2019", [])
             + rate_workbook("file:/b", "Acme", "Effective 10/01/19", [])
             + rate_workbook("file:/c", "Company: Acme", "TBD", []))
    load = RateLoad(tables(spark, cells), _store(spark, "test"))
    rows = {r.workbook_id: r for r in load.header.collect()}
    assert set(rows) == {"file:/a"}
    assert rows["file:/a"].company == "Acme"
    assert rows["file:/a"].effective_date == dt.date(2020, 10, 1)
    st = {r.workbook_id: r.status for r in load.statuses().collect()}
    assert st == {"file:/a": "loaded", "file:/b": "bad_header", "file:/c": "bad_header"}


def test_sheets_of_a_company_without_abbreviation_repeat_each_other(spark):
    staff = [("Ann", "Senior", 100)]
    cells = [c for name in ("a", "b") for c in rate_workbook(f"file:/{name}", "Company: Acme", "04/01/19", staff)]
    t = tables(spark, cells, companies=[(1, "Acme", None, 1)])
    rates = RateLoad(t, _store(spark, "test"))
    assert {r.workbook_id: r.status for r in rates.statuses().collect()} == {
        "file:/a": "loaded", "file:/b": "duplicate_rate_sheet"}
    assert {r.file_name for r in rates.history.collect()} == {"NA-190401"}
