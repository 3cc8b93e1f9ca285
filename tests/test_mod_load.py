"""The mod load on hand-built workbooks: the worked example and the edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.jobs import _store
from ledgerloom.operators.labor import labor_roster, labor_rows, labor_sheets, labor_summary, labor_work_items
from ledgerloom.operators.master import MasterError, company_master
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.plans.mod_load import WRITE_ORDER, ModLoad
from tests.fixtures import mod_workbook, tables

WB = "file:/uploads/mod_a.xlsm"


def load(spark, cells, **kw):
    return ModLoad(tables(spark, cells, **kw), _store(spark, "test"))


def counts(store):
    return {name: store.read(name).count() for name in WRITE_ORDER}


def test_worked_example(spark):
    m = load(spark, mod_workbook(WB))
    h = m.header.collect()[0]
    assert (h.task_no, h.event_no, h.proj_no, h.name) == ("07", "2", "123", "Site study")
    assert (h.start_date, h.end_date) == (dt.date(2019, 10, 1), dt.date(2020, 9, 30))
    assert h.stored_file_name == "MOD2_123-07"
    m.write()
    n = counts(m.store)
    assert n == {"tasks": 1, "subtasks": 2, "work": 3, "travel": 2, "expenses": 1,
                 "deliverables": 4, "labor": 4, "trips": 1, "purchases": 1, "files": 1,
                 "rejects": 1, "events": 1}
    labor = {(r.work_no, r.company_id): r.cost for r in m.store.read("labor").collect()}
    assert labor == {("1.1", 1): Decimal("1301"), ("1.1", 2): Decimal("320"),
                     ("1.2", 1): Decimal("0"), ("2.1", 2): Decimal("400")}
    reject = m.store.read("rejects").collect()[0]
    assert (reject.sheet, reject.row_no, reject.company, reject.reason) == (
        "Travel", 24, "Unlisted", "unknown_company")
    assert [r.status for r in m.statuses().collect()] == ["loaded"]


def test_rerun_adds_nothing(spark):
    t = tables(spark, mod_workbook(WB))
    store = _store(spark, "test")
    ModLoad(t, store).write()
    before = counts(store)
    again = ModLoad(t, store)
    again.write()
    assert counts(store) == before
    assert [r.status for r in again.statuses().collect()] == ["duplicate_mod"]


@pytest.mark.parametrize("stopped_after", [4, 11])
def test_stopped_run_converges(spark, stopped_after):
    t = tables(spark, mod_workbook(WB))
    whole = _store(spark, "test")
    ModLoad(t, whole).write()
    part = _store(spark, "test")
    ModLoad(t, part).write(WRITE_ORDER[:stopped_after])
    rerun = ModLoad(t, part)
    assert [r.status for r in rerun.statuses().collect()] == ["loaded"]
    rerun.write()
    for name in WRITE_ORDER:
        assert sorted(whole.read(name).collect()) == sorted(part.read(name).collect()), name


def test_later_mod_reprices_item_and_uses_earlier_subtask(spark):
    first = mod_workbook(WB)
    later = mod_workbook("file:/uploads/mod_b.xlsm", title="Task 07 Mod 3: Site study again",
                         subtasks=((4, "New"),), travel=[], expenses=[])
    m = load(spark, first + later)
    m.write()
    work = m.store.read("work").collect()
    assert len(work) == 3
    labor = m.store.read("labor").collect()
    assert len(labor) == 8
    assert len({r.work_id for r in labor}) == 3
    assert {r.event_no for r in labor} == {"2", "3"}
    # mod 3 declares only subtask 4, yet its lines on subtasks 1 and 2 resolve.
    assert not [r for r in m.store.read("rejects").collect() if r.reason == "unknown_subtask"]


def test_unknown_subtask_loses_item_and_cost(spark):
    travel = [{"A": 9.1, "B": "Acme", "D": "Far away", "U": 50}]
    m = load(spark, mod_workbook(WB, travel=travel))
    m.write()
    assert m.store.read("travel").count() == 0
    assert m.store.read("trips").count() == 0
    reasons = [r.reason for r in m.store.read("rejects").collect()]
    assert reasons == ["unknown_subtask"]


def test_duplicates_in_batch_and_register(spark):
    copy = [("file:/uploads/mod_a (copy).xlsm",) + c[1:] for c in mod_workbook(WB)]
    m = load(spark, mod_workbook(WB) + copy)
    got = {r.workbook_id: r.status for r in m.statuses().collect()}
    assert got == {"file:/uploads/mod_a (copy).xlsm": "loaded", WB: "duplicate_mod"}
    registered = load(spark, mod_workbook(WB), register=[(7, 2, "MOD2_123-07", "/x")])
    assert [r.status for r in registered.statuses().collect()] == ["duplicate_mod"]
    d = registered.duplicates.collect()[0]
    assert d.duplicate and d.original is None


def test_workbook_level_refusals(spark):
    cells = (mod_workbook("file:/m1", sheets=("labor", "travel"))
             + mod_workbook("file:/m2", title="Task 07 Mod 4 Site study")
             + mod_workbook("file:/m3", title="Task 07 Mod 5: x", labor=[
                 {"F": "Acme"}, {"F": "Staff A"}, {"F": 100}, {"B": 1.1, "C": "y", "F": 1},
                 {}, {}, {}, {"C": "."}])
             + mod_workbook("file:/m4", title="Task 07 Mod 6: x", period="TBD"))
    got = {r.workbook_id: r.status for r in load(spark, cells).statuses().collect()}
    assert got == {"file:/m1": "missing_sheet", "file:/m2": "bad_header",
                   "file:/m3": "missing_sentinel", "file:/m4": "bad_header"}


def test_header_years_and_colons(spark):
    cells = (mod_workbook("file:/a", title="Task 1 Mod 1: Phase: two", period="01/02/68 - 03/04/69")
             + mod_workbook("file:/b", title="Task 1 Mod 2: O'Brien survey",
                            period="10/01/2019 to 09/30/2020"))
    rows = {r.workbook_id: r for r in load(spark, cells).header.collect()}
    assert rows["file:/a"].name == "Phase"
    assert rows["file:/a"].start_date == dt.date(2068, 1, 2)
    assert rows["file:/a"].end_date == dt.date(1969, 3, 4)
    assert rows["file:/b"].name == "O'Brien survey"
    assert rows["file:/b"].start_date == dt.date(2020, 10, 1)


def test_outline_collision_repeated_staff_and_text_cells(spark):
    labor = [
        {"F": "Acme", "G": "Acme", "H": "Acme"},
        {"F": "Staff A", "G": "Staff A", "H": None, "I": "-"},
        {"F": 100, "G": 200, "H": "TBD"},
        {"B": 1.1, "C": "One", "E": 3, "F": 1, "G": 2, "H": 4},
        {"B": 1.10, "C": "One again", "F": "TBD"},
        {"B": "1.1a", "C": "Text number"},
        {}, {}, {},
        {"C": "."},
    ]
    cells = mod_workbook(WB, labor=labor)
    t = tables(spark, cells)
    profile = workbook_profile(t.cells)
    rows = labor_rows(t.cells, labor_sheets(profile, labor_roster(t.cells, profile)))
    assert sorted((r.row_no, r.work_no) for r in labor_work_items(rows).collect()) == [(10, "1.1"), (11, "1.1")]
    s = {r.row_no: r for r in labor_summary(rows).collect()}
    assert s[10].staff_hours == {"Staff A": Decimal("2.0000")}
    assert s[10].staff_cost == {"Staff A": Decimal("400.0000000000")}
    assert s[10].company_cost == {"Acme": Decimal("500.0000000000")}
    assert s[11].staff_hours == {} and s[11].company_cost == {}
    m = ModLoad(t, _store(spark, "test"))
    m.write(["work", "rejects"])
    assert m.store.read("work").count() == 1
    bad = sorted(r.row_no for r in m.store.read("rejects").collect() if r.reason == "bad_number")
    assert bad == [11, 12]


def test_repeated_master_name_fails(spark):
    with pytest.raises(MasterError):
        load(spark, mod_workbook(WB), companies=[(1, "Acme", "A", 1), (2, "Acme", "B", 1)])


def test_result_does_not_depend_on_partitioning(spark):
    t = tables(spark, mod_workbook(WB) + mod_workbook("file:/b", title="Task 8 Mod 1: b"))
    one = ModLoad(t, _store(spark, "test"))
    t.cells = t.cells.repartition(7)
    other = ModLoad(t, _store(spark, "test"))
    assert sorted(one.labor.collect()) == sorted(other.labor.collect())
    assert sorted(one.statuses().collect()) == sorted(other.statuses().collect())


def test_heading_rows_are_not_reported(spark):
    labor = [
        {"F": "Acme"},
        {"B": "No.", "F": "Staff A", "G": "-"},
        {"B": "WBS", "C": "Description", "E": "Total", "F": 100},
        {"B": "see note", "C": "Survey", "F": 1},
        {"B": 1.1, "C": "Analysis", "F": "TBD"},
        {}, {}, {},
        {"C": "."},
    ]
    m = load(spark, mod_workbook(WB, labor=labor, travel=[], expenses=[]))
    assert sorted((r.row_no, r.reason) for r in m.rejects.collect()) == [(10, "bad_number"), (11, "bad_number")]


def test_company_master_labels_each_company(spark):
    t = tables(spark, mod_workbook(WB), companies=[(1, "Acme", None, 1), (2, "acme", "B", None), (3, "C", "C", 9)])
    assert sorted(map(tuple, company_master(t.companies, t.company_classes).collect())) == [
        (1, "Acme", None, 1, "Prime"), (2, "acme", "B", None, None), (3, "C", "C", 9, None)]
