"""Refused costs are loaded once their company name can be told."""

from decimal import Decimal

from ledgerloom.jobs import _store
from ledgerloom.plans.file_load import stored_costs
from ledgerloom.plans.mod_load import ModLoad
from ledgerloom.plans.rejected_costs import retry_rejected_costs
from tests.fixtures import mod_workbook, tables

COMPANIES = [(1, "Acme", "ACM", 1), (2, "Borealis", "BOR", 3), (3, "Twin", "TWA", 1), (4, "TWIN", "TWB", 1)]


def test_misspelt_names(spark):
    # Made-up misspellings: of two columns of one work row, of trips, and of a name that two companies share.
    labor = [{"F": "Acme", "G": "ACME ", "H": " acme"}, {"F": "A", "G": "B", "H": "C", "I": "-"},
             {"F": 100, "G": 10, "H": 1}, {"B": 1.1, "C": "Survey", "E": 3, "F": 1, "G": 1, "H": 1}, {}, {}, {}, {"C": "."}]
    travel = [{"A": 1.1, "B": "acme", "D": "Visit", "U": 50}, {"A": 9.1, "B": "acme", "D": "Lost", "U": 60},
              {"A": 1.2, "B": "acme", "D": "Open", "U": "TBD"}, {"A": 1.3, "B": "twin", "D": "Either", "U": 70},
              {"A": 1.4, "B": "Nobody", "D": "Unknown", "U": 80}]
    expenses = [{"A": 2.1, "B": "BOREALIS", "D": "Sensors", "G": 1200}]
    t = tables(spark, mod_workbook("file:/m", labor=labor, travel=travel, expenses=expenses) + mod_workbook(
        "file:/clean", title="Task 08 Mod 1: Other", travel=[]), companies=COMPANIES)
    store = _store(spark, "retry")
    ModLoad(t, store).write()

    def costs():
        return sum(r.cost for r in stored_costs(store).filter("workbook_id = 'file:/m'").collect())

    assert costs() == 100
    assert [tuple(r) for r in retry_rejected_costs(store, t.companies).collect()] == [
        ("file:/m", 8, Decimal(1471), 4, Decimal(1261))]
    assert costs() == 1361
    assert sorted((r.company_id, r.work_no, r.cost) for r in store.read("labor").filter("workbook_id = 'file:/m'").collect()) == [
        (1, "1.1", 1), (1, "1.1", 10), (1, "1.1", 100)]
    trip, item = store.read("trips").first(), store.read("travel").filter("travel_no = '1.1'").first()
    assert (trip.travel_id, trip.travel_no, trip.event_no) == (item.travel_id, "1.1", "2")
    left = {(r.row_no, r.reason, r.company) for r in store.read("rejects").collect()}
    assert left == {(24, "unknown_subtask", None), (25, "bad_number", None), (26, "unknown_company", "twin"),
                    (27, "unknown_company", "Nobody")}
    assert [tuple(r) for r in retry_rejected_costs(store, t.companies).collect()] == [("file:/m", 2, Decimal(150), 0, 0)]
    assert costs() == 1361 and store.read("rejects").count() == 4
