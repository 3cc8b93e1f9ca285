"""Corrected mods take the place of stored ones."""

import pytest

from ledgerloom.jobs import _store
from ledgerloom.plans.file_load import stored_costs
from ledgerloom.plans.mod_load import WRITE_ORDER
from ledgerloom.plans.mod_replacement import ModReplacement, replace_revised_mods
from tests.fixtures import mod_workbook, tables

CORRECTED = dict(period="10/01/19 to 12/31/20", travel=[{"A": 1.1, "B": "Acme", "D": "Site visit", "U": 500}])


def contents(store):
    return {name: sorted(store.read(name).collect(), key=repr) for name in WRITE_ORDER}


def statuses(load):
    return {r.workbook_id: r.status for r in load.statuses().collect()}


@pytest.mark.parametrize("stopped_after", [0, 7, 11])
def test_a_stopped_replacement_completes(spark, stopped_after):
    first, corrected = tables(spark, mod_workbook("file:/m")), tables(spark, mod_workbook("file:/n", **CORRECTED))
    whole, part = _store(spark, "whole"), _store(spark, "part")
    for store in (whole, part):
        ModReplacement(first, store).write()
    ModReplacement(corrected, whole).write()
    ModReplacement(corrected, part).write(WRITE_ORDER[:stopped_after] or ["tasks"])
    rerun = ModReplacement(corrected, part)
    assert statuses(rerun) == {"file:/n": "replaced"}
    rerun.write()
    assert contents(part) == contents(whole)


def test_an_earlier_version_does_not_come_back(spark):
    store = _store(spark, "versions")
    first = tables(spark, mod_workbook("file:/m"))
    for batch in (first, tables(spark, mod_workbook("file:/n", **CORRECTED))):
        ModReplacement(batch, store).write()
    costs = sorted(stored_costs(store).collect())
    same_name = tables(spark, mod_workbook("file:/n"))
    for batch in (first, same_name):
        again = ModReplacement(batch, store)
        assert set(statuses(again).values()) == {"duplicate_mod"}
        again.write()
    assert sorted(stored_costs(store).collect()) == costs
