"""Reports without reference SQL: approximations, CSV export and the late-arrival bound."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from ledgerloom import jobs
from ledgerloom.operators.inventory import late_arrivals
from tests.conftest import folder
from tests.fixtures import FILES, STAFF


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_staff_within_five_percent(spark, scale):
    approx = {r.company_id: r for r in jobs.approx_distinct_staff(spark, folder(scale)).collect()}
    log = spark.read.parquet(f"{folder(scale)}/staff_rate_log.parquet").collect()
    for cid in {r.company_id for r in log}:
        names = {r.name for r in log if r.company_id == cid}
        rows = sum(1 for r in log if r.company_id == cid)
        assert approx[cid].rows == rows
        assert abs(approx[cid].approx_names - len(names)) <= 0.05 * len(names)


def test_late_arrivals_bound_is_strict(spark):
    t0 = dt.datetime(2020, 1, 1)
    files = spark.createDataFrame([
        ("a", "a", t0, 1, t0 + dt.timedelta(days=30)),
        ("b", "b", t0, 1, t0 + dt.timedelta(days=30, microseconds=1)),
        ("c", "c", t0, 1, None),
        ("d", "d", t0, 1, t0 + dt.timedelta(days=400, hours=23)),
    ], FILES)
    got = {r.workbook_id: r.lag_days for r in late_arrivals(files).collect()}
    assert got == {"b": 30, "d": 400}


def test_rate_log_upsert_twice_is_once(spark):
    from ledgerloom.jobs import _store
    from ledgerloom.plans.rate_load import RateLoad
    from tests.fixtures import rate_workbook, tables
    cells = rate_workbook("file:/r", "Company: Acme", "Effective 10/01/19", [("Ann", "L", 1)])
    stored = [(1, "Bob", "L", Decimal("2"), 1, dt.date(2019, 1, 1), 10)]
    t = tables(spark, cells, register=[(10, 1, "ACM-190101", "/s")], staff=stored)
    store = _store(spark, "upsert")
    RateLoad(t, store).write()
    once = store.read("staff").count()
    RateLoad(t, store).write()
    assert store.read("staff").count() == once == 1
    assert spark.createDataFrame(stored, STAFF).count() == 1


def test_rate_sheet_coverage_counts_brute_force(spark):
    drift = jobs.labor_rate_drift(spark, folder("sf0.01")).collect()
    got = {r.workbook_id: r for r in jobs.rate_sheet_coverage(spark, folder("sf0.01")).collect()}
    books = {r.workbook_id for r in drift}
    assert set(got) == books
    for wb in books:
        rows = [r for r in drift if r.workbook_id == wb]
        assert got[wb].columns == len(rows)
        assert got[wb].covered == sum(1 for r in rows if r.stored_rate is not None)
        assert got[wb].matching == sum(1 for r in rows if r.status == "match")
