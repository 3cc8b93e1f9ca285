"""Statistics from stored summaries against exact ones over the whole history."""

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.jobs import _store
from ledgerloom.plans.file_load import keep_rate_history
from ledgerloom.plans.rate_load import WRITE_ORDER, RateLoad
from ledgerloom.plans.rate_statistics import company_statistics, sheet_statistics
from ledgerloom.sources.tables import ProjectTables
from tests.conftest import folder


def test_loads_in_several_runs_keep_to_the_bounds(spark):
    tables = ProjectTables.read(spark, folder("sf0.01"))
    store = _store(spark, "statistics")
    keep_rate_history(tables, store)
    store.append_new("rate_statistics", sheet_statistics(tables.staff_rate_log))
    cells = tables.cells
    half = F.crc32("workbook_id") % 2 == 0
    for part in (cells.filter(half), cells, cells):
        tables.cells = part
        RateLoad(tables, store).write([*WRITE_ORDER, "rate_statistics"])
    exact = defaultdict(list)
    for row in store.read("staff").select("company_id", "name", "rate").collect():
        exact[row.company_id].append((row.name, float(row.rate)))
    found = company_statistics(store.read("rate_statistics")).collect()
    assert {r.company_id for r in found} == set(exact) and len(found) == len(exact)
    for row in found:
        own = exact[row.company_id]
        names, median = len({n for n, _ in own}), sorted(r for _, r in own)[(len(own) - 1) // 2]
        assert row.lines == len(own)
        assert abs(row.names - names) <= 0.05 * names and abs(row.median - median) <= 0.05 * median


def test_rates_of_any_size(spark):
    rows = [(1, 1, "a", rate) for rate in (0.0, 0.0, 5.0)] + [(2, 1, "b", -7.0)] + [(3, None, "c", 0.001)]
    staff = spark.createDataFrame(rows, "file_id int, company_id bigint, name string, rate double")
    found = {r.company_id: (r.lines, r.median) for r in company_statistics(sheet_statistics(staff)).collect()}
    assert found[1] == (4, 0.0) and found[None][0] == 1 and abs(found[None][1] - 0.001) < 0.00005
    assert company_statistics(sheet_statistics(staff.limit(0))).collect() == []
