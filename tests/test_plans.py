"""Physical plans: filters and column pruning reach the scan, the master is broadcast, and
the pass over all cells stays a hash aggregate."""

from ledgerloom import jobs
from ledgerloom.operators.labor import labor_roster, labor_rows, labor_sheets
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.plans.materialize import materialize
from ledgerloom.sources.tables import ProjectTables
from tests.conftest import folder
from tests.fixtures import CELLS, mod_workbook


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sheet_filters_reach_the_scan(spark):
    text = plan(jobs.travel_lines(spark, folder("sf0.01")))
    assert "PushedFilters: [IsNotNull(sheet), IsNotNull(row_no), EqualTo(sheet,Travel)" in text
    assert "GreaterThanOrEqual(row_no,23)" in text


def test_rate_sheet_reads_only_needed_columns_and_broadcasts_the_master(spark):
    df = jobs.current_rate_sheet(spark, folder("sf0.01"))
    text = plan(df)
    assert "ReadSchema: struct<company_id:bigint,name:string,class_id:bigint>" in text
    assert "staff_id" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text


def test_profile_over_all_cells_is_a_hash_aggregate(spark):
    t = ProjectTables.read(spark, folder("sf0.01"))
    text = plan(workbook_profile(t.cells))
    flags = [line for line in text.split("\n") if "partial_min" in line]
    assert flags and all("HashAggregate" in line for line in flags)


def test_labor_cells_are_shuffled_once(spark):
    text = plan(jobs.labor_summary(spark, folder("sf0.01")))
    # Later shuffles take whole rows to what holds for their sheet.
    assert len([line for line in text.split("\n") if "Exchange hashpartitioning(workbook_id" in line and "row_no" in line]) == 1


def test_a_hot_workbook_is_split_and_small_ones_are_not(spark):
    hot = mod_workbook("file:/hot", labor=[{"F": "Acme"}, {"F": "Staff A", "G": "-"}, {"F": 100}, *(
        {"B": 1.1, "C": f"Work {i} {i * 7919 % 10007}", "E": 1, "F": i} for i in range(4_000)), {}, {}, {}, {"C": "."}])
    small = [c for i in range(30) for c in mod_workbook(f"file:/{i}")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.shuffle.partitions": "8",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        cells = spark.createDataFrame(hot + small, CELLS).repartition(6)
        profile = workbook_profile(cells)
        rows = labor_rows(cells, materialize(labor_sheets(profile, labor_roster(cells, profile))))
        assert rows.groupBy().count().collect()[0][0] == 4_000 + 30 * 3
        rows.collect()
        text = plan(rows)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in text
