"""Runnable jobs: each takes a session and the folder holding the project tables.

Jobs that store rows write into a new run folder under the session's shared checkpoint
folder and start from the stored state the given tables describe (``file_register`` and
``staff_rate_log``). Each returns a lazy DataFrame with the job's result.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.operators import inventory, lookups
from ledgerloom.operators.headers import mod_header as mod_header_op
from ledgerloom.operators.headers import rate_header as rate_header_op
from ledgerloom.operators.labor import (
    labor_company_cost as company_cost_op, labor_roster as roster_op, labor_rows, labor_sheets,
    labor_staff_cost as staff_cost_op, labor_staff_hours as staff_hours_op, labor_summary as summary_op,
    labor_work_items as work_items_op,
)
from ledgerloom.operators.lines import (
    expense_lines as expense_lines_op, level_rates as level_rates_op,
    staff_rates as staff_rates_op, subtask_lines as subtask_lines_op,
    travel_lines as travel_lines_op,
)
from ledgerloom.operators.master import company_master as company_master_op
from ledgerloom.operators.master import validate_master
from ledgerloom.operators.profile import header_cells, workbook_profile
from ledgerloom.operators.rates import latest_rates as latest_rates_op
from ledgerloom.operators.rates import rate_company_check as rate_company_check_op
from ledgerloom.plans import analytics, rate_statistics, reports, revisions
from ledgerloom.plans.file_load import (
    budget_change, keep_rate_history, load_workbook_files as load_files, stored_costs,
)
from ledgerloom.plans.budget_reports import budget_items, read_project_reports, write_project_reports
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.mod_load import ModLoad
from ledgerloom.plans.mod_replacement import ModReplacement
from ledgerloom.plans.mod_replacement import replace_revised_mods as replace_mods
from ledgerloom.plans.rate_load import WRITE_ORDER as RATE_TABLES
from ledgerloom.plans.rate_load import RateLoad
from ledgerloom.plans.rejected_costs import retry_rejected_costs as retry_costs
from ledgerloom.plans.staffing import overbooked_staff as overbooked
from ledgerloom.session import new_run_folder
from ledgerloom.sinks.reports import read_csv_report, write_csv_report
from ledgerloom.sinks.store import TableStore
from ledgerloom.sources import cells as cell_ops
from ledgerloom.sources.tables import SCHEMAS, ProjectTables, read_table
from ledgerloom.sources.workbooks import decode_files


def _tables(spark: SparkSession, folder: str) -> ProjectTables:
    return ProjectTables.read(spark, folder)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def _mod_load(spark, folder, label) -> ModLoad:
    return ModLoad(_tables(spark, folder), _store(spark, label))


def _rate_load(spark, folder, label) -> RateLoad:
    return RateLoad(_tables(spark, folder), _store(spark, label))


# -- reports over the stored rate history ------------------------------------------------

def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return latest_rates_op(_tables(spark, folder).staff_rate_log)


def _rate_sheet(t: ProjectTables) -> DataFrame:
    return reports.current_rate_sheet(t.staff_rate_log, t.companies, t.company_classes,
                                      t.file_register)


def current_rate_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The current rate sheet, also written as a CSV report with display labels."""
    sheet = _rate_sheet(_tables(spark, folder))
    write_csv_report(sheet, reports.RATE_SHEET_LABELS,
                     f"{new_run_folder(spark, 'reports')}/current_rate_sheet.csv")
    return sheet


def rate_sheet_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current rate sheet written to CSV, returned as the file's lines read back."""
    path = f"{new_run_folder(spark, 'reports')}/current_rate_sheet.csv"
    write_csv_report(_rate_sheet(_tables(spark, folder)), reports.RATE_SHEET_LABELS, path)
    return read_csv_report(spark, path, reports.RATE_SHEET_COLUMNS)


def current_company_list(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    out = reports.current_company_list(t.companies, t.company_classes)
    write_csv_report(out, reports.COMPANY_LIST_LABELS,
                     f"{new_run_folder(spark, 'reports')}/current_company_list.csv")
    return out


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return company_master_op(t.companies, t.company_classes)


def company_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.company_rate_card(t.staff_rate_log, t.companies)


def multi_company_staff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.multi_company_staff(_tables(spark, folder).staff_rate_log)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.name_variants(_tables(spark, folder).staff_rate_log)


def staff_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_rate_changes(_tables(spark, folder).staff_rate_log)


def rate_sheet_as_of(spark: SparkSession, folder: str, as_of: str = "2022-01-01") -> DataFrame:
    t = _tables(spark, folder)
    return reports.rate_sheet_as_of(t.staff_rate_log, t.companies, t.company_classes,
                                    t.file_register, as_of)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.orphan_references(t.staff_rate_log, t.companies, t.company_classes,
                                     t.file_register)


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_rate_quantiles(_tables(spark, folder).staff_rate_log)


def approx_distinct_staff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_staff(_tables(spark, folder).staff_rate_log)


# -- the cell table and the upload folder ------------------------------------------------

def distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated cell table, written partitioned by sheet and read back."""
    out = f"{new_run_folder(spark, 'cells')}/cells"
    cell_ops.distinct_cells(_tables(spark, folder).cells).write.partitionBy("sheet").parquet(
        out)
    return spark.read.schema(SCHEMAS["workbook_cells"]).parquet(out)


def sheet_region(spark: SparkSession, folder: str) -> DataFrame:
    """The travel sheet's A, B, D and U columns from row 23, as c1..c4."""
    fields = {"c1": 1, "c2": 2, "c3": 4, "c4": 21}
    return cell_ops.sheet_region(_tables(spark, folder).cells, L.TRAVEL_SHEET,
                                 L.TRAVEL_FIRST_ROW, fields)


def workbook_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return inventory.workbook_inventory(t.files, t.cells)


def late_arrivals(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return inventory.late_arrivals(_tables(spark, folder).files, days)


# -- extraction from the cell table ------------------------------------------------------

def mod_header(spark: SparkSession, folder: str) -> DataFrame:
    return mod_header_op(workbook_profile(header_cells(_tables(spark, folder).cells)))


def rate_header(spark: SparkSession, folder: str) -> DataFrame:
    return rate_header_op(workbook_profile(header_cells(_tables(spark, folder).cells)))


def subtask_lines(spark: SparkSession, folder: str) -> DataFrame:
    return subtask_lines_op(_tables(spark, folder).cells)


def travel_lines(spark: SparkSession, folder: str) -> DataFrame:
    return travel_lines_op(_tables(spark, folder).cells)


def expense_lines(spark: SparkSession, folder: str) -> DataFrame:
    return expense_lines_op(_tables(spark, folder).cells)


def staff_rates(spark: SparkSession, folder: str) -> DataFrame:
    return staff_rates_op(_tables(spark, folder).cells)


def level_rates(spark: SparkSession, folder: str) -> DataFrame:
    return level_rates_op(_tables(spark, folder).cells)


class _Labor:
    """The labor sheet of every workbook, priced, without regard to load status."""

    def __init__(self, spark, folder):
        cells = _tables(spark, folder).cells
        profile = workbook_profile(cells.filter(F.col("sheet") == L.LABOR_SHEET))
        self.roster = roster_op(cells, profile)
        self.cells, self.profile = cells, profile

    @cached_property
    def rows(self) -> DataFrame:
        return labor_rows(self.cells, materialize(labor_sheets(self.profile, self.roster)))


def labor_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _Labor(spark, folder).roster


def labor_work_items(spark: SparkSession, folder: str) -> DataFrame:
    return work_items_op(_Labor(spark, folder).rows)


def labor_staff_hours(spark: SparkSession, folder: str) -> DataFrame:
    return staff_hours_op(_Labor(spark, folder).rows).drop("rate")


def labor_staff_cost(spark: SparkSession, folder: str) -> DataFrame:
    return staff_cost_op(staff_hours_op(_Labor(spark, folder).rows))


def labor_company_cost(spark: SparkSession, folder: str) -> DataFrame:
    return company_cost_op(_Labor(spark, folder).rows)


def labor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary_op(_Labor(spark, folder).rows)


def unpriced_hours(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.unpriced_hours(staff_hours_op(_Labor(spark, folder).rows))


def labor_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    profile = workbook_profile(t.cells)
    return lookups.labor_rate_drift(roster_op(t.cells, profile), mod_header_op(profile),
                                    t.staff_rate_log, validate_master(t.companies))


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.company_lookup(company_cost_op(_Labor(spark, folder).rows), travel_lines_op(t.cells),
                                  expense_lines_op(t.cells), validate_master(t.companies))


# -- the mod load ------------------------------------------------------------------------

def ingest_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Load every mod workbook; one status row per mod workbook."""
    load = _mod_load(spark, folder, "mods")
    load.write()
    return load.statuses()


def duplicate_mods(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    d = ModLoad(t, _store(spark, "mods"), profile=workbook_profile(header_cells(t.cells))).duplicates
    return d.select("workbook_id", "proj_no", "task_no", "event_no", "duplicate", "original")


def _load_and_show(spark, folder, tables, result) -> DataFrame:
    load = _mod_load(spark, folder, "mods")
    load.write(tables)
    return result(load)


def budget_events(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["files", "events"], lambda m: m.events)


def project_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["tasks"], lambda m: m.tasks)


def task_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _mod_load(spark, folder, "mods").task_lookup()


def project_subtasks(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["subtasks"], lambda m: m.subtasks)


def subtask_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _mod_load(spark, folder, "mods").subtask_lookup()


def project_work(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["work"], lambda m: m.work.drop("deliv_name"))


def project_travel(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["travel"],
                          lambda m: m.travel.select(
                              "travel_id", "proj_no", "task_no", "sub_no", "travel_no",
                              "name", "active"))


def project_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["expenses"],
                          lambda m: m.expenses.select(
                              "expense_id", "proj_no", "task_no", "sub_no", "expense_no",
                              "name", "active"))


def deliverables(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["deliverables"],
                          lambda m: m.deliverables.drop("item_id"))


def budget_labor(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["labor", "rejects"],
                          lambda m: m.labor.drop("event_id", "work_id"))


def budget_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["trips", "rejects"],
                          lambda m: m.trips.drop("event_id", "travel_id"))


def budget_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return _load_and_show(spark, folder, ["purchases", "rejects"],
                          lambda m: m.purchases.drop("event_id", "expense_id"))


def staff_hours_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.staff_hours_by_company(_mod_load(spark, folder, "mods").staff_hours)


COSTS = ["labor", "trips", "purchases"]


def _stored_mod_load(spark, folder, tables: list[str]) -> tuple[ModLoad, TableStore]:
    """A mod load that stores the given tables, for analyses over them."""
    load = _mod_load(spark, folder, "mods")
    load.write(tables)
    return load, load.store


def mod_cost_by_company(spark: SparkSession, folder: str) -> DataFrame:
    load, store = _stored_mod_load(spark, folder, COSTS)
    return analytics.mod_cost_by_company(store.read("labor"), store.read("trips"),
                                         store.read("purchases"), load.master)


def class_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    load, store = _stored_mod_load(spark, folder, COSTS)
    by_company = analytics.mod_cost_by_company(store.read("labor"), store.read("trips"),
                                               store.read("purchases"), load.master)
    return analytics.class_cost_share(by_company, load.master, load.tables.company_classes)


def task_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _stored_mod_load(spark, folder, COSTS)
    return analytics.task_cost_rollup(store.read("labor"), store.read("trips"),
                                      store.read("purchases"))


def task_schedule(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _stored_mod_load(spark, folder, ["files", "events"])
    return analytics.task_schedule(store.read("events"))


def work_item_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _stored_mod_load(spark, folder, ["labor"])
    return analytics.work_item_cost_history(store.read("labor"))


def cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    load, store = _stored_mod_load(spark, folder, COSTS + ["rejects"])
    return analytics.cost_reconciliation(
        load.status, load.labor_lines, load.travel_lines, load.expense_lines,
        store.read("labor"), store.read("trips"), store.read("purchases"),
        store.read("rejects"))


def deliverable_register(spark: SparkSession, folder: str) -> DataFrame:
    _, s = _stored_mod_load(spark, folder, ["tasks", "subtasks", "work", "travel", "expenses",
                                            "deliverables"])
    return analytics.deliverable_register(s.read("deliverables"), s.read("work"),
                                          s.read("travel"), s.read("expenses"),
                                          s.read("subtasks"), s.read("tasks"))


def resume_mod_load(spark: SparkSession, folder: str, stopped_after: int = 6) -> DataFrame:
    """A mod load stopped after its first ``stopped_after`` table writes, then rerun."""
    from ledgerloom.plans.mod_load import WRITE_ORDER

    t = _tables(spark, folder)
    store = _store(spark, "resume")
    ModLoad(t, store).write(WRITE_ORDER[:stopped_after])
    rerun = ModLoad(t, store)
    rerun.write()
    return rerun.statuses()


# -- the rate load -----------------------------------------------------------------------

def ingest_rates(spark: SparkSession, folder: str) -> DataFrame:
    load = _rate_load(spark, folder, "rates")
    load.write()
    return load.statuses()


def rate_company_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    header = rate_header_op(workbook_profile(header_cells(t.cells)))
    return rate_company_check_op(header, validate_master(t.companies))


def duplicate_rate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return _rate_load(spark, folder, "rates").duplicates.drop("self_loaded")


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    load = _rate_load(spark, folder, "rates")
    load.write(["staff", "files"])
    return load.history.drop("file_id")


def rate_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rate history merged with this batch's new rate lines."""
    load = _rate_load(spark, folder, "rates")
    load.write(["staff", "files"])
    t = load.tables
    names = t.file_register.select("file_id", "file_name").dropDuplicates(["file_id"])
    cols = ["name", "level", "rate", "company_id", "effective_date", "file_name"]
    stored = t.staff_rate_log.join(names, "file_id", "left").select(
        F.lit("stored").alias("source"), *cols)
    new = load.store.read("staff").select(F.lit("new").alias("source"), *cols)
    return stored.unionByName(new)


def level_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    header = rate_header_op(workbook_profile(header_cells(t.cells)))
    checked = rate_company_check_op(header, validate_master(t.companies))
    return lookups.level_rate_card(level_rates_op(t.cells), checked)


def level_rate_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    cells = _tables(spark, folder).cells
    return lookups.level_rate_exceptions(staff_rates_op(cells), level_rates_op(cells))


# -- both loads --------------------------------------------------------------------------

def _both_loads(spark, folder, tables: list[str]) -> tuple[ModLoad, RateLoad]:
    """The mod and the rate load of one batch into one store, storing ``tables``."""
    t = _tables(spark, folder)
    store = _store(spark, "loads")
    master = validate_master(t.companies)
    mods = ModLoad(t, store, master=master)
    rates = RateLoad(t, store, profile=mods.profile, master=master)
    mods.write(tables)
    rates.write(tables)
    return mods, rates


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    mods, rates = _both_loads(spark, folder, ["files"])
    return mods.files.unionByName(rates.files)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    mods, rates = _both_loads(spark, folder, ["rejects"])
    return mods.store.read("rejects").select("workbook_id", "sheet", "row_no", "company",
                                             "reason")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    mods, _ = _both_loads(spark, folder, ["rejects"])
    rejects = mods.store.read("rejects")
    return rejects.groupBy("reason", "sheet").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("workbook_id").alias("workbooks"))


def subtask_cost_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per subtask and company across all mods of each task."""
    load, store = _stored_mod_load(spark, folder, COSTS)
    return analytics.subtask_cost_by_company(store.read("labor"), store.read("trips"),
                                             store.read("purchases"), load.master)


def rate_sheet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each mod's pricing the stored rate history can confirm."""
    return lookups.rate_sheet_coverage(labor_rate_drift(spark, folder))


# -- uploaded files ----------------------------------------------------------------------

def load_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and load every uploaded workbook file; one row per file."""
    return load_files(read_table(spark, folder, "workbook_uploads"), _tables(spark, folder),
                      _store(spark, "uploads"))


def current_rates_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Everybody's current rate after two further loads into a lasting rate history."""
    t, store = _tables(spark, folder), _store(spark, "rates")
    keep_rate_history(t, store)
    RateLoad(t, store).write()
    load_files(read_table(spark, folder, "workbook_uploads"), t, store)
    return reports.current_rate_sheet(store.read("staff"), t.companies, t.company_classes, store.read("files"))


def rate_statistics_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's head count and median rate after a further load, from stored summaries alone."""
    t, store = _tables(spark, folder), _store(spark, "statistics")
    keep_rate_history(t, store)
    store.append_new("rate_statistics", rate_statistics.sheet_statistics(t.staff_rate_log))
    RateLoad(t, store).write([*RATE_TABLES, "rate_statistics"])
    return rate_statistics.company_statistics(store.read("rate_statistics"))


def repeated_workbook_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which workbooks repeat an earlier one, and how many cells somebody changed in them."""
    uploaded = decode_files(read_table(spark, folder, "workbook_uploads")).cells
    return revisions.repeated_workbook_changes(_tables(spark, folder).cells, uploaded)


def budget_change_by_upload(spark: SparkSession, folder: str) -> DataFrame:
    """How uploaded mods change the budget that an earlier load stored."""
    t, store = _tables(spark, folder), _store(spark, "budget")
    ModLoad(t, store).write()
    return budget_change(store, load_files(read_table(spark, folder, "workbook_uploads"), t, store))


def replace_revised_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded corrections of stored mods loaded in their place, with the cost before and after."""
    t, store = _tables(spark, folder), _store(spark, "revised")
    t = replace(t, file_register=t.file_register.limit(0))
    ModReplacement(t, store).write()
    return replace_mods(read_table(spark, folder, "workbook_uploads"), t, store)


def retry_rejected_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Costs that a load refused for a misspelt company name, loaded under the name that was meant."""
    load = _mod_load(spark, folder, "retry")
    load.write()
    return retry_costs(load.store, load.tables.companies)


def project_budget_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored budget written as one CSV report per project, returned as the files' lines read back."""
    _, store = _stored_mod_load(spark, folder, ["tasks", "subtasks", "work", "travel", "expenses", *COSTS])
    reports_folder = f"{new_run_folder(spark, 'reports')}/projects"
    write_project_reports(budget_items(store), reports_folder)
    return read_project_reports(spark, reports_folder)


# -- planning ----------------------------------------------------------------------------

def reprice_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Every mod's labor at people's current stored rates."""
    load = _mod_load(spark, folder, "mods")
    return analytics.reprice_mods(load.staff_cost, load.admitted, latest_rates_op(load.tables.staff_rate_log))


def overbooked_staff(spark: SparkSession, folder: str) -> DataFrame:
    """People whom overlapping mods book for more than eight hours a day, and when."""
    load = _mod_load(spark, folder, "mods")
    return overbooked(load.staff_hours, load.admitted)


def monthly_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and cumulative budget per task."""
    _, store = _stored_mod_load(spark, folder, COSTS + ["events"])
    return analytics.monthly_budget_plan(store.read("events"), stored_costs(store))


def unknown_company_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Company names that loads refuse, with the cost at stake and the most similar known name."""
    load, rates = _mod_load(spark, folder, "mods"), _rate_load(spark, folder, "rates")
    lines = lookups.company_lookup(load.company_cost, load.travel_lines, load.expense_lines, load.master)
    return analytics.unknown_company_suggestions(
        lines.filter("NOT matched"), rates.status.filter("status = 'unknown_company'"), load.master)


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of every uploaded workbook file that can be decoded."""
    return decode_files(read_table(spark, folder, "workbook_uploads")).cells
