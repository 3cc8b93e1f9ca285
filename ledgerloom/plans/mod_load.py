"""Loading mod workbooks: tasks, subtasks, items, costs, deliverables, events, files.

A mod is a priced change to a task order. Each mod workbook is classified first
(``bad_header``, ``missing_sheet``, ``missing_sentinel``, ``duplicate_mod`` or ``loaded``);
only loaded ("admitted") mods reach the stored tables. Every line of an admitted mod is
resolved to a subtask of its task, whichever mod declared it, and every cost line to a
master company by exact name. Refused workbooks and lines go to the rejects table with a
reason, so cost is conserved: accepted plus rejected equals priced.

All ids are hashes of natural keys, and the store only appends ids it does not hold, so a
rerun adds nothing and a stopped run finishes when rerun. Events are written last: a mod
counts as already loaded only once its event is stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.functions import stable_id
from ledgerloom.operators.headers import mod_header, with_event_order
from ledgerloom.operators.labor import (
    company_costs, labor_company_cost, labor_roster, labor_rows, labor_sheets, labor_staff_cost, labor_staff_hours,
    labor_work_items,
)
from ledgerloom.operators.lines import expense_lines, subtask_lines, travel_lines
from ledgerloom.operators.master import CompanyMaster, validate_master
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.plans.materialize import materialize
from ledgerloom.sinks.store import TableStore, append_all, run_together
from ledgerloom.sources.tables import ProjectTables

STATUS_COLUMNS = ["workbook_id", "status", "proj_no", "task_no", "event_no"]
EVENT_KEY = ["proj_no", "task_no", "event_no"]
EVENT_FIELDS = [*EVENT_KEY, "event_num", "event_id"]
TASK_KEY = ["proj_no", "task_no"]
SUB_KEY = ["proj_no", "task_no", "sub_no"]
WRITE_ORDER = ["tasks", "subtasks", "work", "travel", "expenses", "deliverables", "labor",
               "trips", "purchases", "files", "rejects", "events"]


def _first(*fields: str):
    """The struct of ``fields`` of the first line: smallest numeric event number, then
    workbook_id, then row_no. A partial aggregate, so hot groups combine early."""
    return F.min(F.struct("event_num", "workbook_id", "row_no", *fields))


def registered_mods(register: DataFrame, store: TableStore) -> DataFrame:
    """Stored names of mods already loaded: type-2 rows of the given register, plus the
    events of completed loads in the store (with the workbook that loaded them)."""
    base = register.filter(F.col("file_type_id") == L.MOD_FILE_TYPE).select(
        "file_name", F.lit(None).cast("string").alias("loaded_by"))
    done = store.read("events").select("file_name", F.col("workbook_id").alias("loaded_by"))
    return base.unionByName(done)


def duplicate_mods(header: DataFrame, registered: DataFrame) -> DataFrame:
    """Per header row: whether the same (proj_no, task_no, event_no) was already loaded or
    comes from a smaller workbook_id in the batch, and the batch original."""
    first = header.groupBy(*EVENT_KEY).agg(F.min("workbook_id").alias("batch_first"))
    names = registered.groupBy("file_name").agg(
        F.lit(True).alias("registered"),
        F.collect_set("loaded_by").alias("loaded_by"))
    out = (header.join(first, EVENT_KEY)
           .join(names, header["stored_file_name"] == names["file_name"], "left")
           .drop("file_name"))
    later = F.col("workbook_id") != F.col("batch_first")
    registered_here = F.coalesce(F.col("registered"), F.lit(False))
    return out.select(
        *header.columns,
        (later | registered_here).alias("duplicate"),
        F.when(later, F.col("batch_first")).when(registered_here, F.lit(None))
        .otherwise(F.col("workbook_id")).alias("original"),
        F.coalesce(F.array_contains("loaded_by", F.col("workbook_id")),
                   F.lit(False)).alias("self_loaded"),
    )


@dataclass
class StagedMods:
    """What admitted mods contribute, located by workbook, before any cross-workbook rule.

    Every frame carries ``workbook_id`` and the event keys of its mod. ``work`` holds work
    items, ``company_cost`` the labor cost per work row and company text, ``cost_lines``
    travel and expense lines (``line_type``, ``number``), ``bad_rows`` work rows holding
    text where a number belongs.
    """

    admitted: DataFrame
    subtask_rows: DataFrame
    work: DataFrame
    company_cost: DataFrame
    cost_lines: DataFrame
    bad_rows: DataFrame


def reject_rows(df: DataFrame, sheet: str | None, reason, company=None, cost=None,
            detail=None, item_no: str | None = None) -> DataFrame:
    """Reject rows for ``df``: workbook-level when ``sheet`` is None, else per sheet row. Cost lines name
    their item's number in the column ``item_no``, so that they can be loaded later."""
    company = company if company is not None else F.lit(None).cast("string")
    cost = cost if cost is not None else F.lit(None).cast("decimal(38,10)")
    detail = detail if detail is not None else F.lit(None).cast("string")
    sheet_col = F.lit(sheet).cast("string")
    row = F.col("row_no") if sheet else F.lit(None).cast("int")
    return df.select(
        stable_id("reject", "workbook_id", sheet_col, row, reason, detail).alias("reject_id"),
        "workbook_id", sheet_col.alias("sheet"), row.alias("row_no"), company.alias("company"),
        reason.alias("reason"), cost.alias("cost"),
        (F.col("sub_no") if item_no else F.lit(None).cast("int")).alias("sub_no"),
        (F.col(item_no) if item_no else F.lit(None).cast("string")).alias("item_no"))


class ModLoad:
    """The load of every mod workbook in ``tables.cells`` against ``store``.

    With ``staged`` given, classification and extraction are skipped and the stored tables
    are derived from those staged lines alone (as a stream does for the tasks it touched).
    """

    admitted_statuses = ("loaded",)

    def __init__(self, tables: ProjectTables, store: TableStore,
                 profile: DataFrame | None = None, master: CompanyMaster | None = None,
                 staged: StagedMods | None = None):
        self.tables = tables
        self.store = store
        self.master = master or validate_master(tables.companies)
        self._profile = profile
        self._staged = staged

    # -- classification ------------------------------------------------------------------

    @cached_property
    def profile(self) -> DataFrame:
        if self._profile is not None:
            return self._profile
        return materialize(workbook_profile(self.tables.cells))

    @cached_property
    def header(self) -> DataFrame:
        return with_event_order(mod_header(self.profile))

    @cached_property
    def duplicates(self) -> DataFrame:
        return duplicate_mods(self.header, registered_mods(self.tables.file_register,
                                                           self.store))

    @cached_property
    def status(self) -> DataFrame:
        """One row per mod workbook (it has the setup sheet) with its status and header."""
        mods = self.profile.filter(F.col("has_setup")).select(
            "workbook_id", "has_labor", "has_travel", "has_expenses", "end_col", "dot_row")
        out = mods.join(self.duplicates, "workbook_id", "left")
        sheets = F.col("has_labor") & F.col("has_travel") & F.col("has_expenses")
        status = (F.when(F.col("stored_file_name").isNull(), F.lit("bad_header"))
                  .when(~sheets, F.lit("missing_sheet"))
                  .when(F.col("end_col").isNull() | F.col("dot_row").isNull(),
                        F.lit("missing_sentinel"))
                  .when(F.col("duplicate"), F.lit("duplicate_mod"))
                  .otherwise(F.lit("loaded")))
        return materialize(self.reviewed(out.withColumn("status", status)))

    def reviewed(self, status: DataFrame) -> DataFrame:
        """The statuses after a last look at what is stored; other kinds of load may change them here."""
        return status

    def statuses(self) -> DataFrame:
        return self.status.select(*STATUS_COLUMNS)

    @cached_property
    def admitted(self) -> DataFrame:
        if self._staged is not None:
            return self._staged.admitted
        adm = self.status.filter(F.col("status").isin(*self.admitted_statuses))
        return adm.select(
            "workbook_id", "proj_no", "task_no", "event_no", "event_num", "name",
            "start_date", "end_date", "stored_file_name",
            stable_id("event", *EVENT_KEY).alias("event_id"),
            stable_id("file", F.lit(L.MOD_FILE_TYPE), "stored_file_name",
                      "workbook_id").alias("file_id"),
        )

    def _event_keys(self) -> DataFrame:
        return self.admitted.select("workbook_id", *EVENT_FIELDS)

    # -- tasks and subtasks --------------------------------------------------------------

    @cached_property
    def tasks(self) -> DataFrame:
        first = self.admitted.groupBy(*TASK_KEY).agg(
            F.min(F.struct("event_num", "workbook_id", "name")).alias("f"))
        return first.select(
            stable_id("task", *TASK_KEY).alias("task_id"), *TASK_KEY,
            F.col("f.name").alias("name"), F.lit(True).alias("active"))

    @cached_property
    def subtask_rows(self) -> DataFrame:
        if self._staged is not None:
            return self._staged.subtask_rows
        return subtask_lines(self.tables.cells).join(self._event_keys(), "workbook_id")

    @cached_property
    def subtasks(self) -> DataFrame:
        first = self.subtask_rows.groupBy(*SUB_KEY).agg(_first("name").alias("f"))
        return materialize(first.select(
            stable_id("subtask", *SUB_KEY).alias("sub_id"),
            stable_id("task", *TASK_KEY).alias("task_id"), *SUB_KEY,
            F.col("f.name").alias("name"), F.lit(True).alias("active")))

    @cached_property
    def known_subtasks(self) -> DataFrame:
        """Subtasks declared by this batch or stored by earlier loads."""
        stored = self.store.read if self._staged is None else self.store.appended
        known = self.subtasks.select(*SUB_KEY).unionByName(stored("subtasks").select(*SUB_KEY))
        return known.distinct().withColumn("found", F.lit(True))

    def _resolve(self, located: DataFrame) -> DataFrame:
        resolved = located.join(self.known_subtasks, SUB_KEY, "left")
        return resolved.withColumn("found", F.coalesce("found", F.lit(False)))

    # -- lines ---------------------------------------------------------------------------

    @cached_property
    def roster(self) -> DataFrame:
        return labor_roster(self.tables.cells, self.profile)

    @cached_property
    def labor_rows(self) -> DataFrame:
        """Priced labor rows of admitted mods with their event keys."""
        sheets = materialize(labor_sheets(self.profile, self.roster).join(self._event_keys(), "workbook_id"))
        return materialize(labor_rows(self.tables.cells, sheets))

    @cached_property
    def located_work(self) -> DataFrame:
        """Work items of admitted mods with their event keys and, unless staged, their company costs."""
        if self._staged is not None:
            return self._staged.work
        priced = self.labor_rows.withColumn("company_costs", company_costs(F.col("hours")))
        return labor_work_items(priced, *EVENT_FIELDS, "company_costs")

    @cached_property
    def work_lines(self) -> DataFrame:
        """Work items of admitted mods with their subtask resolution."""
        return materialize(self._resolve(self.located_work))

    @cached_property
    def staff_hours(self) -> DataFrame:
        return labor_staff_hours(self.labor_rows)

    @cached_property
    def staff_cost(self) -> DataFrame:
        return labor_staff_cost(self.staff_hours)

    @cached_property
    def company_cost(self) -> DataFrame:
        """Labor cost per work row and company text of admitted mods."""
        if self._staged is not None:
            return self._staged.company_cost
        return labor_company_cost(self.labor_rows, *EVENT_FIELDS)

    @cached_property
    def bad_rows(self) -> DataFrame:
        """Work rows of admitted mods whose outline number or hours hold text, or hours too large to store. The rows above the
        first work row hold headings."""
        if self._staged is not None:
            return self._staged.bad_rows
        unusable = F.col("b_num").isNull() | F.exists("hours", lambda h: h["hours"].isNull())
        return self.labor_rows.filter((F.col("row_no") >= L.LABOR_FIRST_WORK_ROW) & unusable).select(
            "workbook_id", "row_no", *EVENT_FIELDS)

    def staged(self) -> StagedMods:
        """This batch's admitted mods as staged lines."""
        return StagedMods(
            admitted=self.admitted, subtask_rows=self.subtask_rows, work=self.located_work.drop("company_costs"),
            company_cost=self.company_cost, cost_lines=self.located_cost_lines, bad_rows=self.bad_rows)

    @cached_property
    def located_cost_lines(self) -> DataFrame:
        """Travel and expense lines of admitted mods with their event keys."""
        if self._staged is not None:
            return self._staged.cost_lines
        cells = self.tables.cells
        both = (travel_lines(cells).withColumnRenamed("travel_no", "number")
                .withColumn("line_type", F.lit("travel"))
                .unionByName(expense_lines(cells).withColumnRenamed("expense_no", "number")
                             .withColumn("line_type", F.lit("expense"))))
        return both.join(self._event_keys(), "workbook_id")

    @cached_property
    def _cost_lines(self) -> DataFrame:
        """Travel and expense lines, resolved together in one pass."""
        return materialize(self._resolve(self.located_cost_lines))

    @cached_property
    def travel_lines(self) -> DataFrame:
        return self._cost_lines.filter(F.col("line_type") == "travel").drop(
            "line_type").withColumnRenamed("number", "travel_no")

    @cached_property
    def expense_lines(self) -> DataFrame:
        return self._cost_lines.filter(F.col("line_type") == "expense").drop(
            "line_type").withColumnRenamed("number", "expense_no")

    def subtask_lookup(self) -> DataFrame:
        cols = ["workbook_id", "line_type", "row_no", "proj_no", "task_no", "sub_no", "found"]
        parts = [(self.work_lines, "work"), (self.travel_lines, "travel"),
                 (self.expense_lines, "expense")]
        out = None
        for df, kind in parts:
            part = df.withColumn("line_type", F.lit(kind)).select(*cols)
            out = part if out is None else out.unionByName(part)
        return out

    def task_lookup(self) -> DataFrame:
        return self.admitted.select("workbook_id", *TASK_KEY,
                                    stable_id("task", *TASK_KEY).alias("task_id"))

    # -- items ---------------------------------------------------------------------------

    def _items(self, lines: DataFrame, kind: str, number: str, fields: list[str]) -> DataFrame:
        key = SUB_KEY + [number]
        first = lines.filter(F.col("found")).groupBy(*key).agg(_first(*fields).alias("f"))
        return first.select(
            stable_id(kind, *key).alias(f"{kind}_id"),
            stable_id("subtask", *SUB_KEY).alias("sub_id"), *key,
            *[F.col(f"f.{f}").alias(f) for f in fields])

    @cached_property
    def work(self) -> DataFrame:
        items = self._items(self.work_lines, "work", "work_no", ["work_name", "deliv_name"])
        return items.withColumnRenamed("work_name", "name").withColumn("active", F.lit(True))

    @cached_property
    def travel(self) -> DataFrame:
        items = self._items(self.travel_lines, "travel", "travel_no", ["name"])
        return items.withColumn("active", F.lit(True))

    @cached_property
    def expenses(self) -> DataFrame:
        items = self._items(self.expense_lines, "expense", "expense_no", ["name"])
        return items.withColumn("active", F.lit(True))

    @cached_property
    def deliverables(self) -> DataFrame:
        def part(items, kind, number, id_col, name):
            key = F.concat_ws("|", "proj_no", "task_no", F.col("sub_no").cast("string"),
                              number)
            return items.filter(F.col(name).isNotNull()).select(
                F.lit(kind).alias("type"), key.alias("item_key"),
                F.col(id_col).alias("item_id"), F.col(name).alias("name"))

        out = (part(self.work, "work", "work_no", "work_id", "deliv_name")
               .unionByName(part(self.travel, "travel", "travel_no", "travel_id", "name"))
               .unionByName(part(self.expenses, "expense", "expense_no", "expense_id",
                                 "name")))
        return out.select(
            stable_id("deliverable", "type", "item_key").alias("deliv_id"), "type",
            "item_key", "item_id", "name", F.lit(False).alias("complete"),
            F.lit(True).alias("active"))

    # -- costs ---------------------------------------------------------------------------

    def _with_company(self, lines: DataFrame) -> DataFrame:
        names = self.master.by_name().select("name", "company_id")
        names = names.withColumnRenamed("name", "master_name")
        return lines.join(names, lines["company"] == names["master_name"], "left").drop(
            "master_name")

    @cached_property
    def labor_lines(self) -> DataFrame:
        """Cost per work row and company text of admitted mods, with company and subtask
        resolution."""
        item = ["workbook_id", "row_no", *EVENT_KEY, "event_id", "sub_no", "work_no", "found"]
        if self._staged is None:
            lines = self.work_lines.select(*item, F.inline("company_costs"))
        else:
            lines = self.company_cost.select("workbook_id", "row_no", "company", "cost").join(
                self.work_lines.select(*item), ["workbook_id", "row_no"])
        return materialize(self._with_company(lines))

    @cached_property
    def labor(self) -> DataFrame:
        ok = self.labor_lines.filter(F.col("found") & F.col("company_id").isNotNull())
        return ok.select(
            stable_id("labor", *EVENT_KEY, "row_no", "company_id").alias("labor_id"),
            "workbook_id", "row_no", "company_id", *EVENT_KEY, "sub_no", "work_no", "cost",
            "event_id", stable_id("work", *SUB_KEY, "work_no").alias("work_id"))

    def _cost_items(self, lines: DataFrame, kind: str, number: str) -> DataFrame:
        ok = self._with_company(lines).filter(
            F.col("found") & F.col("company_id").isNotNull() & F.col("cost").isNotNull())
        return ok.select(
            stable_id(kind, *EVENT_KEY, "row_no").alias(f"{kind}_id"),
            "workbook_id", "row_no", "company_id", "cost", *EVENT_KEY, "sub_no", number,
            "event_id")

    @cached_property
    def trips(self) -> DataFrame:
        out = self._cost_items(self.travel_lines, "trip", "travel_no")
        return out.withColumn("travel_id", stable_id("travel", *SUB_KEY, "travel_no"))

    @cached_property
    def purchases(self) -> DataFrame:
        out = self._cost_items(self.expense_lines, "purchase", "expense_no")
        return out.withColumn("expense_id", stable_id("expense", *SUB_KEY, "expense_no"))

    # -- events, files, rejects ----------------------------------------------------------

    @cached_property
    def events(self) -> DataFrame:
        return self.admitted.select(
            "event_id", *EVENT_KEY, "start_date", "end_date", F.lit("mod").alias("event_type"),
            F.col("stored_file_name").alias("file_name"), "workbook_id", "file_id")

    @cached_property
    def files(self) -> DataFrame:
        listed = self.tables.files.select("workbook_id", "modification_time")
        return self.admitted.join(listed, "workbook_id", "left").select(
            "file_id", F.lit(L.MOD_FILE_TYPE).alias("file_type_id"),
            F.col("stored_file_name").alias("file_name"), F.col("workbook_id").alias("path"),
            "modification_time")

    @cached_property
    def rejects(self) -> DataFrame:
        """Refused workbooks and lines, one row each, with the cost they carried."""
        return self.workbook_rejects.unionByName(self.line_rejects)

    @cached_property
    def workbook_rejects(self) -> DataFrame:
        """Refused mod workbooks. A mod refused only because it loaded itself earlier is
        not refused again."""
        refused = self.status.filter(~F.col("status").isin(*self.admitted_statuses, "unchanged") & ~(
            (F.col("status") == "duplicate_mod") & F.coalesce("self_loaded", F.lit(False))))
        return reject_rows(refused, None, F.col("status"))

    @cached_property
    def line_rejects(self) -> DataFrame:
        """Refused lines of admitted mods."""
        parts = [reject_rows(self.bad_rows, L.LABOR_SHEET, F.lit("bad_number"))]

        def line_reason(with_cost_check):
            r = (F.when(F.col("company_id").isNull(), F.lit("unknown_company"))
                 .when(~F.col("found"), F.lit("unknown_subtask")))
            if with_cost_check:
                r = r.when(F.col("cost").isNull(), F.lit("bad_number"))
            return r

        unknown_co = F.when(F.col("reason") == "unknown_company", F.col("company"))
        labor = self.labor_lines.withColumn("reason", line_reason(False)).filter(
            F.col("reason").isNotNull())
        parts.append(reject_rows(labor, L.LABOR_SHEET, F.col("reason"), unknown_co, F.col("cost"),
                            F.col("company"), "work_no"))
        for lines, sheet, number in ((self.travel_lines, L.TRAVEL_SHEET, "travel_no"),
                                     (self.expense_lines, L.EXPENSES_SHEET, "expense_no")):
            bad = self._with_company(lines).withColumn("reason", line_reason(True)).filter(
                F.col("reason").isNotNull())
            parts.append(reject_rows(bad, sheet, F.col("reason"), unknown_co, F.col("cost"), item_no=number))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writing -------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def write(self, tables: list[str] | None = None) -> None:
        """Append every table's new rows to the store, events last.

        The load's decisions (statuses and resolved lines) are written as stages before the
        first append, so the appends cannot change them.
        """
        tables = tables or WRITE_ORDER
        self.prepare(tables)
        frames = {name: self.table(name) for name in tables}
        append_all(self.store, frames, last="events")

    def prepare(self, tables: list[str]) -> None:
        """Write the stages that ``tables`` need: statuses first, then the work rows (priced
        only where costs are asked for) and the travel and expense lines as concurrent jobs."""
        if self._staged is None:
            _ = self.status
        wanted = set(tables)
        stages = []
        if wanted & {"labor", "rejects"}:
            stages.append("labor_lines")
        elif wanted & {"work", "deliverables"}:
            stages.append("work_lines")
        if wanted & {"travel", "expenses", "deliverables", "trips", "purchases", "rejects"}:
            stages.append("_cost_lines")
        if stages:
            _ = self.known_subtasks
            run_together(partial(getattr, self, stage) for stage in stages)
