"""Loading mod workbooks as their cells arrive.

Each micro-batch classifies its workbooks against what earlier micro-batches completed
(first to arrive wins), stages the admitted mods' lines, and re-derives the stored tables
of only the tasks it touched from all staged lines of those tasks. A later mod can declare
a subtask that an earlier line needed or carry a smaller event number that decides an
item's name; re-deriving the task gives the same tables as one batch load of everything.
Derived rows are kept per task version in the store, which shows each task's latest version
together with what batch loads appended.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.master import validate_master
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.mod_load import STATUS_COLUMNS, ModLoad, StagedMods
from ledgerloom.schemas import ID_COLUMN
from ledgerloom.sinks.store import TableStore, run_together
from ledgerloom.sources.tables import ProjectTables
from ledgerloom.streaming.staging import TASK, StageArea, task_bucket

STAGES = {
    "admitted": ["workbook_id"],
    "subtask_rows": ["workbook_id", "row_no"],
    "work": ["workbook_id", "row_no"],
    "company_cost": ["workbook_id", "row_no", "company"],
    "cost_lines": ["workbook_id", "line_type", "row_no"],
    "bad_rows": ["workbook_id", "row_no"],
}
DERIVED = ["tasks", "subtasks", "work", "travel", "expenses", "deliverables", "labor",
           "trips", "purchases", "rejects"]


def _with_task(name: str, df: DataFrame, admitted: DataFrame) -> DataFrame:
    if name == "deliverables":
        parts = F.split("item_key", r"\|")
        return df.withColumn("proj_no", F.get(parts, 0)).withColumn("task_no", F.get(parts, 1))
    if name == "rejects":
        return df.join(admitted.select("workbook_id", *TASK), "workbook_id")
    return df


class ModStream:
    """The stored state of a mod stream: the store and its staging area."""

    def __init__(self, store: TableStore):
        self.store = store
        self.stage = StageArea(store.spark, f"{store.root}/stage")

    def statuses(self) -> DataFrame:
        return self.store.read("mod_status").select(*STATUS_COLUMNS)

    def staged_for(self, tasks: DataFrame, buckets: list[int], schemas: dict) -> StagedMods:
        """Staged lines of ``tasks``, which lie in ``buckets``; only these are read."""
        keys = tasks.withColumn("task_bucket", task_bucket())
        frames = {n: self.stage.read(n, schemas[n]).filter(F.col("task_bucket").isin(buckets))
                  .join(keys, ["task_bucket", *TASK], "left_semi").drop("task_bucket")
                  for n in STAGES}
        return StagedMods(**frames)

    def load_batch(self, tables: ProjectTables, master, batch_id: int) -> None:
        load = ModLoad(tables, self.store, master=master)
        self.store.append_new("mod_status", load.statuses().withColumn(
            "batch", F.lit(batch_id).cast("bigint")))
        touched = materialize(load.admitted.select(*TASK).distinct())
        # At most TASK_BUCKETS numbers.
        buckets = [r.b for r in touched.select(task_bucket().alias("b")).distinct().collect()]
        staged = load.staged()
        schemas, appends = {}, []
        for name, key in STAGES.items():
            rows = getattr(staged, name).withColumn("task_bucket", task_bucket())
            schemas[name] = rows.schema
            appends.append(partial(self.stage.append_new, name, rows, key, "task_bucket", buckets))
        appends.append(partial(self.store.append_new, "files", load.files))
        appends.append(partial(self.store.append_new, "rejects", load.workbook_rejects))
        run_together(appends)
        derive = ModLoad(tables, self.store, master=master,
                         staged=self.staged_for(touched, buckets, schemas))
        derive.prepare(DERIVED)
        version = F.lit(batch_id).cast("bigint")
        appends = []
        for name in DERIVED:
            derived = derive.line_rejects if name == "rejects" else derive.table(name)
            id_col = ID_COLUMN[name]
            rows = _with_task(name, derived, derive.admitted).join(
                self.store.appended(name).select(id_col), id_col, "left_anti").withColumn("version", version)
            appends.append(partial(self.store.versions.append_new, name, rows, [id_col, "version"],
                                   "version", [batch_id]))
        run_together(appends)
        self.store.versions.append_new("task_versions", touched.withColumn("version", version),
                                       TASK + ["version"])
        self.store.append_new("events", load.events)


def stream_mod_workbooks(cells_stream: DataFrame, tables: ProjectTables, state: ModStream,
                         checkpoint: str, trigger: dict | None = None):
    """Start loading mod workbooks from ``cells_stream``; all cells of one workbook must
    arrive in the same micro-batch."""
    master = validate_master(tables.companies)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch_tables = ProjectTables(batch, tables.files, tables.companies,
                                     tables.company_classes, tables.staff_rate_log,
                                     tables.file_register)
        state.load_batch(batch_tables, master, batch_id)

    writer = cells_stream.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
