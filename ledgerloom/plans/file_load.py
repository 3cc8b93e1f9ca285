"""Loading workbook files as they were uploaded, and reports on what a store then holds.

The files are decoded once, then go through the mod load and the rate load like any other
cells. A store keeps what earlier runs loaded, so uploads can be loaded run by run.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import COST
from ledgerloom.operators.master import validate_master
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.mod_load import TASK_KEY, ModLoad, reject_rows
from ledgerloom.plans.rate_load import RateLoad
from ledgerloom.sinks.store import TableStore
from ledgerloom.sources.tables import ProjectTables
from ledgerloom.sources.workbooks import decode_files


def _sum_cost(condition=None):
    cost = F.col("cost") if condition is None else F.when(condition, F.col("cost"))
    return F.coalesce(F.sum(cost), F.lit(0)).cast(COST)


def stored_costs(store: TableStore) -> DataFrame:
    """Every stored labor, trip and purchase cost with its event and workbook."""
    columns = ["proj_no", "task_no", "event_no", "workbook_id", "cost"]
    return reduce(DataFrame.unionByName,
                  [store.read(name).select(columns) for name in ("labor", "trips", "purchases")])


def load_workbook_files(files: DataFrame, tables: ProjectTables, store: TableStore,
                        mod_load: type[ModLoad] = ModLoad) -> DataFrame:
    """Decode ``files`` (workbook_id, content), load their mods and rate sheets into ``store``,
    and return one row per file with what became of it.

    A file that is damaged, empty or no workbook is ``unreadable``; a workbook of neither layout
    is ``missing_sheet``. Both are stored as rejects and stop no other file. ``cost`` is what the
    store holds for a mod. Loading the same files again stores nothing. ``mod_load`` is the kind of load that mods go through.
    """
    cells, state = decode_files(files)
    listed = state.select("workbook_id", F.lit(None).cast("timestamp").alias("modification_time"))
    batch = replace(tables, files=listed, cells=cells)
    master, profile = validate_master(tables.companies), materialize(workbook_profile(batch.cells))
    mods = mod_load(batch, store, profile=profile, master=master)
    rates = RateLoad(batch, store, profile=profile, master=master)
    kinds = state.join(profile.select("workbook_id", "has_setup", "has_rates"), "workbook_id", "left").select(
        "workbook_id", F.when(F.col("has_setup"), "mod").when(F.col("has_rates"), "rate").otherwise("other")
        .alias("kind"), F.when(F.col("problem").isNotNull(), "unreadable").otherwise("missing_sheet").alias("refusal"))
    store.append_new("rejects", reject_rows(kinds.filter("kind = 'other'"), None, F.col("refusal")))
    mods.write()
    rates.write()

    costs = stored_costs(store).groupBy("workbook_id").agg(_sum_cost().alias("cost"))
    loaded_mods = mods.statuses().select("workbook_id", F.col("status").alias("mod_status"),
                                         "proj_no", "task_no", "event_no")
    loaded_rates = rates.statuses().withColumnRenamed("status", "rate_status")
    mod, rate = F.col("kind") == "mod", F.col("kind") == "rate"
    return (kinds.join(loaded_mods, "workbook_id", "left").join(loaded_rates, "workbook_id", "left")
            .join(costs, "workbook_id", "left").select(
        "workbook_id", "kind",
        F.when(mod, F.col("mod_status")).when(rate, F.col("rate_status")).otherwise(F.col("refusal")).alias("status"),
        "proj_no", "task_no", "event_no",
        *[F.when(rate, F.col(c)).alias(c) for c in ("company", "effective_date", "staff_lines")],
        F.when(mod, F.coalesce("cost", F.lit(0))).cast(COST).alias("cost")))


def keep_rate_history(tables: ProjectTables, store: TableStore) -> None:
    """Bring an existing rate history and file register into ``store``, once."""
    names = tables.file_register.groupBy("file_id").agg(F.first("file_name").alias("file_name"))
    store.append_new("staff", tables.staff_rate_log.join(names, "file_id", "left").select(
        F.col("staff_id").cast("string").alias("staff_id"), F.lit(None).cast("string").alias("workbook_id"),
        F.lit(None).cast("int").alias("row_no"), "name", "level", "rate", "company_id", "effective_date",
        "file_name", F.col("file_id").cast("string").alias("file_id")))
    store.append_new("files", tables.file_register.select(
        F.col("file_id").cast("string").alias("file_id"), "file_type_id", "file_name", "path",
        F.lit(None).cast("timestamp").alias("modification_time")))


def budget_change(store: TableStore, loaded: DataFrame) -> DataFrame:
    """Per task that got a mod from the files in ``loaded`` (a result of
    ``load_workbook_files``): events and costs from before, and those that these files added."""
    new = loaded.filter("kind = 'mod' AND status = 'loaded'").select("workbook_id", F.lit(True).alias("added"))
    tasks = loaded.filter("kind = 'mod' AND status = 'loaded'").select(*TASK_KEY).distinct()
    added = F.col("added").isNotNull()
    events = store.read("events").join(new, "workbook_id", "left").groupBy(*TASK_KEY).agg(
        F.count_if(~added).alias("events_before"), F.count_if(added).alias("events_added"))
    costs = stored_costs(store).join(new, "workbook_id", "left").groupBy(*TASK_KEY).agg(
        _sum_cost(~added).alias("cost_before"), _sum_cost(added).alias("cost_added"))
    before, more = [F.coalesce(c, F.lit(0)).cast(COST) for c in ("cost_before", "cost_added")]
    return tasks.join(events, TASK_KEY).join(costs, TASK_KEY, "left").select(
        *TASK_KEY, "events_before", "events_added", before.alias("cost_before"), more.alias("cost_added"),
        (before + more).cast(COST).alias("cost_after"))
