"""Loading corrected versions of mods in place of the stored ones."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import COST
from ledgerloom.plans.file_load import load_workbook_files, stored_costs
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.mod_load import EVENT_KEY, WRITE_ORDER, ModLoad, duplicate_mods, registered_mods
from ledgerloom.plans.revisions import fingerprints
from ledgerloom.sinks.store import TableStore
from ledgerloom.sources.tables import ProjectTables

MARK = ["filled", "first", "second"]


class ModReplacement(ModLoad):
    """A mod load that takes a number it has stored before as a correction instead of a duplicate.

    A mod with exactly the stored workbook's cells is ``unchanged``. Any other takes its place as ``replaced``: its period,
    file, costs and refused lines are stored, and those of the earlier workbook go out of use. Tasks, subtasks and items
    stay. The store keeps a fingerprint of each loaded workbook, so no earlier cells are read; a mod that was stored without
    one is always replaced.

    A correction needs a workbook_id of its own: an id that is stored with other cells, or was replaced before, is refused
    as ``duplicate_mod``. So are mods that only the given file register knows, since nothing of theirs is stored.
    """

    admitted_statuses = ("loaded", "replaced")

    @cached_property
    def duplicates(self) -> DataFrame:
        registered = registered_mods(self.tables.file_register, self.store).filter("loaded_by IS NULL")
        return duplicate_mods(self.header, registered)

    @cached_property
    def fingerprints(self) -> DataFrame:
        mods = self.profile.filter("has_setup").select("workbook_id")
        marks = fingerprints(self.tables.cells.join(mods, "workbook_id", "left_semi"))
        return materialize(marks.select("workbook_id", "fingerprint.*"))

    def reviewed(self, status: DataFrame) -> DataFrame:
        mark = F.struct(*MARK)
        new = self.fingerprints.select("workbook_id", mark.alias("new_cells"))
        old = self.store.read("fingerprints").select(F.col("workbook_id").alias("stored_workbook"), mark.alias("old_cells"))
        stored = self.store.read("events").select(*EVENT_KEY, F.col("workbook_id").alias("stored_workbook"))
        replaced = self.store.read("replaced_workbooks")
        gone = replaced.select("workbook_id", F.lit(True).alias("gone"))
        # Corrections whose load stopped after the earlier version had gone out of use.
        begun = replaced.select(F.col("replaced_by").alias("workbook_id"), F.lit(True).alias("begun")).distinct()
        outcome = (F.when(F.col("gone"), "duplicate_mod")
                   .when(F.col("stored_workbook").isNull(), F.when(F.col("begun"), "replaced").otherwise("loaded"))
                   .when(F.col("new_cells") == F.col("old_cells"), "unchanged")
                   .when(F.col("stored_workbook") == F.col("workbook_id"), "duplicate_mod").otherwise("replaced"))
        known = (status.join(stored.join(old, "stored_workbook", "left"), EVENT_KEY, "left")
                 .join(new, "workbook_id", "left").join(gone, "workbook_id", "left").join(begun, "workbook_id", "left"))
        return known.withColumn("status", F.when(F.col("status") == "loaded", outcome).otherwise(F.col("status"))).select(
            *status.columns, "stored_workbook")

    def write(self, tables: list[str] | None = None) -> None:
        """Take replaced workbooks out of use, then append the new rows, events last. A load that stopped part way
        completes when rerun."""
        self.prepare(tables or WRITE_ORDER)
        self.store.append_new("fingerprints", self.fingerprints.join(self.admitted, "workbook_id", "left_semi"))
        self.store.append_new("replaced_workbooks", self.status.filter(
            "status = 'replaced' AND stored_workbook IS NOT NULL").select(
            F.col("stored_workbook").alias("workbook_id"), F.col("workbook_id").alias("replaced_by")))
        super().write(tables)


def replace_revised_mods(files: DataFrame, tables: ProjectTables, store: TableStore) -> DataFrame:
    """Load the workbook ``files`` (workbook_id, content), corrected mods in place of the stored ones. One row per mod
    workbook: what became of it, and the cost stored under its number before and after (null for refused mods)."""
    def costs(name: str) -> DataFrame:
        return stored_costs(store).groupBy(*EVENT_KEY).agg(F.sum("cost").alias(name))

    before = materialize(costs("cost_before"))
    loaded = load_workbook_files(files, tables, store, mod_load=ModReplacement).filter("kind = 'mod'")
    stored = F.col("status").isin(*ModReplacement.admitted_statuses, "unchanged")
    return loaded.join(before, EVENT_KEY, "left").join(costs("cost_after"), EVENT_KEY, "left").select(
        "workbook_id", "status", *EVENT_KEY,
        *[F.when(stored, F.coalesce(c, F.lit(0))).cast(COST).alias(c) for c in ("cost_before", "cost_after")])
