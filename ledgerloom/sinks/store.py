"""A folder of Parquet tables that loads append to.

Parquet offers no transactions or MERGE, so every append is idempotent instead: rows carry
ids derived from natural keys, and only ids not yet stored are written (a left anti-join
against the stored ids). Rerunning a load, or finishing one that stopped part way, writes
exactly the missing rows. Readers see a table as it was when they were created.

A stream of mods can't only append: a later mod may rename an item or declare a subtask that an
earlier line needed. It writes whole tasks again as versions beside the appended rows, and
reading a table gives the appended rows and each task's latest version together.

Nothing is deleted either. Rows go out of use by an entry in one of two small tables, which readers leave out:
``replaced_workbooks`` lists mods whose corrected version was loaded, ``settled_rejects`` refused lines that were
loaded later or are refused for another reason now.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import ID_COLUMN, OUT_OF_USE, STORED
from ledgerloom.streaming.staging import TASK, StageArea, latest_versions, read_stored


class TableStore:
    """Tables under ``root``, one Parquet folder per table, with the schemas in
    ``ledgerloom.schemas.STORED``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = StageArea(spark, f"{self.root}/versions")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The stored rows of ``name``; empty when nothing was stored yet."""
        rows = self.appended(name)
        streamed, versions = self.versions.read(name), self.versions.read("task_versions")
        if streamed is None or versions is None:
            return rows
        return rows.unionByName(latest_versions(streamed, versions, TASK).select(rows.columns))

    def appended(self, name: str) -> DataFrame:
        """The rows of ``name`` that loads appended and that are in use, without those of a stream's tasks."""
        rows = read_stored(self.spark, self.path(name), STORED[name])
        if rows is None:
            return self.spark.createDataFrame([], STORED[name])
        for listing, column in OUT_OF_USE.get(name, {}).items():
            gone = read_stored(self.spark, self.path(listing), STORED[listing])
            if gone is not None:
                rows = rows.join(gone.select(F.col(ID_COLUMN[listing]).alias(column)), column, "left_anti")
        return rows.select(STORED[name].names)

    def append_new(self, name: str, rows: DataFrame) -> None:
        """Append the rows whose id is not stored yet (ids are unique within ``rows``)."""
        id_col = ID_COLUMN[name]
        schema = STORED[name]
        stored = self.read(name).select(id_col)
        fresh = rows.select(*[c.name for c in schema.fields]).join(stored, id_col, "left_anti")
        fresh.write.mode("append").parquet(self.path(name))


def run_together(jobs: Iterable[Callable[[], object]], parallel: int = 4) -> None:
    """Run jobs that do not depend on one another as concurrent Spark jobs, submitted from a
    small thread pool. Returns when all have finished; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


def append_all(store: TableStore, frames: dict[str, DataFrame], last: str | None = None) -> None:
    """Append every table of ``frames``; ``last`` only after all others have finished."""
    run_together(partial(store.append_new, name, rows) for name, rows in frames.items() if name != last)
    if last in frames:
        store.append_new(last, frames[last])
