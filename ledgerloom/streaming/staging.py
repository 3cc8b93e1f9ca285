"""Append-only staging tables keyed by natural keys, and versioned derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Staged rows are partitioned by a hash bucket of their task, so a micro-batch reads only
# the buckets of the tasks it touches.
TASK_BUCKETS = 64
TASK = ["proj_no", "task_no"]

# How Spark says that a table was not written yet, or that its first write did not finish.
NOT_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOT_STORED:
            return None
        raise


def task_bucket(proj_no: str = "proj_no", task_no: str = "task_no"):
    return F.pmod(F.xxhash64(proj_no, task_no), F.lit(TASK_BUCKETS)).cast("int")


class StageArea:
    """Parquet tables under ``root`` that only ever gain rows they do not hold yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema=None) -> DataFrame | None:
        return read_stored(self.spark, self.path(name), schema)

    def append_new(self, name: str, rows: DataFrame, key: list[str],
                   partition: str | None = None, values: Sequence[int] = ()) -> None:
        """Append rows whose ``key`` is not stored yet. With ``partition``, the table is
        partitioned by that column, ``rows`` lie in its partitions ``values``, and only these
        are read to find stored keys."""
        stored = self.read(name, rows.schema)
        if stored is not None and partition is not None:
            stored = stored.filter(F.col(partition).isin(list(values)))
        fresh = rows if stored is None else rows.join(stored.select(*key), key, "left_anti")
        writer = fresh.write.mode("append")
        if partition is not None:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(name))


def latest_versions(rows: DataFrame, versions: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the latest version recorded for their key; ``versions`` holds (key..., version)
    per recomputation, so a key whose latest recomputation produced no rows shows none."""
    latest = versions.groupBy(*key).agg(F.max("version").alias("version"))
    return rows.join(latest, key + ["version"]).drop("version")
