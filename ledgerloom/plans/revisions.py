"""Workbooks that were delivered again: true copies, and versions that someone changed.

A load refuses a second mod of the same number, or a second rate sheet of the same company and date, as a
duplicate. Some of them are corrections, whose changes would be lost unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.headers import mod_header, rate_header
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.plans.materialize import materialize
from ledgerloom.sources.cells import distinct_cells

POSITION = ["sheet", "row_no", "col_no"]


def repeated_workbooks(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Every workbook of the cell tables ``stored`` and ``uploaded`` that repeats another one, with its ``kind`` and the
    ``original``: the smallest workbook_id among the stored ones, or among the uploads if none is stored."""
    profile = workbook_profile(stored).withColumn("is_new", F.lit(False)).union(
        workbook_profile(uploaded).withColumn("is_new", F.lit(True)))
    mods = mod_header(profile.filter("has_setup")).select(
        "workbook_id", F.lit("mod").alias("kind"), F.array("proj_no", "task_no", "event_no").alias("identity"))
    rates = rate_header(profile.filter("has_rates AND NOT coalesce(has_setup, false)")).select(
        "workbook_id", F.lit("rate").alias("kind"), F.array("company", F.col("effective_date").cast("string")).alias("identity"))
    known = mods.union(rates).join(profile.select("workbook_id", "is_new"), "workbook_id")
    originals = known.groupBy("kind", "identity").agg(
        F.min(F.struct("is_new", "workbook_id"))["workbook_id"].alias("original"), F.count("*").alias("n")).filter("n > 1")
    return known.join(originals, ["kind", "identity"]).filter("workbook_id <> original").select(
        "workbook_id", "kind", "original")


def fingerprints(cells: DataFrame) -> DataFrame:
    """A fingerprint of each workbook's filled cells. Their order does not matter, and copies of a cell count once, so tasks
    can work out parts of it. Only hashes are shuffled, no texts."""
    content = [*POSITION, "text"]
    hashes = cells.select("workbook_id", F.xxhash64(*content).alias("first"),
                          F.xxhash64(F.lit("second"), *reversed(content)).alias("second")).distinct()
    return hashes.groupBy("workbook_id").agg(F.struct(
        F.count("*").alias("filled"), F.bit_xor("first").alias("first"), F.bit_xor("second").alias("second"))
        .alias("fingerprint"))


def repeated_workbook_changes(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """What sets each repeated workbook apart from its original: cells filled only here (``added``), only there
    (``removed``), or in both with another text (``changed``). ``same`` marks true copies.

    Workbooks with their original's fingerprint are true copies, and no cell of theirs is compared. Of several
    equal versions of one original, only one is compared.
    """
    repeated = materialize(repeated_workbooks(stored, uploaded))
    involved = repeated.select("workbook_id").union(repeated.select("original")).distinct()
    cells = materialize(distinct_cells(stored.union(uploaded).join(involved, "workbook_id", "left_semi")))
    marks = fingerprints(cells)
    marked = materialize(repeated.join(marks, "workbook_id").join(
        marks.toDF("original", "original_fingerprint"), "original"))
    versions = (marked.filter("fingerprint <> original_fingerprint").groupBy("original", "fingerprint")
                .agg(F.min("workbook_id").alias("version")))

    here = cells.join(versions.select(F.col("version").alias("workbook_id")), "workbook_id").select(
        F.col("workbook_id").alias("version"), *POSITION, F.col("text").alias("new"), F.lit(None).cast("string").alias("old"))
    there = cells.withColumnRenamed("workbook_id", "original").join(versions, "original").select(
        "version", *POSITION, F.lit(None).cast("string").alias("new"), F.col("text").alias("old"))
    compared = here.union(there).groupBy("version", *POSITION).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    counts = compared.groupBy("version").agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("new") != F.col("old")).alias("changed"))
    differing = versions.join(counts, "version").drop("version")
    found = marked.join(differing, ["original", "fingerprint"], "left")
    return found.select("workbook_id", "kind", "original", F.col("added").isNull().alias("same"),
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")])
