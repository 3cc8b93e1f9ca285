"""Finding the most similar of many known names without comparing a name with all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``name`` of ``names``, the ``known_id`` and ``distance`` of the known name that the fewest
    insertions, deletions and replacements of characters turn it into; ties go to the smallest id.

    ``known`` holds ``known_id`` and ``known_name``. Nulls are left out; without known names no row is returned.

    A known name is cut into k + 1 segments. A name within k edits of it holds at least one of them unchanged, so the
    two meet in a join on segments. k starts at 1 and about doubles for the names that found nothing yet, so only
    names unlike all others are compared with many.
    """
    known = materialize(known.dropna().withColumn("size", F.length("known_name")))
    left = names.select("name").dropna().distinct().withColumn("length", F.length("name"))
    longest = known.agg(F.max("size")).first()[0]
    found, edits = None, 1
    while longest is not None:
        left = materialize(left)
        pairs = _within(left, known, edits).groupBy("name").agg(F.min(F.struct("distance", "known_id")).alias("best"))
        near = materialize(pairs.select("name", "best.known_id", "best.distance"))
        found = near if found is None else found.union(near)
        left = left.join(near, "name", "left_anti")
        if left.isEmpty():
            return found
        edits = 2 * edits + 1
    return left.select("name", F.lit(None).cast(known.schema["known_id"].dataType).alias("known_id"),
                       F.lit(0).alias("distance")).limit(0)


def _within(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """All pairs with at most ``edits`` edits between them, with their distance."""
    count = edits + 1

    def start(i):
        return F.floor(i * F.col("size") / count).cast("int")

    segments = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i")).select(
        "known_id", "known_name", "size",
        F.substring("known_name", start(F.col("i")) + 1, start(F.col("i") + 1) - start(F.col("i"))).alias("segment"))
    # The lengths that segments of known names can have whose length differs by no more than ``edits``.
    fewest = F.greatest(F.floor((F.col("length") - edits) / count), F.lit(0)).cast("int")
    most = F.ceil((F.col("length") + edits) / count).cast("int")
    parts = names.withColumn("n", F.explode(F.sequence(fewest, F.least(most, F.col("length"))))).withColumn(
        "at", F.explode(F.when(F.col("n") == 0, F.array(F.lit(1))).otherwise(
            F.sequence(F.lit(1), F.col("length") - F.col("n") + 1)))).select(
        "name", "length", F.substring("name", F.col("at"), F.col("n")).alias("segment")).distinct()
    pairs = parts.join(segments, "segment").filter(F.abs(F.col("length") - F.col("size")) <= edits).select(
        "name", "known_id", "known_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known_name", edits)).filter("distance >= 0")
