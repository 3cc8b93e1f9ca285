"""The upload folder: what each listed file is, and files that reached the scan late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.sources.cells import distinct_cells

MICROS_PER_DAY = 86_400 * 1_000_000


def workbook_inventory(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Each listed file as 'mod', 'rate' or 'other', with distinct cell and sheet counts."""
    per_book = distinct_cells(cells.select("workbook_id", "sheet", "row_no", "col_no"))
    stats = per_book.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("sheet").alias("sheets"),
        F.max(F.col("sheet") == L.SETUP_SHEET).alias("is_mod"),
        F.max(F.col("sheet") == L.RATES_SHEET).alias("is_rate"))
    out = files.select("workbook_id", "file_name").join(stats, "workbook_id", "left")
    kind = (F.when(F.coalesce("is_mod", F.lit(False)), F.lit("mod"))
            .when(F.coalesce("is_rate", F.lit(False)), F.lit("rate")).otherwise(F.lit("other")))
    return out.select("workbook_id", "file_name", kind.alias("kind"),
                      F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
                      F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"))


def late_arrivals(files: DataFrame, days: int = 30) -> DataFrame:
    """Files received more than ``days`` days after their last modification."""
    lag = F.timestamp_diff("MICROSECOND", F.col("modification_time"), F.col("received_at"))
    out = files.filter(F.col("received_at").isNotNull()).withColumn("lag_us", lag)
    return out.filter(F.col("lag_us") > F.lit(days * MICROS_PER_DAY)).select(
        "workbook_id", "modification_time", "received_at",
        F.floor(F.col("lag_us") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("lag_days"))
