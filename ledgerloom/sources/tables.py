"""The project tables, read from a folder of Parquet files named after them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The input tables and their schemas. Declaring them spares a schema-inference job per
# table on every read.
SCHEMAS = {
    "workbook_cells": "workbook_id string, sheet string, row_no int, col_no int, text string, "
                      "num double",
    "workbook_files": "workbook_id string, file_name string, modification_time timestamp_ntz, "
                      "length bigint, received_at timestamp_ntz",
    "companies": "company_id bigint, name string, abrv string, class_id bigint",
    "company_classes": "class_id bigint, abrv string",
    "staff_rate_log": "staff_id bigint, name string, level string, rate decimal(18,6), "
                      "company_id bigint, effective_date date, file_id bigint",
    "file_register": "file_id bigint, file_type_id int, file_name string, path string",
    "workbook_uploads": "workbook_id string, content binary",
}
TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class ProjectTables:
    """The inputs of every job. ``cells`` is the sparse cell table of all uploaded
    workbooks; ``staff_rate_log`` and ``file_register`` are what earlier loads stored."""

    cells: DataFrame
    files: DataFrame
    companies: DataFrame
    company_classes: DataFrame
    staff_rate_log: DataFrame
    file_register: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ProjectTables":
        return cls(
            cells=read_table(spark, folder, "workbook_cells"),
            files=read_table(spark, folder, "workbook_files"),
            companies=read_table(spark, folder, "companies"),
            company_classes=read_table(spark, folder, "company_classes"),
            staff_rate_log=read_table(spark, folder, "staff_rate_log"),
            file_register=read_table(spark, folder, "file_register"),
        )
