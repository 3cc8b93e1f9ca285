import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("workbook_cells", "workbook_files", "companies", "company_classes",
          "staff_rate_log", "file_register")


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[2]").appName("ledgerloom-tests")
               .config("spark.sql.shuffle.partitions", "2")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per project table of ``data_folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_folder}/{t}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows_of(records) -> list:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def spark_rows(df, columns=None) -> list:
    cols = columns or df.columns
    return rows_of(tuple(r[c] for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return rows_of(tuple(r[i] for i in idx) for r in rel.fetchall())
