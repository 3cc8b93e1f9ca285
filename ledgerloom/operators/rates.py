"""Rate history operators: latest rates per name and the rate-sheet checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import yymmdd
from ledgerloom.operators.master import CompanyMaster

STAFF_COLUMNS = ["staff_id", "name", "level", "rate", "company_id", "effective_date",
                 "file_id"]


def latest_rates(staff: DataFrame) -> DataFrame:
    """Every stored rate row carrying its name's greatest effective date; ties kept.

    Names compare exactly. The greatest date per name is a partial aggregate; the rows are
    then found by an equi-join on (name, effective_date), which adaptive execution splits
    when one name holds many rows.
    """
    dated = staff.filter(F.col("name").isNotNull() & F.col("effective_date").isNotNull())
    latest = dated.groupBy("name").agg(F.max("effective_date").alias("effective_date"))
    return dated.join(latest, ["name", "effective_date"]).select(*staff.columns)


def latest_rates_as_of(staff: DataFrame, as_of) -> DataFrame:
    """Latest rates considering only rows effective on or before ``as_of``."""
    return latest_rates(staff.filter(F.col("effective_date") <= F.lit(as_of).cast("date")))


def rate_company_check(header: DataFrame, master: CompanyMaster) -> DataFrame:
    """Rate headers matched to the master by exact company name. A match gets status 'ok',
    company_id, abrv and the stored name ``abrv-yymmdd.xlsx``; others 'unknown_company'. The stored name of
    a company without an abbreviation begins with ``NA``."""
    names = master.by_name().select("name", "company_id", "abrv")
    joined = header.join(names, header["company"] == names["name"], "left")
    ok = F.col("company_id").isNotNull()
    return joined.select(
        "workbook_id", "company", "effective_date",
        F.when(ok, F.lit("ok")).otherwise(F.lit("unknown_company")).alias("status"),
        "company_id", "abrv",
        F.when(ok, F.concat(F.coalesce("abrv", F.lit("NA")), F.lit("-"), yymmdd(F.col("effective_date")),
                            F.lit(".xlsx"))).alias("stored_file_name"),
    )
