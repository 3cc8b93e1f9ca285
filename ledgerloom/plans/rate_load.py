"""Loading rate workbooks into the staff rate history and the file register.

A rate workbook carries one company's billing rates from an effective date. It loads when
its company is in the master and no earlier sheet of that company and date (same stored
name) was loaded or comes first in the batch. Staff rows are written before the file is
registered, so a registered file marks a completed load.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.functions import stable_id
from ledgerloom.operators.headers import rate_header
from ledgerloom.operators.lines import staff_rate_rows, staff_rates
from ledgerloom.operators.master import CompanyMaster, validate_master
from ledgerloom.operators.profile import workbook_profile
from ledgerloom.operators.rates import rate_company_check
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.rate_statistics import sheet_statistics
from ledgerloom.sinks.store import TableStore, append_all
from ledgerloom.sources.tables import ProjectTables

STATUS_COLUMNS = ["workbook_id", "status", "company", "effective_date", "staff_lines"]
WRITE_ORDER = ["staff", "rejects", "files"]


def registered_rate_sheets(register: DataFrame, store: TableStore) -> DataFrame:
    """Names of rate sheets already loaded: type-1 rows of the given register and of the
    store's register (with the workbook that loaded them)."""
    base = register.filter(F.col("file_type_id") == L.RATE_FILE_TYPE).select(
        "file_name", F.lit(None).cast("string").alias("loaded_by"))
    done = store.read("files").filter(F.col("file_type_id") == L.RATE_FILE_TYPE).select(
        "file_name", F.col("path").alias("loaded_by"))
    return base.unionByName(done)


def duplicate_rate_sheets(checked: DataFrame, registered: DataFrame) -> DataFrame:
    """Accepted rate workbooks whose stored name is registered already or is shared with a
    smaller workbook_id in the batch."""
    ok = checked.filter((F.col("status") == "ok") & F.col("file_name").isNotNull())
    first = ok.groupBy("file_name").agg(F.min("workbook_id").alias("batch_first"))
    names = registered.groupBy("file_name").agg(
        F.lit(True).alias("registered"), F.collect_set("loaded_by").alias("loaded_by"))
    out = ok.join(first, "file_name").join(names, "file_name", "left")
    later = F.col("workbook_id") != F.col("batch_first")
    reg = F.coalesce(F.col("registered"), F.lit(False))
    return out.filter(later | reg).select(
        "workbook_id", "file_name", reg.alias("registered"),
        F.when(later, F.col("batch_first")).alias("original"),
        F.coalesce(F.array_contains("loaded_by", F.col("workbook_id")),
                   F.lit(False)).alias("self_loaded"),
    )


class RateLoad:
    """The load of every rate workbook in ``tables.cells`` against ``store``."""

    def __init__(self, tables: ProjectTables, store: TableStore,
                 profile: DataFrame | None = None, master: CompanyMaster | None = None):
        self.tables = tables
        self.store = store
        self.master = master or validate_master(tables.companies)
        self._profile = profile

    @cached_property
    def profile(self) -> DataFrame:
        if self._profile is not None:
            return self._profile
        return materialize(workbook_profile(self.tables.cells.filter(F.col("sheet") == L.RATES_SHEET)))

    @cached_property
    def header(self) -> DataFrame:
        return rate_header(self.profile)

    @cached_property
    def checked(self) -> DataFrame:
        out = rate_company_check(self.header, self.master)
        return out.withColumn("file_name", F.substring_index("stored_file_name", ".", 1))

    @cached_property
    def duplicates(self) -> DataFrame:
        return duplicate_rate_sheets(
            self.checked, registered_rate_sheets(self.tables.file_register, self.store))

    @cached_property
    def status(self) -> DataFrame:
        """One row per rate workbook (it has the Rates sheet) with its status."""
        books = self.profile.filter(F.col("has_rates")).select("workbook_id")
        dup = self.duplicates.select("workbook_id", F.lit(True).alias("duplicate"),
                                     "self_loaded")
        out = books.join(self.checked, "workbook_id", "left").join(dup, "workbook_id", "left")
        status = (F.when(F.col("status").isNull(), F.lit("bad_header"))
                  .when(F.col("status") == "unknown_company", F.lit("unknown_company"))
                  .when(F.col("duplicate"), F.lit("duplicate_rate_sheet"))
                  .otherwise(F.lit("loaded")))
        return materialize(out.withColumn("status", status).withColumn(
            "file_id", stable_id("file", F.lit(L.RATE_FILE_TYPE), "file_name",
                                 "workbook_id")))

    @cached_property
    def loaded(self) -> DataFrame:
        return self.status.filter(F.col("status") == "loaded")

    @cached_property
    def history(self) -> DataFrame:
        """Staff rate lines of loaded workbooks stamped with company, date and sheet."""
        heads = self.loaded.select("workbook_id", "company_id", "effective_date", "file_name",
                                   "file_id")
        lines = staff_rates(self.tables.cells).join(heads, "workbook_id")
        return lines.select(
            stable_id("staff", "workbook_id", "row_no").alias("staff_id"), "workbook_id",
            "row_no", "name", "level", "rate", "company_id", "effective_date", "file_name",
            "file_id")

    @cached_property
    def staff(self) -> DataFrame:
        return self.history

    @cached_property
    def rate_statistics(self) -> DataFrame:
        """A summary of each loaded rate sheet, for stores that keep statistics."""
        return sheet_statistics(self.history)

    def statuses(self) -> DataFrame:
        counts = self.history.groupBy("workbook_id").agg(
            F.count(F.lit(1)).alias("lines"))
        out = self.status.join(counts, "workbook_id", "left")
        unread = F.col("status") == "bad_header"
        return out.select(
            "workbook_id", "status",
            F.when(~unread, F.col("company")).alias("company"),
            F.when(~unread, F.col("effective_date")).alias("effective_date"),
            F.when(F.col("status") == "loaded", F.coalesce("lines", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("staff_lines"),
        )

    @cached_property
    def files(self) -> DataFrame:
        listed = self.tables.files.select("workbook_id", "modification_time")
        return self.loaded.join(listed, "workbook_id", "left").select(
            "file_id", F.lit(L.RATE_FILE_TYPE).alias("file_type_id"), "file_name",
            F.col("workbook_id").alias("path"), "modification_time")

    @cached_property
    def rejects(self) -> DataFrame:
        refused = self.status.filter((F.col("status") != "loaded") & ~(
            (F.col("status") == "duplicate_rate_sheet")
            & F.coalesce("self_loaded", F.lit(False))))
        none_s = F.lit(None).cast("string")
        none_i = F.lit(None).cast("int")
        none_c = F.lit(None).cast("decimal(38,10)")
        books = refused.select(
            stable_id("reject", "workbook_id", none_s, none_i, "status", none_s).alias(
                "reject_id"),
            "workbook_id", none_s.alias("sheet"), none_i.alias("row_no"),
            F.when(F.col("status") == "unknown_company", F.col("company")).alias("company"),
            F.col("status").alias("reason"), none_c.alias("cost"))
        text_rates = staff_rate_rows(self.tables.cells).filter(F.col("c_num").isNull()).join(
            self.loaded.select("workbook_id"), "workbook_id", "left_semi")
        sheet = F.lit(L.RATES_SHEET)
        lines = text_rates.select(
            stable_id("reject", "workbook_id", sheet, "row_no", F.lit("bad_number"),
                      none_s).alias("reject_id"),
            "workbook_id", sheet.alias("sheet"), "row_no", none_s.alias("company"),
            F.lit("bad_number").alias("reason"), none_c.alias("cost"))
        return books.unionByName(lines).withColumns({"sub_no": none_i, "item_no": none_s})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def write(self, tables: list[str] | None = None) -> None:
        """Append staff rows and rejects, then register the files, which marks the
        workbooks loaded. Statuses are written as a stage before the first append."""
        frames = {name: self.table(name) for name in (tables or WRITE_ORDER)}
        append_all(self.store, frames, last="files")
