"""The company master: validated once, then used by every company lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The master is a list of companies, not a fact table; above this many rows it is joined
# by shuffle rather than broadcast.
BROADCAST_MAX_ROWS = 200_000


class MasterError(ValueError):
    """The company master has a repeated name or id."""


@dataclass
class CompanyMaster:
    """Companies with their class label, known to have unique names and ids."""

    companies: DataFrame
    rows: int

    def small(self, df: DataFrame) -> DataFrame:
        """``df`` (derived from the master) marked for broadcast when the master is small."""
        return F.broadcast(df) if self.rows <= BROADCAST_MAX_ROWS else df

    def by_name(self) -> DataFrame:
        """name -> company_id, abrv, class_id, for exact-name lookups."""
        return self.small(self.companies.select("name", "company_id", "abrv", "class_id"))


def validate_master(companies: DataFrame) -> CompanyMaster:
    """Fails when two rows share a name exactly or share a company_id; names are compared
    without trimming or case folding."""
    stats = companies.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("company_id").alias("ids"),
        F.count("name").alias("named"),
        F.count("company_id").alias("with_id"),
    ).first()
    if stats["names"] != stats["named"]:
        raise MasterError("the company master repeats a company name")
    if stats["ids"] != stats["with_id"]:
        raise MasterError("the company master repeats a company_id")
    return CompanyMaster(companies, int(stats["rows"]))


def company_master(companies: DataFrame, classes: DataFrame) -> DataFrame:
    """Every company, unchanged, with its class label (null when the class is unknown)."""
    master = validate_master(companies)
    labels = master.small(classes.select("class_id", F.col("abrv").alias("class")))
    return companies.join(labels, "class_id", "left").select(
        "company_id", "name", "abrv", "class_id", "class")
