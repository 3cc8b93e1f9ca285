"""Loading costs that were refused for a misspelt company name, without their workbooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import layouts as L
from ledgerloom.functions import stable_id, strip_unicode
from ledgerloom.functions.numbers import COST
from ledgerloom.plans.materialize import materialize
from ledgerloom.plans.mod_load import EVENT_KEY, SUB_KEY
from ledgerloom.sinks.store import TableStore

# Per sheet: kind of item, its table, its id and number, and the table of its costs and their id.
COST_SHEETS = {
    L.LABOR_SHEET: ("work", "work", "work_id", "work_no", "labor", "labor_id"),
    L.TRAVEL_SHEET: ("travel", "travel", "travel_id", "travel_no", "trips", "trip_id"),
    L.EXPENSES_SHEET: ("expense", "expenses", "expense_id", "expense_no", "purchases", "purchase_id"),
}


def folded_name(name: Column) -> Column:
    """A company name without regard to case and outer white space."""
    return F.lower(strip_unicode(name))


def retried(store: TableStore, companies: DataFrame) -> DataFrame:
    """Every stored cost line that was refused as ``unknown_company``, with its event, the company that its name means now
    (only one may have that name), and ``problem``: why it is still refused, or null.

    A line needs its item in the store. That is there if the line's subtask was known when its mod was loaded.
    """
    names = companies.filter("name IS NOT NULL").groupBy(folded_name(F.col("name")).alias("folded")).agg(
        F.count("*").alias("names"), F.first("company_id").alias("company_id")).filter("names = 1").drop("names")
    refused = store.read("rejects").filter((F.col("reason") == "unknown_company") & F.col("sheet").isin(*COST_SHEETS))
    events = store.read("events").select("workbook_id", "event_id", *EVENT_KEY)
    item_id = reduce(lambda other, sheet: F.when(F.col("sheet") == sheet, stable_id(
        COST_SHEETS[sheet][0], *SUB_KEY, "item_no")).otherwise(other), COST_SHEETS, F.lit(None).cast("string"))
    items = reduce(DataFrame.union, [store.read(table).select(F.col(key).alias("item_id"))
                                     for _, table, key, *_ in COST_SHEETS.values()])
    problem = (F.when(F.col("company_id").isNull(), "unknown_company").when(F.col("stored").isNull(), "unknown_subtask")
               .when(F.col("cost").isNull(), "bad_number"))
    return (refused.join(events, "workbook_id").withColumns({"folded": folded_name(F.col("company")), "item_id": item_id})
            .join(names, "folded", "left").join(items.withColumn("stored", F.lit(True)), "item_id", "left")
            .withColumn("problem", problem))


def retry_rejected_costs(store: TableStore, companies: DataFrame) -> DataFrame:
    """Store refused costs whose company name can be told apart from case and outer white space, and take them out of the
    rejects. Lines that turn out to have another fault stay refused for that one.

    One row per mod with such lines: their number and cost, and how much of it was recovered. Running it again recovers nothing
    more. It is meant for mods from batch loads; a stream derives its tasks' rejects anew.
    """
    lines = materialize(retried(store, companies))
    for sheet, (_, _, item_id, number, costs, cost_id) in COST_SHEETS.items():
        # An id of its own for each line: a work row may already have a cost for the same company.
        store.append_new(costs, lines.filter((F.col("sheet") == sheet) & F.col("problem").isNull()).withColumns(
            {cost_id: stable_id(costs, "reject_id"), item_id: F.col("item_id"), number: F.col("item_no")}))
    settled = lines.filter("problem IS NULL OR problem <> 'unknown_company'")
    store.append_new("rejects", settled.filter("problem IS NOT NULL").withColumns({
        "reject_id": stable_id("reject", "reject_id", "problem"), "reason": F.col("problem"),
        "company": F.lit(None).cast("string")}))
    store.append_new("settled_rejects", settled)

    def total(cost: Column) -> Column:
        return F.coalesce(F.sum(cost), F.lit(0)).cast(COST)

    recovered = F.col("problem").isNull()
    return lines.groupBy("workbook_id").agg(
        F.count("*").alias("lines"), total(F.col("cost")).alias("refused"), F.count_if(recovered).alias("recovered_lines"),
        total(F.when(recovered, F.col("cost"))).alias("recovered"))
