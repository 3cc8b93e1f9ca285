"""Schemas of the tables the loads store. Ids are md5 strings of natural keys."""

from pyspark.sql import types as T

S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
TS = T.TimestampType()
RATE = T.DecimalType(18, 6)
COST = T.DecimalType(38, 10)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORED = {
    "events": _schema(("event_id", S), ("proj_no", S), ("task_no", S), ("event_no", S),
                      ("start_date", D), ("end_date", D), ("event_type", S),
                      ("file_name", S), ("workbook_id", S), ("file_id", S)),
    "tasks": _schema(("task_id", S), ("proj_no", S), ("task_no", S), ("name", S),
                     ("active", B)),
    "subtasks": _schema(("sub_id", S), ("task_id", S), ("proj_no", S), ("task_no", S),
                        ("sub_no", I), ("name", S), ("active", B)),
    "work": _schema(("work_id", S), ("sub_id", S), ("proj_no", S), ("task_no", S),
                    ("sub_no", I), ("work_no", S), ("name", S), ("active", B)),
    "travel": _schema(("travel_id", S), ("sub_id", S), ("proj_no", S), ("task_no", S),
                      ("sub_no", I), ("travel_no", S), ("name", S), ("active", B)),
    "expenses": _schema(("expense_id", S), ("sub_id", S), ("proj_no", S), ("task_no", S),
                        ("sub_no", I), ("expense_no", S), ("name", S), ("active", B)),
    "deliverables": _schema(("deliv_id", S), ("type", S), ("item_key", S), ("item_id", S),
                            ("name", S), ("complete", B), ("active", B)),
    "labor": _schema(("labor_id", S), ("workbook_id", S), ("row_no", I), ("company_id", L),
                     ("proj_no", S), ("task_no", S), ("event_no", S), ("sub_no", I),
                     ("work_no", S), ("cost", COST), ("event_id", S), ("work_id", S)),
    "trips": _schema(("trip_id", S), ("workbook_id", S), ("row_no", I), ("company_id", L),
                     ("cost", COST), ("proj_no", S), ("task_no", S), ("event_no", S),
                     ("sub_no", I), ("travel_no", S), ("event_id", S), ("travel_id", S)),
    "purchases": _schema(("purchase_id", S), ("workbook_id", S), ("row_no", I),
                         ("company_id", L), ("cost", COST), ("proj_no", S), ("task_no", S),
                         ("event_no", S), ("sub_no", I), ("expense_no", S), ("event_id", S),
                         ("expense_id", S)),
    "files": _schema(("file_id", S), ("file_type_id", I), ("file_name", S), ("path", S),
                     ("modification_time", TS)),
    "staff": _schema(("staff_id", S), ("workbook_id", S), ("row_no", I), ("name", S),
                     ("level", S), ("rate", RATE), ("company_id", L),
                     ("effective_date", D), ("file_name", S), ("file_id", S)),
    "rate_statistics": _schema(("statistics_id", S), ("company_id", L), ("lines", L), ("names", T.BinaryType()),
                               ("rates", T.MapType(I, L))),
    "rejects": _schema(("reject_id", S), ("workbook_id", S), ("sheet", S), ("row_no", I),
                       ("company", S), ("reason", S), ("cost", COST), ("sub_no", I), ("item_no", S)),
    "fingerprints": _schema(("workbook_id", S), ("filled", L), ("first", L), ("second", L)),
    "replaced_workbooks": _schema(("workbook_id", S), ("replaced_by", S)),
    "settled_rejects": _schema(("reject_id", S)),
    "mod_status": _schema(("workbook_id", S), ("status", S), ("proj_no", S), ("task_no", S),
                          ("event_no", S), ("batch", L)),
    "rate_status": _schema(("workbook_id", S), ("status", S), ("company", S),
                           ("effective_date", D), ("staff_lines", L), ("batch", L)),
}

ID_COLUMN = {
    "events": "event_id", "tasks": "task_id", "subtasks": "sub_id", "work": "work_id",
    "travel": "travel_id", "expenses": "expense_id", "deliverables": "deliv_id",
    "labor": "labor_id", "trips": "trip_id", "purchases": "purchase_id", "files": "file_id",
    "staff": "staff_id", "rejects": "reject_id", "mod_status": "workbook_id",
    "rate_status": "workbook_id", "rate_statistics": "statistics_id", "fingerprints": "workbook_id",
    "replaced_workbooks": "workbook_id", "settled_rejects": "reject_id",
}

# Tables with rows that can go out of use: the table that lists these, and the column it refers to.
OUT_OF_USE = {
    **{name: {"replaced_workbooks": "workbook_id"} for name in ("events", "labor", "trips", "purchases")},
    "files": {"replaced_workbooks": "path"},
    "rejects": {"replaced_workbooks": "workbook_id", "settled_rejects": "reject_id"},
}
