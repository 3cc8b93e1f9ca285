"""ledgerloom: project budget and billing-rate data on Spark.

Mod workbooks (priced modifications of task orders) and company rate workbooks arrive as
spreadsheets. Decoded into one sparse cell table, every business rule is a DataFrame
transformation keyed by workbook, so a folder of any number of workbooks loads as one job.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
