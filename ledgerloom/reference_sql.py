"""Reference SQL kept beside the code it describes, for comparing results in DuckDB.

Each text reads views named after the project tables (``workbook_cells``, ``companies``,
``company_classes``, ``staff_rate_log``, ``file_register``, ``workbook_files``).
"""

from __future__ import annotations

from importlib import resources

from ledgerloom.operators import labor_sql


def read_sql(package: str, name: str) -> str:
    """The text of ``ledgerloom/<package>/<name>.sql``."""
    return resources.files(f"ledgerloom.{package}").joinpath(f"{name}.sql").read_text()


def labor(name: str) -> str:
    """One of the labor statements, such as ``LABOR_STAFF_HOURS_SQL``."""
    return getattr(labor_sql, name)
