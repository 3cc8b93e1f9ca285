"""Text helpers for header cells: digit runs, colon fields and two-digit-year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII digits, as in task and event numbers.
DIGIT_RUN = r"[0-9]+"
# A month/day/year date with two digits each, as in "10/01/19".
SHORT_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{2}"
# Two-digit years at or above this value belong to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69


def nth_digit_run(text: Column, n: int) -> Column:
    """The n-th (from 0) run of digits in ``text``, or null."""
    return F.get(F.regexp_extract_all(text, F.lit(DIGIT_RUN), 0), n)


def last_three_digits(text: Column) -> Column:
    """The last three characters of ``text`` when all three are digits, else null."""
    tail = F.substring(text, -3, 3)
    return F.when(tail.rlike("^[0-9]{3}$"), tail)


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def colon_field(text: Column) -> Column:
    """The part between the first and second ':' (or all after a single ':'), stripped.
    Null when there is no ':'."""
    return strip_unicode(F.get(F.split(text, ":"), 1))


def nth_short_date(text: Column, n: int) -> Column:
    """The n-th (from 0) mm/dd/yy date anywhere in ``text``, or null when absent or invalid.

    A four-digit year is read by its first two digits, as a two-digit-year parser does:
    "10/01/2019" reads as 2020-10-01.
    """
    match = F.get(F.regexp_extract_all(text, F.lit(SHORT_DATE), 0), n)
    yy = F.substring(match, 7, 2)
    century = F.when(yy.try_cast("int") >= CENTURY_PIVOT, F.lit("19")).otherwise(F.lit("20"))
    iso = F.concat(century, yy, F.lit("-"), F.substring(match, 1, 2), F.lit("-"),
                   F.substring(match, 4, 2))
    return F.try_to_date(iso, "yyyy-MM-dd")


def yymmdd(date: Column) -> Column:
    """A date printed as yymmdd, as in stored rate-sheet names."""
    return F.date_format(date, "yyMMdd")
