"""Numeric helpers: exact decimals, outline numbers and numeric ordering of digit strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = "decimal(12,4)"
RATE = "decimal(18,6)"
STAFF_COST = "decimal(31,10)"
COST = "decimal(38,10)"


def to_decimal(num: Column, dtype: str) -> Column:
    """A double as an exact decimal, rounded half up; null when it does not fit."""
    return num.try_cast(dtype)


def truncate_toward_zero(num: Column) -> Column:
    """An outline number such as 2.3 as its subtask number 2 (-1.9 gives -1)."""
    return num.try_cast("int")


def text_number(text: Column) -> Column:
    """What a text says if all of it is a decimal number, else null. A plain cast would also
    take '1.1d' and 'NaN'."""
    is_number = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(is_number, F.trim(text).try_cast("double"))


def print_number(num: Column) -> Column:
    """A number printed shortest: 1.10 gives '1.1' and 2.0 gives '2'."""
    whole = (num == F.floor(num)) & (F.abs(num) < F.lit(1e15))
    return F.when(whole, num.try_cast("bigint").cast("string")).otherwise(num.cast("string"))


def numeric_order(digits: Column) -> Column:
    """A digit string such as an event number as a number, for ordering ('10' after '9')."""
    return digits.try_cast("decimal(38,0)")
