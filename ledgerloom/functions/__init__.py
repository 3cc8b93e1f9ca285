"""Column helpers shared by the operators."""

from ledgerloom.functions.ids import stable_id
from ledgerloom.functions.numbers import (
    numeric_order, print_number, to_decimal, truncate_toward_zero,
)
from ledgerloom.functions.text import (
    colon_field, last_three_digits, nth_digit_run, nth_short_date, strip_unicode, yymmdd,
)

__all__ = [
    "stable_id", "numeric_order", "print_number", "to_decimal", "truncate_toward_zero",
    "colon_field", "last_three_digits", "nth_digit_run", "nth_short_date", "strip_unicode",
    "yymmdd",
]
