"""Tolerant casts of extracted text columns.

The order extract arrives as text. A bad value must become null rather than fail the job, and
the rules are stricter than Spark's own casts (which accept exponents and trim any white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fractional part that is dropped (truncation toward zero).
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# Plain decimal number with '.' as separator; no exponent, no thousands separator.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Leading or trailing spaces and tabs.
EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trimmed(c: Column | str) -> Column:
    """Text with surrounding spaces and tabs removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, EDGE_BLANKS, "")


def integer_from_text(c: Column | str) -> Column:
    """'7', ' 7 ', '1.0', '1.9' -> 7, 7, 1, 1; anything else, or beyond 64 bits -> null."""
    t = trimmed(c)
    whole = F.regexp_extract(t, INTEGER_TEXT, 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast("bigint"))


def decimal_from_text(c: Column | str) -> Column:
    """'12.50', '100.' -> double; 'N/A', '12,50', '1e5' -> null."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def date_prefix(c: Column | str) -> Column:
    """The date in the first ten characters when they form a valid yyyy-MM-dd date, else null."""
    col = F.col(c) if isinstance(c, str) else c
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
