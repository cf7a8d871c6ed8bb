"""Strict number parsing for text fields.

Spark's string-to-double cast also accepts forms such as ``1d`` or
``1f``; fields are therefore checked against an explicit pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, or one of the JVM's names for the
# non-finite doubles.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^({DECIMAL_PATTERN}|NaN|-?Infinity)$"
FINITE_PATTERN = rf"^{DECIMAL_PATTERN}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip(s: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def is_number(s: Column) -> Column:
    """Decimal or exponent number, NaN, Infinity or -Infinity (no trimming)."""
    return F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(False))


def is_finite_number(s: Column) -> Column:
    """Decimal or exponent number within the range of doubles (no trimming)."""
    return F.coalesce(s.rlike(FINITE_PATTERN) & (F.abs(s.try_cast("double")) < F.lit(float("inf"))), F.lit(False))


def parse_double(s: Column) -> Column:
    """The text as a double when it is a number, else null."""
    return F.when(is_number(s), s.try_cast("double"))


def parse_long(s: Column) -> Column:
    """The text as a bigint when it is an integer in range, else null."""
    return F.when(F.coalesce(s.rlike(INTEGER_PATTERN), F.lit(False)), s.try_cast("bigint"))
