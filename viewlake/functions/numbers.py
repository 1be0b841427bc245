"""Numeric string parsing and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, regexp_extract, when

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

MONEY_TYPE = "decimal(20,2)"


def matching(text: Column, pattern: str) -> Column:
    """Return ``text`` stripped of surrounding whitespace if the result fully matches ``pattern``, otherwise null.

    Spark's casts alone are too permissive (``nan``, ``inf``, ``1d``) and are slow on invalid input.
    Almost all values are unpadded and take the fast path of a single regex check.
    """
    stripped = regexp_extract(text, rf"(?U)\A\s*({pattern})\s*\z", 1)
    return when(text.rlike(rf"\A{pattern}\z"), text).when(stripped != "", stripped)


def integer_in(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint. Return null for invalid input or 64-bit overflow."""
    return matching(text, _INTEGER_PATTERN).try_cast("bigint")


def number_in(text: Column) -> Column:
    """Parse a finite number, with optional decimal point and exponent, as a double. Return null for other input."""
    parsed = matching(text, _DECIMAL_PATTERN).try_cast("double")
    return when(F.abs(parsed) < float("inf"), parsed)


def float_in(text: Column) -> Column:
    """Parse like :func:`number_in`, but require a decimal point, which is how live reports indicate a float."""
    return when(text.contains("."), number_in(text))


def clamp_non_negative(column: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
