"""Expressions for parsing numbers from dirty text.

Spark's casts are too permissive for statistical data (they accept `5d`, `0x1p3` and `NaN`), so
every cast is guarded by a regex. The patterns match only ASCII digits and whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, substring, try_divide, when

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite numbers unchanged and turns the rest into NaN. Unlike CASE
    # WHEN, it references its argument only once, so the source text is parsed only once.
    return nanvl(number % float("inf"), lit(None))


def decimal_number(text: Column) -> Column:
    """Parse a finite double, ignoring surrounding ASCII whitespace; return null if invalid."""
    return finite_or_null(
        when(text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z"), text).cast("double")
    )


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding ASCII whitespace; return null if invalid."""
    return when(text.rlike(rf"\A\s*{INTEGER_PATTERN}\s*\z"), text).try_cast("bigint")


def leading_year(text: Column) -> Column:
    """Parse a leading four-digit year (2023 for `2023/2024`); return null if there is none."""
    return when(text.rlike(r"\A\d{4}"), substring(text, 1, 4)).cast("int")


def null_if_out_of_range(number: Column, low: float = 0, high: float = 100) -> Column:
    """Replace values outside `[low, high]` with null. The default bounds suit percentages."""
    return when(number.between(low, high), number)


def safe_share(part: Column, rest: Column) -> Column:
    """Return `part / (part + rest)`, or null if the denominator is zero."""
    return try_divide(part, part.cast("double") + rest)
