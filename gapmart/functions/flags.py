"""Expressions for parsing statistical cells: a number or `:`, then optional flags (`4.2 b u`)."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
)

from gapmart.functions.numbers import DECIMAL_PATTERN, finite_or_null

# Status flags that do not invalidate a value: break in series (b) and low reliability (u).
ACCEPTED_FLAGS = ("b", "u")


def accepted_value(cell: Column, flags: Iterable[str] = ACCEPTED_FLAGS) -> Column:
    """Parse the cell's number if only whitespace-separated `flags` follow it, otherwise null."""
    flag_pattern = "|".join(re.escape(flag) for flag in flags)
    return _parse_number_before_suffix(cell, rf"(?:\s+(?:{flag_pattern})(?!\S))*+\s*\z")


def published_value(cell: Column) -> Column:
    """Parse the cell's number, ignoring any flags."""
    return _parse_number_before_suffix(cell, r"(?!\S)")


def status_flags(cell: Column, separator: str = "") -> Column:
    """Return the tokens after the first joined by `separator`, or null if there are none."""
    flags_text = regexp_extract(cell, r"(?s)\A\s*\S+\s++(.*\S)", 1)
    return array_join(split(nullif(flags_text, lit("")), r"\s+"), separator)


def _parse_number_before_suffix(cell: Column, suffix_pattern: str) -> Column:
    matches = regexp_extract_all(
        cell, lit(rf"\A\s*({DECIMAL_PATTERN}){suffix_pattern}")
    )
    return finite_or_null(get(matches, 0).cast("double"))
