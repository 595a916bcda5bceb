"""Expressions for cleaning and combining string columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring,
    try_element_at,
    upper,
    when,
)

# All characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders entered for missing values in disclosure statements.
NULL_PLACEHOLDERS = ("N.A.", "n.d.", "ND", "-", "..", "n.q.", "N/A", "NaN", "None", "")

# "Not reported" is a deliberate answer, so the null profile does not count it as missing.
NOT_REPORTED = "N.R."


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, brackets or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    # Fast path: trimming a character set is slow, and most values start and end in visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE_CHARS)))


def strip_marker(text: Column, marker: str) -> Column:
    """Remove every occurrence of a literal marker."""
    return replace(text, lit(marker))


def tidy(text: Column) -> Column:
    """Remove all double quotes, then trim surrounding whitespace."""
    unquoted = btrim(strip_marker(text, '"'), lit(WHITESPACE_CHARS))
    return when(text.contains('"'), unquoted).otherwise(strip(text))


def null_if_in(text: Column, tokens: Iterable[str]) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~text.isin(*tokens), text)


def plain_form(name: Column) -> Column:
    """Normalize a name to its uppercased ASCII letters and digits, or null if it has none."""
    return nullif(upper(regexp_replace(name, r"[\W_]+", "")), lit(""))


def normalize_label(label: Column) -> Column:
    """Reduce a label to its case-folded Unicode letters, marks and digits; null if it has none."""
    alphanumeric = regexp_replace(label, r"[^\p{L}\p{M}\p{N}]+", "")
    return nullif(upper(lower(alphanumeric)), lit(""))


def compose_label(
    *parts: str | Column, separator: str = "_", null_value: str = "NA"
) -> Column:
    """Concatenate codes into a non-null label, substituting `null_value` for null codes."""
    return concat_ws(separator, *[coalesce(part, lit(null_value)) for part in parts])


def normalize_category(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text's category in `mapping`, ignoring padding; return null if unmapped."""
    categories = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return coalesce(
        try_element_at(categories, text), try_element_at(categories, strip(text))
    )
