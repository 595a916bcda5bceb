"""Operators on the names of a table's columns. None of them reads a row."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gapmart.errors import MissingInputError
from gapmart.functions.text import WHITESPACE_CHARS, quoted_col

_PERIOD_COLUMN_PATTERN = re.compile(r"y?([0-9]{4})")


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the input"
) -> DataFrame:
    """Return the frame, or stop and name every required column that it lacks."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingInputError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def project(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Select, rename and reorder at once; `sources` maps each new name to the old one.

    Columns are taken by position, so names that differ only in case stay apart and the first
    of a repeated name counts.
    """
    names = require_columns(df, sources.values()).columns
    by_position = df.toDF(*[f"_{place}" for place in range(len(names))])
    return by_position.select(
        *[f"_{names.index(old)}" for old in sources.values()]
    ).toDF(*sources)


def resolve_aliases(df: DataFrame, roles: Mapping[str, Sequence[str]]) -> DataFrame:
    """One column per role, taken from the first of its candidate names that the table has."""
    sources = {
        role: next(
            (name for name in candidates if name in df.columns), " or ".join(candidates)
        )
        for role, candidates in roles.items()
    }
    return project(df, sources)


def clean_headers(df: DataFrame) -> DataFrame:
    """Remove double quotes and surrounding white space from the column names."""
    return df.toDF(
        *[name.replace('"', "").strip(WHITESPACE_CHARS) for name in df.columns]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give the frame exactly the schema's columns and types; a column that it lacks is null."""
    return df.select(
        *[
            (quoted_col(name) if name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(name)
            for name, field in zip(schema.names, schema)
        ]
    )


def get_period_columns(df: DataFrame) -> dict[int, str]:
    """The year columns, such as `2019` or `y2019`, by ascending year; a year's first counts."""
    periods: dict[int, str] = {}
    for name in df.columns:
        if match := _PERIOD_COLUMN_PATTERN.fullmatch(name):
            periods.setdefault(int(match[1]), name)
    return dict(sorted(periods.items()))


def require_period_columns(df: DataFrame) -> dict[int, str]:
    """Like `period_columns`, but a table without any is an error."""
    if periods := get_period_columns(df):
        return periods
    raise MissingInputError("the table has no year columns")


def get_string_columns(df: DataFrame) -> list[str]:
    """The names of the string columns, in table order."""
    return [name for name, kind in df.dtypes if kind == "string"]
