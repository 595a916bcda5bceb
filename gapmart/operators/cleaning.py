"""Row-level cleaning transformations. None of them shuffles the DataFrame being cleaned."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, explode, get, lit, split

from gapmart.functions.numbers import decimal_number
from gapmart.functions.text import NULL_PLACEHOLDERS, quoted_col, null_if_in, tidy
from gapmart.operators.columns import require_columns, get_string_columns


def map_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply `func` to each of `columns` in a single projection."""
    exprs = {name: func(quoted_col(name)) for name in columns}
    return require_columns(df, exprs).withColumns(exprs)


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove double quotes and trim whitespace, by default in all string columns."""
    return map_columns(df, get_string_columns(df) if columns is None else columns, tidy)


def normalize_nulls(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Sequence[str] = NULL_PLACEHOLDERS,
) -> DataFrame:
    """Replace exact matches of `tokens` with null, by default in all string columns."""
    names = get_string_columns(df) if columns is None else columns
    return map_columns(df, names, lambda col: null_if_in(col, tokens))


def clean_masked_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean strings, then normalize nulls, so that quoted or padded placeholders also match."""
    return normalize_nulls(clean_strings(df, columns), columns)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string columns to double; values that are not valid decimal numbers become null."""
    return map_columns(df, columns, decimal_number)


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column and drop the rows where it is null.

    Spark would push a plain filter below the projection and evaluate an expensive expression
    twice. Wrapping the expression in a generator blocks predicate pushdown.
    """
    return df.withColumn(name, explode(array(value))).dropna(subset=name)


def filter_by_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep the rows whose `column` is in `values`, or all rows if `values` is empty."""
    return df.filter(quoted_col(column).isin(*values)) if values else df


def exclude_values(df: DataFrame, excluded: DataFrame, column: str) -> DataFrame:
    """Drop the rows whose `column` exactly matches a value in `excluded`. Nulls are kept."""
    values = excluded.select(quoted_col(column).alias("_excluded"))
    return df.join(values, quoted_col(column) == F.col("_excluded"), "left_anti")


def split_composite_key(
    df: DataFrame,
    column: str,
    part_cols: Sequence[str],
    count_col: str,
    separator: str = ",",
) -> DataFrame:
    """Split a composite key into `part_cols` and store the number of parts in `count_col`.

    Missing parts are null and empty parts stay empty. A null key has zero parts.
    """
    split_df = df.withColumn("_parts", split(quoted_col(column), re.escape(separator)))
    new_columns = {name: get("_parts", index) for index, name in enumerate(part_cols)}
    new_columns[count_col] = coalesce(array_size("_parts"), lit(0))
    return split_df.withColumns(new_columns).drop("_parts")
