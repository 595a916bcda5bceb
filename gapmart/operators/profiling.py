"""Exact profiling of string columns: null counts, distinct counts, categories and ranges.

Cells are cleaned first, and null counts as a value. A column is numeric if all its non-null
cells are decimal numbers; these are compared numerically, so `1` equals `1.0`. The number of
passes does not depend on the number of columns, and a column's distinct values are only
collected in one place when there are known to be few.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from gapmart.functions.numbers import decimal_number
from gapmart.functions.text import quoted_col
from gapmart.operators.cleaning import clean_masked_nulls
from gapmart.operators.columns import get_string_columns
from gapmart.operators.joins import prepare_lookup_table
from gapmart.operators.staging import checkpoint

# A column is categorical if its distinct count is within this inclusive range.
CATEGORICAL_CARDINALITY_RANGE = (2, 9)


def unpivot_clean_cells(
    df: DataFrame, id_columns: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot `columns` (default: all string columns) into cleaned (`column_name`, `cell`) rows."""
    names = get_string_columns(df) if columns is None else columns
    cells_df = df.unpivot(
        list(id_columns), [quoted_col(name) for name in names], "column_name", "cell"
    )
    return clean_masked_nulls(cells_df, ["cell"])


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per string column, omitting columns that have none.

    `position` ranks the columns by descending null count, with ties broken by name.
    """
    by_column = unpivot_clean_cells(df).groupBy("column_name")
    null_counts_df = by_column.agg(count_if(isnull("cell")).alias("null_count"))
    # An unpartitioned window is safe here: there is only one row per input column.
    rank_window = Window.orderBy(desc("null_count"), "column_name")
    return null_counts_df.filter(col("null_count") > 0).withColumn(
        "position", row_number().over(rank_window)
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the `distinct_count` of each string column."""
    distinct_cells_df = unpivot_clean_cells(df).distinct()
    text_count = F.sum("cells")
    numeric_count = count("*")
    counts_df = (
        _count_by_number(distinct_cells_df)
        .groupBy("column_name")
        .agg(
            when(bool_or("is_text"), text_count)
            .otherwise(numeric_count)
            .alias("distinct_count")
        )
    )
    names = explode(lit(get_string_columns(df))).alias("column_name")
    return (
        df.sparkSession.range(1)
        .select(names)
        .join(counts_df, "column_name", "left")
        .fillna(0)
    )


def compute_numeric_ranges(
    df: DataFrame, cardinality_range: tuple[int, int] = CATEGORICAL_CARDINALITY_RANGE
) -> DataFrame:
    """Return the min and max of each numeric column that is neither categorical nor all null."""
    return (
        _count_by_number(unpivot_clean_cells(df))
        .groupBy("column_name")
        .agg(
            (bool_or("is_text") | count("*").between(*cardinality_range)).alias(
                "skipped"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .filter(~col("skipped") & col("min_value").isNotNull())
        .drop("skipped")
    )


def compute_value_domains(cells_df: DataFrame, position_column: str) -> DataFrame:
    """Return each column's distinct values, given (`position_column`, `column_name`, `cell`) rows.

    Each result row has the `first_seen` position, the `value` as written at that position, its
    `row_count` and, for numeric columns, the parsed `number`.
    """
    value_counts_df = cells_df.groupBy("column_name", "cell").agg(
        F.min(position_column).alias("first_seen"), count("*").alias("row_count")
    )
    value_counts_df = checkpoint(_with_parsed_number(value_counts_df))
    text_columns_df = prepare_lookup_table(
        value_counts_df.filter(_is_non_numeric()).select("column_name").distinct()
    )
    text_values_df = value_counts_df.join(
        text_columns_df, "column_name", "left_semi"
    ).drop("number")
    numeric_values_df = (
        value_counts_df.join(text_columns_df, "column_name", "left_anti")
        .groupBy("column_name", "number")
        .agg(
            min_by("cell", "first_seen").alias("cell"),
            F.min("first_seen").alias("first_seen"),
            F.sum("row_count").alias("row_count"),
        )
    )
    return text_values_df.unionByName(
        numeric_values_df, allowMissingColumns=True
    ).select(
        "column_name", "first_seen", col("cell").alias("value"), "row_count", "number"
    )


def compute_category_domains(
    df: DataFrame,
    position_column: str,
    cardinality_range: tuple[int, int] = CATEGORICAL_CARDINALITY_RANGE,
) -> DataFrame:
    """Return each categorical column's values, with `position` in order of first appearance."""
    candidates = _find_low_cardinality_candidates(df, cardinality_range[1])
    if not candidates:
        df, candidates = df.filter(lit(False)), get_string_columns(df)
    domains_df = compute_value_domains(
        unpivot_clean_cells(df, [position_column], candidates), position_column
    )
    categorical_df = (
        domains_df.groupBy("column_name")
        .count()
        .filter(col("count").between(*cardinality_range))
    )
    first_seen_window = Window.partitionBy("column_name").orderBy("first_seen")
    # Safe to broadcast: `categorical_df` has at most one row per input column.
    return domains_df.join(
        broadcast(categorical_df), "column_name", "left_semi"
    ).select(
        "column_name",
        row_number().over(first_seen_window).alias("position"),
        "value",
        "row_count",
    )


def profile_columns(
    cells_df: DataFrame,
    position_column: str,
    cardinality_range: tuple[int, int] = CATEGORICAL_CARDINALITY_RANGE,
) -> DataFrame:
    """Return each column's counts, plus its `categories` if categorical or else its numeric range."""
    domains_df = compute_value_domains(cells_df, position_column)
    summary_df = prepare_lookup_table(
        domains_df.groupBy("column_name").agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(isnull("value"), col("row_count")).otherwise(0)).alias(
                "null_count"
            ),
            count("*").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    is_categorical = col("distinct_count").between(*cardinality_range)
    ordered_values = sort_array(collect_list(struct("first_seen", "value")))["value"]
    categories_df = (
        domains_df.join(summary_df.filter(is_categorical), "column_name", "left_semi")
        .groupBy("column_name")
        .agg(array_join(ordered_values, "|").alias("categories"))
    )
    return categories_df.join(summary_df, "column_name", "right").select(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "categories",
        *[
            when(~is_categorical, col(bound)).alias(bound)
            for bound in ("min_value", "max_value")
        ],
    )


def _with_parsed_number(cells_df: DataFrame) -> DataFrame:
    # Signs, decimal points and digits sort before ":", so most non-numeric strings skip parsing.
    cell = col("cell")
    return cells_df.withColumn("number", when(cell < ":", decimal_number(cell)))


def _is_non_numeric() -> Column:
    return col("cell").isNotNull() & col("number").isNull()


def _count_by_number(cells_df: DataFrame) -> DataFrame:
    """Count cells per column and number. Non-numeric cells form one group, and nulls another."""
    parsed_df = _with_parsed_number(cells_df)
    return parsed_df.groupBy(
        "column_name", "number", _is_non_numeric().alias("is_text")
    ).agg(count("*").alias("cells"))


def _find_low_cardinality_candidates(df: DataFrame, max_cardinality: int) -> list[str]:
    """Filter out high-cardinality columns, such as names and notes, without shuffling their values.

    Each value sets one bit in a 64-bit bitmap, so the bit count is a lower bound on cardinality.
    """
    value_hash = when(_is_non_numeric(), F.hash("cell")).otherwise(F.hash("number"))
    bit = call_function("shiftleft", lit(1).cast("bigint"), value_hash)
    by_column = _with_parsed_number(unpivot_clean_cells(df)).groupBy("column_name")
    lower_bounds_df = by_column.agg(bit_count(bit_or(bit)).alias("least"))
    return [
        row.column_name
        for row in lower_bounds_df.filter(col("least") <= max_cardinality).collect()
    ]
