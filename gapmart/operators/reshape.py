"""Reshape tables between wide and long formats."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from gapmart.functions.text import quoted_col
from gapmart.operators.columns import require_period_columns
from gapmart.operators.numbering import add_running_totals


def make_struct(**fields: Any) -> Column:
    """Build a struct from named fields, treating non-`Column` values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Sequence[Column]) -> Column:
    """Return an expression that produces one row per struct and one column per field."""
    return inline(array(*structs))


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literals, without requiring a Python worker.

    `column_types` maps each column name to its SQL type.
    """
    structs = [
        struct(
            *[
                lit(value).cast(column_types[name]).alias(name)
                for name, value in zip(column_types, row)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(explode_structs(structs))


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Prepends `label_column`, which identifies each row's source table.
    """
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def unpivot_metrics(
    df: DataFrame, ids: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into (`metric`, `value`) rows, dropping nulls."""
    long_df = df.unpivot(
        list(ids), [quoted_col(metric) for metric in metrics], "metric", "value"
    )
    return long_df.dropna(subset="value")


def unpivot_periods(
    df: DataFrame, ids: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Unpivot the year columns into (`year`, `value_column`) rows, keeping nulls."""
    year_columns = [
        col(name).alias(str(year)) for year, name in require_period_columns(df).items()
    ]
    return df.unpivot(list(ids), year_columns, "year", value_column).withColumn(
        "year", col("year").cast("int")
    )


def unpivot_with_ids(
    df: DataFrame,
    ids: Sequence[str],
    cells: Sequence[Column],
    order_by: Sequence[str],
    key: str,
    present: Sequence[Column] | None = None,
) -> DataFrame:
    """Unpivot and assign sequential keys 1..n, ordered by index in `cells`, then by `order_by`.

    `cells` are structs whose fields become columns. `present` holds one condition per cell; no
    row is emitted where it is false. Keys are computed on the wide rows, so the much larger long
    table is neither shuffled nor sorted. See `add_running_totals` for the requirements on
    `order_by`.
    """
    if present is None:
        counters = ["_before"] * len(cells)
        present = [lit(True)] * len(cells)
    else:
        counters = [f"_before{index}" for index in range(len(cells))]
    weights = {
        name: condition.cast("bigint") for name, condition in zip(counters, present)
    }
    counted_df, totals = add_running_totals(df, order_by, weights)

    keyed_cells, first_key = [], 1
    for cell, condition, counter in zip(cells, present, counters):
        keyed_cells.append(
            make_struct(_key=when(condition, col(counter) + first_key), _cell=cell)
        )
        first_key += totals[counter]
    long_df = counted_df.select(*ids, explode_structs(keyed_cells)).dropna(
        subset="_key"
    )
    return long_df.select(col("_key").alias(key), *ids, "_cell.*")


def build_pivot_sums(
    category_column: str, value_column: str, output_columns: Mapping[str, str]
) -> list[Column]:
    """Build aggregates that sum `value_column` into one column per category, defaulting to 0.

    `output_columns` maps each category to its column name. Unlike `pivot`, these need one shuffle,
    keep groups that contain only other categories, and can be combined with other aggregates.
    """
    return [
        coalesce(
            F.sum(when(col(category_column) == category, col(value_column))), lit(0)
        ).alias(name)
        for category, name in output_columns.items()
    ]
