"""Build dimension tables with gap-free surrogate keys. Null is treated as a regular member."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, posexplode, struct

from gapmart.operators.grouping import aggregate_by_group
from gapmart.operators.joins import find_new_members
from gapmart.operators.numbering import add_sequential_ids
from gapmart.operators.repeats import deduplicate_in_order


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], position: str, in_order: bool = False
) -> DataFrame:
    """Deduplicate on `columns`, keeping the minimum `position` and the row count as `copies`.

    With `in_order`, the result is checkpointed in `position` order. When duplicates are rare,
    this shuffles far less data than sorting afterwards.
    """
    agg_exprs = F.min(position).alias(position), count("*").alias("copies")
    projected_df = df.select(*columns, position)

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*columns).agg(*agg_exprs)

    if in_order:
        return deduplicate_in_order(projected_df, columns, position, aggregate)
    return aggregate_by_group(projected_df, columns, aggregate)


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows that tie on `order_by` must be exact duplicates.

    A single ordering column must be non-null; with several, nulls sort first. This uses an
    aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle,
    and it also works on streaming DataFrames.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_columns), sort_key).alias("_row")
    )
    return latest_df.select(*key, "_row.*")


def seed_dimension(
    spark: SparkSession, values: Sequence, column: str, key: str
) -> DataFrame:
    """Build a dimension from `values`, with keys assigned from 1 in the given order."""
    members = spark.range(1, numPartitions=1).select(posexplode(lit(list(values))))
    return members.select((col("pos") + 1).cast("bigint"), "col").toDF(key, column)


def build_sorted_dimension(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Build a dimension of distinct members, keyed from 1 in code-point order with nulls last."""
    return add_sequential_ids(df.select(*columns).distinct(), columns, key)


def build_first_seen_dimension(
    df: DataFrame, columns: Sequence[str], key: str, position: str
) -> DataFrame:
    """Build a dimension of distinct members, keyed from 1 in order of their first `position`."""
    members = deduplicate_rows(df, columns, position).drop("copies")
    return add_sequential_ids(members, [position], key).drop(position)


def extend_dimension(
    stored: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    position: str | None = None,
) -> DataFrame:
    """Append the members missing from `stored`, flagged `is_new`, and preserve existing keys.

    New keys continue from the maximum stored key, ordered by first appearance if `position` is
    given and then by `columns`. This is idempotent: rerunning with the same rows adds nothing.
    """
    if position:
        members = deduplicate_rows(df, columns, position).drop("copies")
        order_by = [position, *columns]
    else:
        members = df.select(*columns).distinct()
        order_by = columns
    max_key = stored.agg(F.max(key)).first()[0] or 0
    new_members = add_sequential_ids(
        find_new_members(members, stored, columns), order_by, key, max_key + 1
    )
    return stored.select(key, *columns, lit(False).alias("is_new")).unionByName(
        new_members.select(key, *columns, lit(True).alias("is_new"))
    )


def grown_dimension(
    stored: DataFrame, df: DataFrame, column: str, position: str | None = None
) -> DataFrame:
    """Apply `extend_dimension` to a dimension that has only `<column>_id` and `column`."""
    return extend_dimension(stored, df, [column], f"{column}_id", position).drop(
        "is_new"
    )


def deduplicate_dimension(dimension: DataFrame, column: str, key: str) -> DataFrame:
    """Keep the minimum key for each member, so that lookups cannot duplicate fact rows."""
    return dimension.groupBy(column).agg(F.min(key).alias(key))
