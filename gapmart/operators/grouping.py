"""High-cardinality aggregation that keeps task size independent of table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from gapmart.operators.joins import split_hot_keys
from gapmart.session import get_rows_per_task, estimate_task_count

# Average group size at which map-side aggregation leaves little data to shuffle.
_LARGE_GROUP_ROWS = 16

AggregateFn = Callable[[DataFrame], DataFrame]


def has_large_groups(row_count: int, group_count: int) -> bool:
    """Return whether the average group is large enough for aggregation to greatly reduce rows."""
    return row_count >= _LARGE_GROUP_ROWS * group_count


def aggregate_by_group(
    df: DataFrame, on: Sequence[str], aggregate_fn: AggregateFn
) -> DataFrame:
    """Compute `aggregate_fn(df)`, every step of which must group by `on` or a superset of it.

    By default, Spark holds all groups of an input split in one task and shuffles for every step.
    Data with many small groups is therefore repartitioned once up front, with the partition count
    based on its row count. Hot keys are still partially aggregated before their shuffle. Estimates
    affect only partitioning, never the result.
    """
    row_count, group_count = df.agg(
        count("*"), approx_count_distinct(xxhash64(*on))
    ).first()
    if group_count <= get_rows_per_task(df.sparkSession) or has_large_groups(
        row_count, group_count
    ):
        return aggregate_fn(df)
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    regular_df, hot_df = split_hot_keys(df, on, num_partitions, row_count)
    result = aggregate_fn(regular_df.repartition(num_partitions, *on))
    return result if hot_df is None else result.union(aggregate_fn(hot_df))
