"""Deduplicate a table while sorting it, so that full rows are shuffled only once.

Rows with different hashes cannot be duplicates, so only hashes and positions are shuffled first.
Each row that shares its hash gets a provisional count, `_claim`: the group size for the first row
and 0 for the rest. These counts are attached to their rows during the sort, and the candidate
duplicates are then compared in full to rule out hash collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from gapmart.operators.grouping import AggregateFn, aggregate_by_group
from gapmart.operators.joins import split_hot_keys
from gapmart.operators.numbering import sort_by_range
from gapmart.operators.staging import checkpoint
from gapmart.session import estimate_task_count

# Below this ratio of distinct rows, verifying duplicates costs about as much as a full aggregation.
_HIGH_CARDINALITY_RATIO = 2 / 3

# Above this row count, 64-bit hash collisions become too likely, so a second hash is added.
_ROWS_FOR_ONE_HASH = 1 << 28


def deduplicate_in_order(
    df: DataFrame, columns: Sequence[str], position: str, aggregate_fn: AggregateFn
) -> DataFrame:
    """Return the rows of `aggregate_fn(df)`, sorted by `position` with nulls last and checkpointed.

    `aggregate_fn` must return the minimum `position` and the `copies` count for each combination
    of `columns`. Falls back to a full aggregation followed by a sort if there are many duplicates,
    a position is null or candidate verification fails.
    """
    rows, non_null_positions, approx_distinct = df.agg(
        count("*"), count(position), approx_count_distinct(xxhash64(*columns))
    ).first()
    if non_null_positions == rows and approx_distinct > _HIGH_CARDINALITY_RATIO * rows:
        sorted_df = checkpoint(
            _sort_with_duplicate_candidates(df, columns, position, aggregate_fn, rows)
        )
        if _verify_duplicate_candidates(
            checkpoint(sorted_df.dropna(subset="_claim")), columns
        ):
            copies = coalesce("_claim", "copies").alias("copies")
            return sorted_df.select(*columns, position, copies).filter(
                col("copies") > 0
            )
    return checkpoint(
        sort_by_range(aggregate_by_group(df, columns, aggregate_fn), [position], rows)
    )


def _sort_with_duplicate_candidates(
    df: DataFrame,
    columns: Sequence[str],
    position: str,
    aggregate_fn: AggregateFn,
    rows: int,
) -> DataFrame:
    """Sort the rows and attach their initial `copies` and any `_claim`, pre-aggregating hot keys."""
    num_tasks = estimate_task_count(df.sparkSession, rows)
    regular_df, hot_df = split_hot_keys(df, columns, num_tasks, rows)
    counted_df = regular_df.withColumn("copies", lit(1).cast("bigint"))
    if hot_df is not None:
        counted_df = counted_df.unionByName(aggregate_fn(hot_df))
    candidates_df = checkpoint(
        _find_duplicate_candidates(regular_df, columns, position, rows)
    )
    # Range partitioning co-locates each position, so the window only sorts; a join would shuffle.
    return (
        counted_df.unionByName(candidates_df, allowMissingColumns=True)
        .repartitionByRange(num_tasks, position)
        .withColumn("_claim", F.max("_claim").over(Window.partitionBy(position)))
        .dropna(subset="copies")
        .sortWithinPartitions(position)
    )


def _find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], position: str, rows: int
) -> DataFrame:
    """Return the `position` and provisional count (`_claim`) of each row with a non-unique hash."""
    seeds = range(1 if rows <= _ROWS_FOR_ONE_HASH else 2)
    hashes = {f"_hash{seed}": _row_hash(columns, seed) for seed in seeds}
    hash_window = Window.partitionBy(*hashes)
    provisional_count = when(col(position) == col("_first"), col("_alike")).otherwise(0)
    return (
        df.withColumns(hashes)
        .select(*hashes, position)
        .repartition(estimate_task_count(df.sparkSession, rows), *hashes)
        .withColumns(
            {
                "_alike": count("*").over(hash_window),
                "_first": F.min(position).over(hash_window),
            }
        )
        .filter(col("_alike") > 1)
        .select(position, provisional_count.alias("_claim"))
    )


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # `xxhash64` skips nulls, so include null indicators to distinguish which columns are null.
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _verify_duplicate_candidates(
    candidates_df: DataFrame, columns: Sequence[str]
) -> bool:
    """Check that the provisional counts sum to the actual count in each group of identical rows."""
    count_diff = F.sum(col("_claim") - col("copies")).alias("_excess")
    count_diffs_df = aggregate_by_group(
        candidates_df, columns, lambda rows: rows.groupBy(*columns).agg(count_diff)
    )
    return count_diffs_df.filter(col("_excess") != 0).isEmpty()
