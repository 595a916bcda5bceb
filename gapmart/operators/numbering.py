"""Sequential IDs, running totals and ranks without sorting a whole table or group in one task.

Each operator partitions the ordered data, processes the partitions in parallel, and adds an offset
for the preceding partitions. Arbitrary orderings use sampled range partitioning. Integer positions
use fixed-size blocks, which require neither sampling nor materializing the rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from gapmart.operators.joins import lookup
from gapmart.operators.staging import checkpoint, checkpoint_with_aggregates
from gapmart.session import estimate_task_count

# `monotonically_increasing_id` stores the row index in this many low bits, the partition ID above.
_ROW_BITS = 33

# Each block covers 2 ** 10 positions, which limits the size of a window partition.
_BLOCK_BITS = 10

# Maximum number of block subtotals to accumulate in a single task and broadcast.
MAX_BROADCAST_BLOCKS = 50_000


def sort_by_range(
    df: DataFrame, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Sort within and across partitions by `order_by`, ascending with nulls last.

    If an approximate `row_count` is given, it determines the number of tasks. Otherwise the
    session's shuffle partition count is the upper limit.
    """
    sort_columns = [asc_nulls_last(column) for column in order_by]
    partition_args = (
        [] if row_count is None else [estimate_task_count(df.sparkSession, row_count)]
    )
    return df.repartitionByRange(*partition_args, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def add_sequential_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    start: int = 1,
    row_count: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Prepend a column of consecutive IDs from `start`, ascending by `order_by` with nulls last.

    Strings sort by code point. IDs are deterministic only if the ordering has no ties.
    `row_count` sizes the sort, as in `sort_by_range`. Set `in_order` if the DataFrame is read from
    a checkpoint that already has this order, to skip the shuffle and the extra checkpoint.
    """
    monotonic_id = monotonically_increasing_id()
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    row_index = col("_slot").bitwiseAND((1 << _ROW_BITS) - 1)

    if in_order:
        indexed_df, last_partition = (
            df.withColumn("_slot", monotonic_id),
            df.rdd.getNumPartitions() - 1,
        )
    else:
        # Range bounds are sampled, so checkpoint to give the counts and result the same partitions.
        indexed_df, metrics = checkpoint_with_aggregates(
            sort_by_range(df, order_by, row_count).withColumn("_slot", monotonic_id),
            last_part=F.max(partition_id),
        )
        last_partition = metrics["last_part"] or 0
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)),
        initial=start,
    )
    sequential_id = get(lit(list(offsets)), partition_id) + row_index
    return indexed_df.select(sequential_id.alias(id_column), "*").drop("_slot")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> tuple[DataFrame, dict[str, int]]:
    """Add a column per entry in `weights` with that integer weight's sum over all preceding rows.

    The first `order_by` column must be a non-null integer position with few duplicates; the
    others are tiebreakers. The rows are scanned twice and shuffled once, regardless of the number
    of weights. Also returns the grand total of each weight.
    """
    blocked_df = df.withColumns(
        {**weights, "_block": shiftright(order_by[0], _BLOCK_BITS)}
    )
    subtotals_df, metrics = checkpoint_with_aggregates(
        blocked_df.groupBy(col("_block").alias("_position")).agg(
            *[F.sum(name).alias(name) for name in weights]
        ),
        _blocks=count("*"),
        **{name: F.sum(name) for name in weights},
    )
    if metrics["_blocks"] <= max_broadcast_blocks:
        global_window = Window.orderBy("_position")
        sums = {name: _sum_preceding(name, global_window) for name in weights}
        offsets_df = broadcast(subtotals_df.coalesce(1).withColumns(sums))
    else:
        sums = {name: col(name) for name in weights}
        offsets_df, _ = add_running_totals(
            subtotals_df, ["_position"], sums, max_broadcast_blocks
        )
        offsets_df = offsets_df.hint("merge")

    offsets_df = offsets_df.toDF("_block", *[f"_start{name}" for name in weights])
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    joined_df = _repartition_by_block(blocked_df, metrics["_blocks"]).join(
        offsets_df, "_block"
    )
    result_df = joined_df.withColumns(
        {
            name: col(f"_start{name}") + _sum_preceding(name, block_window)
            for name in weights
        }
    )
    return result_df.drop(*offsets_df.columns), {
        name: metrics[name] or 0 for name in weights
    }


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Rank each distinct non-null value within its group, for exact ranks and quantiles.

    Returns the group and value columns with `rows_below`, `rows_equal` and `rows_in_group`.
    Equal values are aggregated before any shuffle, and large groups span multiple range partitions.
    """
    counts_df = (
        df.dropna(subset=value_column)
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("rows_equal"))
    )
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(*group_by, value_column).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum("rows_equal").alias("_rows"))
        .select(
            *range_keys,
            _sum_preceding("_rows", group_window.orderBy("_range")).alias("_start"),
            F.sum("_rows").over(group_window).alias("rows_in_group"),
        )
    )
    rows_below = col("_start") + _sum_preceding(
        "rows_equal", Window.partitionBy(*range_keys).orderBy(value_column)
    )
    return lookup(partitioned_df, offsets_df, range_keys).select(
        *group_by,
        value_column,
        rows_below.alias("rows_below"),
        "rows_equal",
        "rows_in_group",
    )


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by block into a fixed number of partitions.

    Adaptive query execution would otherwise coalesce them based on their current size, even though
    each row is about to be exploded into many fact rows.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(min(shuffle_partitions, num_blocks), 1), "_block")


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)
