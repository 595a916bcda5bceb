"""Distributed counts for an unbounded number of contexts, each with a unique key.

Counts are broadcast if they fit within the broadcast threshold. Otherwise only the most frequent
contexts are broadcast, and the rest are joined to each `group` of rows that needs them. Predictions
are the same either way.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    least,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from gapmart.llm.context_mixing import (
    BYTES_PER_BUCKET,
    BYTES_PER_KEY,
    NIBBLE_VALUES,
    MAX_BUCKET_TOTAL,
    ContextCounts,
    extract_nibbles_and_contexts,
)
from gapmart.operators.joins import (
    BROADCAST_THRESHOLD_SETTING,
    DEFAULT_BROADCAST_THRESHOLD_BYTES,
)
from gapmart.operators.staging import stage


def count_contexts(window_counts: DataFrame) -> DataFrame:
    """Aggregate window counts into one row per `context`, with its `total` and bucket `cells`.

    Buckets that would overflow are scaled down proportionally.
    """

    def explode_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nibbles, contexts = extract_nibbles_and_contexts(
                batch["key"].to_numpy().view(np.uint64)
            )
            columns = np.broadcast_arrays(contexts, nibbles, batch["count"].to_numpy())
            yield pa.record_batch(
                [c.ravel() for c in columns], ["context", "half", "count"]
            )

    scale = least(lit(1.0), MAX_BUCKET_TOTAL / col("total"))
    cells = transform(
        "seen",
        lambda entry: ceil(entry["count"] * scale) * NIBBLE_VALUES + entry["half"],
    )
    return (
        window_counts.mapInArrow(
            explode_contexts, "context long, half long, count long"
        )
        .groupBy("context", "half")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            collect_list(struct("half", "count")).alias("seen"),
        )
        .select("context", "total", cells.cast("array<int>").alias("cells"))
    )


def broadcast_common_contexts(
    contexts: DataFrame, max_common: int | None = None
) -> tuple[Broadcast, DataFrame | None]:
    """Broadcast the most frequent contexts that fit, and return any others as a DataFrame."""
    spark = contexts.sparkSession
    max_bytes = int(
        spark.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    magnitude = length(F.bin("total"))
    is_single_nibble = size("cells") == 1
    n_buckets = count_if(~is_single_nibble) + count_distinct(
        when(is_single_nibble, col("cells")[0])
    )
    histogram = contexts.groupBy(magnitude).agg(count("*"), n_buckets).collect()
    n_contexts = n_bytes = max_rare_magnitude = 0
    for bin_magnitude, bin_contexts, bin_buckets in sorted(histogram, reverse=True):
        n_contexts += bin_contexts
        n_bytes += bin_contexts * BYTES_PER_KEY + bin_buckets * BYTES_PER_BUCKET
        if n_bytes > max_bytes or (max_common is not None and n_contexts > max_common):
            max_rare_magnitude = max(max_rare_magnitude, bin_magnitude)

    common = _to_context_counts(
        contexts.filter(magnitude > max_rare_magnitude).drop("total").toArrow()
    )
    rare = (
        stage(contexts.filter(magnitude <= max_rare_magnitude).drop("total"))
        if max_rare_magnitude
        else None
    )
    return spark.sparkContext.broadcast(common), rare


def join_rare_contexts(requested: DataFrame, rare: DataFrame) -> DataFrame:
    """Join `cells` onto the requested (`group`, `context`) rows, dropping unseen contexts.

    Each group requests a context only once, however often it occurs, so the join has no hot keys.
    """
    return requested.join(rare.hint("merge"), "context")


def apply_with_counts(
    rows: DataFrame,
    common: Broadcast,
    fetched: DataFrame | None,
    work: Callable[[ContextCounts, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `work` to each `group` of rows, using the broadcast counts plus its `fetched` counts."""

    def process_group(group: pa.Table) -> pa.Table:
        return work(common.value, group)

    def process_cogroup(group: pa.Table, rare: pa.Table) -> pa.Table:
        return work(common.value.backed_by(_to_context_counts(rare)), group)

    if fetched is None:
        return rows.groupBy("group").applyInArrow(process_group, schema)
    return (
        rows.groupBy("group")
        .cogroup(fetched.groupBy("group"))
        .applyInArrow(process_cogroup, schema)
    )


def _to_context_counts(contexts: pa.Table) -> ContextCounts:
    cells = contexts["cells"].combine_chunks()
    return ContextCounts(
        contexts["context"].to_numpy(),
        cells.value_lengths().to_numpy(),
        cells.flatten().to_numpy(),
    )
