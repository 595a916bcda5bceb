"""DataFrame helpers for sampling, Arrow batch processing and lookup joins."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from gapmart.llm.batches import CHUNK_BYTES
from gapmart.operators.joins import Measured, balanced_lookup

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` with `mapInArrow`, using a small batch size suited to text."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two text chunks, unless the session already sets a batch size.

    With Spark's default, the JVM and Python copies of a batch use hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, CHUNK_BYTES * 15 // 8)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows for model training, selected and ordered by a hash of `key`.

    A table within the limit is returned in full. Larger tables are prefiltered without a shuffle,
    so only about `2 * max_rows` rows are sorted.
    """
    key_hash = xxhash64(key)
    candidates_df = df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates_df.orderBy(key_hash, *df.columns).limit(max_rows)


def disable_broadcast(lookup_df: DataFrame) -> Measured:
    """Mark a lookup table for sort-merge join. Use for tables that grow with the corpus text."""
    return Measured(lookup_df, "merge", {})


def join_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_keys`, nesting the columns of `df` in a `row` struct.

    Nesting prevents name collisions between the columns of `df` and those of the lookup table.
    """
    nested_df = df.select(
        struct("*").alias("row"), *[key.alias(name) for name, key in join_keys.items()]
    )
    return balanced_lookup(nested_df, lookup_df, list(join_keys), how)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop every row of `docs` whose `doc_id` is in `rejected_df`, including duplicate IDs."""
    filtered_df = join_lookup(
        docs, {"doc_id": col("doc_id")}, rejected_df.select("doc_id"), "left_anti"
    )
    return filtered_df.select("row.*")
