"""Null-safe lookup joins with skew handling for hot keys."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BooleanType, NumericType

from gapmart.errors import MissingInputError
from gapmart.functions.text import quoted_col
from gapmart.operators.staging import checkpoint, checkpoint_with_aggregates, observe

BROADCAST_THRESHOLD_SETTING = "spark.gapmart.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Number of lookups in an iterative job that share the size budget of a single broadcast.
_LOOKUPS_PER_LOOP = 256

# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKET_ROWS = 64
_SAMPLE_ROWS_PER_SALT_BUCKET = 50


class Measured(NamedTuple):
    """A materialized table with its statistics and the join hint that suits its size."""

    table: DataFrame
    strategy: str
    totals: dict[str, Any]

    def renamed(self, *columns: str) -> "Measured":
        return self._replace(table=self.table.toDF(*columns))

    def with_column(self, name: str, value: Column) -> "Measured":
        """Add a column without updating the stats. It must be no larger than the measured ones."""
        return self._replace(table=self.table.withColumn(name, value))

    def in_loop(self) -> "Measured":
        """Choose a join strategy for iterative jobs: a shuffle join unless the table is tiny.

        Every broadcast is first collected on the driver, so they accumulate across iterations.
        """
        cumulative_bytes = _LOOKUPS_PER_LOOP * (self.totals["bytes"] or 0)
        return self._replace(
            strategy=_choose_join_strategy(self.table, cumulative_bytes)
        )


def materialize_with_stats(
    table: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: Column,
) -> Measured:
    """Store a table with `materialize_fn`, collecting `rows`, `bytes` and any extra aggregates."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)).cast(
        "bigint"
    )
    for field in table.schema:
        data_type = field.dataType
        column = col(field.name)
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += (
                coalesce(array_size(column), lit(0)).cast("bigint") * _FIELD_BYTES
            )
        elif not isinstance(data_type, NumericType | BooleanType):
            row_bytes += coalesce(octet_length(column.cast("string")), lit(0))
    observed_df, observation = observe(
        table, rows=count("*"), bytes=F.sum(row_bytes), **aggregates
    )
    materialized_df = materialize_fn(observed_df)
    return Measured(
        materialized_df,
        _choose_join_strategy(table, observation.get["bytes"] or 0),
        observation.get,
    )


def compute_table_stats(table: DataFrame) -> Measured:
    """Run `materialize_with_stats` on an already stored table without making another copy."""

    def scan(observed_df: DataFrame) -> DataFrame:
        observed_df.write.format("noop").mode("overwrite").save()
        return table

    return materialize_with_stats(table, scan)


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare a derived table as the lookup side of one or more joins without hot keys.

    Spark knows the size of a stored table but can only estimate that of a derived one. This
    materializes the table, measures it, and adds a broadcast hint only if it is small. Larger
    tables use a sort-merge join.
    """
    materialized_df, strategy, _ = materialize_with_stats(table)
    return materialized_df.hint(strategy)


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the `on` columns with null-safe equality, keeping the join keys from `df`.

    By default, unmatched rows are kept with nulls. A row with several matches is duplicated.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def balanced_lookup(
    df: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `lookup`: broadcast the table if it is small, otherwise salt hot keys.

    Adaptive query execution alone can miss a hot key, because it detects skew by byte size and
    similar rows compress well. Hot key detection counts and samples `df`, or `keys_from`, a cheaper
    DataFrame with the same keys. The sample affects only partitioning, never which rows match.
    """
    lookup_df, strategy, _ = (
        table if isinstance(table, Measured) else materialize_with_stats(table)
    )
    hot_keys = (
        None
        if strategy == "broadcast"
        else _find_hot_keys(df if keys_from is None else keys_from, on)
    )
    if hot_keys is None:
        return lookup(df, lookup_df.hint(strategy), on, how)
    salted_df = _salt_rows(df, on, hot_keys)
    replicated_df = _replicate_for_salts(lookup_df, _hash_join_key(df, on), hot_keys)
    return lookup(salted_df, replicated_df.hint(strategy), [*on, "_salt"], how).drop(
        "_salt"
    )


@contextmanager
def pinned(
    df: DataFrame, key: str, strategy: str, partitions: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining `df` to different tables on a non-null key.

    Unless the tables are broadcast, `df` is salted, repartitioned and sorted once and then cached,
    so that each join shuffles only the other table.
    """
    if strategy == "broadcast":
        yield lambda table: df.join(table.hint(strategy), key)
        return
    partitions = partitions or _get_shuffle_partitions(df)
    hot_keys = _find_hot_keys(df, [key], partitions)
    on, left_df = (
        ([key], df)
        if hot_keys is None
        else ([key, "_salt"], _salt_rows(df, [key], hot_keys))
    )
    left_df = left_df.repartition(partitions, *on).sortWithinPartitions(*on).persist()

    def join(table: DataFrame) -> DataFrame:
        right_df = (
            table
            if hot_keys is None
            else _replicate_for_salts(table, _hash_join_key(df, [key]), hot_keys)
        )
        return left_df.join(right_df.hint(strategy), on).drop("_salt")

    try:
        left_df.count()
        yield join
    finally:
        left_df.unpersist()


def split_hot_keys(
    df: DataFrame, on: Sequence[str], partitions: int, row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (None if there are none)."""
    hot_keys = _find_hot_keys(df, on, partitions, row_count)
    if hot_keys is None:
        return df, None
    broadcast_keys = broadcast(hot_keys)
    is_hot = _hash_join_key(df, on) == col("_hot_key")
    return df.join(broadcast_keys, is_hot, "left_anti"), df.join(
        broadcast_keys, is_hot, "left_semi"
    )


def join_dimension_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key. `dimensions` maps natural key columns to their tables."""
    for column, dimension in dimensions.items():
        df = lookup(df, dimension, [column])
    return df


def attach_min_key(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add the dimension's minimum key to every row. Raise `MissingInputError` if it is empty."""
    min_key = dimension.agg(F.min(key)).first()[0]
    if min_key is None:
        raise MissingInputError(
            f"the dimension that supplies {key} has no member to use"
        )
    return df.withColumn(key, lit(min_key).cast("bigint"))


def find_new_members(
    members: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    strategy: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return the rows of `members` that have no null-safe match on `columns` in `stored`.

    With `distinct`, return only the distinct combinations of those columns. This uses one aggregate
    over both tables, whereas deduplicating and then joining them would shuffle each twice.
    """
    if distinct:
        existing_df = stored.select(*columns, lit(True).alias("_known"))
        combined_df = members.select(*columns).unionByName(
            existing_df, allowMissingColumns=True
        )
        flagged_df = combined_df.groupBy(*columns).agg(F.max("_known").alias("_known"))
        return flagged_df.filter(isnull("_known")).drop("_known")

    # Spark may push an anti-join below the aggregate that produced `members`, which would shuffle
    # every row of a hot key. An outer join is not pushed down.
    existing_df = stored.select(*columns).distinct().withColumn("_known", lit(True))
    existing_df = existing_df.hint(strategy) if strategy else existing_df
    return lookup(members, existing_df, columns).filter(isnull("_known")).drop("_known")


def find_unmapped_values(df: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Return the values of `column` missing from the dimension, each with its `row_count`."""
    counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return find_new_members(counts, dimension, [column])


def _choose_join_strategy(table: DataFrame, size_bytes: int) -> str:
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    return "broadcast" if size_bytes <= threshold else "merge"


def _hash_join_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting it to `df`'s types, so that both sides hash identically."""
    return xxhash64(*[col(name).cast(df.schema[name].dataType) for name in on])


def _find_hot_keys(
    df: DataFrame,
    on: Sequence[str],
    partitions: int | None = None,
    row_count: int | None = None,
) -> DataFrame | None:
    """Return the key hashes that need multiple salt buckets, with their bucket counts, or None.

    The result has at most `_SALT_BUCKETS_PER_PARTITION` rows per shuffle partition.
    """
    max_buckets = (
        partitions or _get_shuffle_partitions(df)
    ) * _SALT_BUCKETS_PER_PARTITION
    bucket_size = max((row_count or df.count()) / max_buckets, _MIN_SALT_BUCKET_ROWS)
    sample = df.sample(_SAMPLE_ROWS_PER_SALT_BUCKET / bucket_size, seed=0)
    grouped = sample.groupBy(_hash_join_key(df, on).alias("_hot_key"))
    bucket_counts = grouped.agg(
        ceil(count("*") / _SAMPLE_ROWS_PER_SALT_BUCKET).alias("_salts")
    )
    hot_keys, stats = checkpoint_with_aggregates(
        bucket_counts.filter(col("_salts") > 1), keys=count("*")
    )
    return hot_keys if stats["keys"] else None


def _salt_rows(df: DataFrame, on: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    # Salt by row content and partition ID rather than randomly, so task retries are deterministic.
    atomic_columns = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), _salt_count())
    return _with_salt(df, _hash_join_key(df, on), hot_keys, salt)


def _replicate_for_salts(
    table: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> DataFrame:
    return _with_salt(
        table, key_hash, hot_keys, explode(sequence(lit(0), _salt_count() - 1))
    )


def _with_salt(
    df: DataFrame, key_hash: Column, hot_keys: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
    return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)


def _salt_count() -> Column:
    return coalesce("_salts", lit(1))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
