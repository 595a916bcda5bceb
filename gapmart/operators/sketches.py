"""Approximate profiling with fixed-size sketches, in one scan and without shuffling raw values."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    when,
    xxhash64,
)

from gapmart.functions.text import quoted_col
from gapmart.operators.columns import get_string_columns
from gapmart.operators.reshape import make_struct

# A frequent-items sketch with k counters has a maximum error of 3.5 / k of the row count. Setting
# k to this value divided by the minimum support keeps the error below a tenth of that support.
_COUNTERS_PER_ITEM = 40


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the exact `non_null` count and a HyperLogLog `distinct_estimate` per string column.

    The standard error is about 1.04 / sqrt(2 ** `precision_bits`): 0.8% by default.
    """
    column_stats = []
    for name in get_string_columns(df):
        column = quoted_col(name)
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), precision_bits
        )
        estimate = hll_sketch_estimate(sketch)
        column_stats.append(
            make_struct(
                column_name=name, non_null=count(column), distinct_estimate=estimate
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def find_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the frequent values of each string column, with their `estimated_rows`.

    Every value that occurs in at least a `min_support` fraction of the rows is returned. Values
    below half that frequency are never returned.
    """
    threshold = 0.75 * min_support
    max_items = ceil(1 / threshold) + 1
    sketch_args = lit(max_items), lit(ceil(_COUNTERS_PER_ITEM / min_support))
    column_stats = [
        make_struct(
            column_name=name,
            top=call_function("approx_top_k", quoted_col(name), *sketch_args),
        )
        for name in get_string_columns(df)
    ]
    return (
        df.agg(count("*").alias("rows"), array(*column_stats).alias("columns"))
        .select("rows", inline("columns"))
        .select("rows", "column_name", inline("top").alias("value", "estimated_rows"))
        .filter(
            col("value").isNotNull()
            & (col("estimated_rows") >= threshold * col("rows"))
        )
        .drop("rows")
    )
