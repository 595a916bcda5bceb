"""Quantiles, outliers and correlations of numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from gapmart.functions.numbers import finite_or_null
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.numbering import compute_value_ranks
from gapmart.operators.reshape import make_struct
from gapmart.operators.staging import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Widens the IQR bounds so that floating-point error does not produce false outliers.
_IQR_BOUND_TOLERANCE = 1e-6


def compute_approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles and the non-null count (`rows`) per group and `column`.

    Columns that are all null within a group are omitted. Each quantile is an input value whose
    rank is within `relative_error * rows` of the exact rank.
    """
    percentages = lit(list(probabilities.values()))
    accuracy = round(1 / relative_error)
    sketches = [
        make_struct(
            column=name,
            rows=count(name),
            found=percentile_approx(name, percentages, accuracy),
        )
        for name in columns
    ]
    quantile_columns = [
        get("found", index).alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        df.groupBy(*group_by)
        .agg(array(*sketches).alias("sketches"))
        .select(*group_by, inline("sketches"))
        .filter(col("rows") > 0)
        .select(*group_by, "column", "rows", *quantile_columns)
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return each group's non-null count (`rows`) and its values at rank ceil(probability * rows).

    Unlike Spark's built-in exact percentile, this does not hold a whole group in one task's memory.
    """
    cumulative_count = col("rows_below") + col("rows_equal")
    quantile_columns = [
        F.min(
            when(
                cumulative_count >= probability * col("rows_in_group"),
                col(value_column),
            )
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    ranks_df = compute_value_ranks(df, group_by, value_column)
    return ranks_df.groupBy(*group_by).agg(
        F.max("rows_in_group").alias("rows"), *quantile_columns
    )


def find_iqr_outliers(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    iqr_multiplier: float,
    min_rows: int,
) -> DataFrame:
    """Return the rows more than `iqr_multiplier` IQRs below their group's `q1` or above its `q3`.

    Groups with fewer than `min_rows` non-null values are skipped.
    """
    quartiles_df = compute_exact_quantiles(
        df, group_by, value_column, {"q1": 0.25, "q3": 0.75}
    )
    eligible_groups_df = quartiles_df.filter(col("rows") >= min_rows).drop("rows")
    margin = iqr_multiplier * (col("q3") - col("q1")) + _IQR_BOUND_TOLERANCE
    is_within_bounds = col(value_column).between(col("q1") - margin, col("q3") + margin)
    return balanced_lookup(df, eligible_groups_df, group_by, "inner").filter(
        ~is_within_bounds
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson `correlation` of each column pair over the `rows` where both are non-null.

    Undefined correlations are null. Each task shuffles only one row of moments per pair. Values
    are first scaled by their column's maximum absolute value within the pair, so that their
    squares neither overflow nor underflow.
    """
    subsequent_values = F.slice("values", col("first") + 2, len(columns))
    pair_id = col("first") * (len(columns) + 1) + col("offset") + 1
    points_df = (
        checkpoint(df.select(array(*columns).alias("values")))
        .select("values", posexplode("values").alias("first", "x"))
        .select("first", "x", posexplode(subsequent_values).alias("offset", "y"))
        .select(pair_id.alias("id"), "x", "y")
        .dropna()
    )
    scales_df = points_df.groupBy("id").agg(
        *[F.max(F.abs(axis)).alias(f"top_{axis}") for axis in "xy"]
    )
    x, y = (try_divide(axis, f"top_{axis}") for axis in "xy")
    # Spark's `corr` fails on a constant column in ANSI mode.
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    joined_df = points_df.join(broadcast(scales_df), "id")
    correlations_df = joined_df.groupBy("id").agg(
        count("*").alias("rows"),
        when(both_vary, finite_or_null(correlation)).alias("correlation"),
    )
    names = lit(list(columns))
    pair_index = col("id").cast("int")
    index_a = (pair_index / len(columns)).cast("int")
    index_b = pair_index % len(columns)
    return (
        df.sparkSession.range(len(columns) ** 2, numPartitions=1)
        .filter(index_a < index_b)
        .join(correlations_df, "id", "left")
        .select(
            get(names, index_a).alias("column_a"),
            get(names, index_b).alias("column_b"),
            coalesce("rows", lit(0)).alias("rows"),
            "correlation",
        )
    )
