"""Tests for the cardinality thresholds that classify columns as categories or numeric ranges."""

from pyspark.sql.functions import col

from gapmart.operators import profiling
from tests.helpers import make_df, collect_sorted_rows


def make_df_with_cardinalities(spark, *cardinalities: int):
    """Build a DataFrame with one numeric string column `c<n>` for each cardinality `n`."""
    columns = [(col("id") % n).cast("string").alias(f"c{n}") for n in cardinalities]
    return spark.range(30).select("id", *columns)


def test_only_columns_with_two_to_nine_distinct_values_are_categorical(spark):
    df = make_df_with_cardinalities(spark, 1, 2, 9, 10)
    category_counts_df = (
        profiling.compute_category_domains(df, "id").groupBy("column_name").count()
    )
    assert collect_sorted_rows(category_counts_df) == [("c2", 2), ("c9", 9)]
    assert collect_sorted_rows(profiling.compute_numeric_ranges(df)) == [
        ("c1", 0, 0),
        ("c10", 0, 9),
    ]


def test_high_cardinality_columns_have_no_category_domains(spark):
    assert (
        profiling.compute_category_domains(
            make_df_with_cardinalities(spark, 30), "id"
        ).count()
        == 0
    )


def test_equivalent_number_formats_count_once_only_in_numeric_columns(spark):
    zeros = ["-0", *["0" * length for length in range(1, 30)]]
    rows = [(row_id, zero, zero) for row_id, zero in enumerate(zeros)] + [
        (99, "n.d.", "N.R.")
    ]
    df = make_df(spark, "id int, numeric string, text string", rows)
    assert collect_sorted_rows(profiling.count_distinct_values(df)) == [
        ("numeric", 2),
        ("text", 31),
    ]
    assert collect_sorted_rows(profiling.compute_category_domains(df, "id")) == [
        ("numeric", 1, "-0", 30),
        ("numeric", 2, None, 1),
    ]
