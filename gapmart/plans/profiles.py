"""Jobs that profile the columns of the extracts. All rows are included; no blocklist applies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapmart.operators import cleaning, profiling, sketches
from gapmart.operators.reshape import union_with_source_label
from gapmart.session import run_in_parallel
from gapmart.sources.tables import read_table


def clean_masked_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes and padding from statement values and convert null placeholders to nulls."""
    return cleaning.clean_masked_nulls(
        read_table(spark, data_dir, "disclosures").drop("filed_at")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the statement columns by null count, including null placeholders."""
    return profiling.count_nulls(read_table(spark, data_dir, "disclosures"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every statement column."""
    return profiling.count_distinct_values(read_table(spark, data_dir, "disclosures"))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each numeric, non-categorical statement column."""
    return profiling.compute_numeric_ranges(read_table(spark, data_dir, "disclosures"))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct value of every statement column with its frequency."""
    cells = profiling.unpivot_clean_cells(
        read_table(spark, data_dir, "disclosures"), ["line_no"]
    )
    return profiling.compute_value_domains(cells, "line_no").select(
        "column_name", col("first_seen").alias("first_line_no"), "value", "row_count"
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the categorical statement and enrolment columns."""
    statement_domains, enrolment_domains = run_in_parallel(
        spark,
        lambda: profiling.compute_category_domains(
            read_table(spark, data_dir, "disclosures"), "line_no"
        ),
        lambda: profiling.compute_category_domains(
            read_table(spark, data_dir, "enrolments"), "line_no"
        ),
    )
    return union_with_source_label(
        {"disclosures": statement_domains, "enrolments": enrolment_domains},
        "table_name",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of raw values in every string column of the three extracts."""
    estimates = {
        name: sketches.estimate_distinct_counts(read_table(spark, data_dir, name))
        for name in ("disclosures", "indicators", "enrolments")
    }
    return union_with_source_label(estimates, "table_name")


def frequent_values(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Find frequent values in the enrolment columns, such as totals and placeholders."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "enrolments"), support
    )
