"""Profiling of raw source files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from gapmart.operators.profiling import profile_columns
from gapmart.sources.delimited import scan_tolerant, parse_tolerant_headers


def delivery_profile(lines: DataFrame) -> DataFrame:
    """Profile each column across all files that contain it. Malformed lines never raise errors."""
    layouts = parse_tolerant_headers(lines)
    profile = profile_columns(
        scan_tolerant(lines, layouts).filter(~col("repeated")), "line_id"
    )
    column_names = layouts.table.select(
        explode("header").alias("column_name")
    ).distinct()
    count_cols = ["row_count", "null_count", "distinct_count"]
    return column_names.join(profile, "column_name", "left").fillna(0, count_cols)
