"""Multi-year company statements: a yearly fact table and an SCD Type 2 company dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.numbering import add_running_totals, add_sequential_ids
from gapmart.operators.reshape import explode_structs, make_struct
from gapmart.operators.staging import checkpoint, checkpoint_with_aggregates
from gapmart.sources.schemas import METRICS

FACT_KEYS = ("year_id", "company_id", "sector_id", "region_id")
VERSION_COLUMNS = (
    "version_id",
    "company",
    "sector",
    "region",
    "valid_from",
    "valid_to",
    "last_reported",
    "statements",
)


def deduplicate_yearly_statements(df: DataFrame) -> DataFrame:
    """Keep the last filed statement per non-null company and year, breaking ties by highest `line_no`."""
    key_columns = ["company", "report_year"]
    return get_latest_rows(
        df.dropna(subset=key_columns), key_columns, ["filed_at", "line_no"]
    )


def build_yearly_fact(keyed_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Build one fact row per non-null metric value, with IDs ordered by year, metric and statement.

    `keyed_df` must have the `FACT_KEYS` and a `position` column ordered by year and `line_no`. Fact
    IDs are computed on the wide rows, which avoids shuffling or sorting the long table.
    """
    non_null_flags = {
        f"before_{metric}": isnotnull(metric).cast("bigint") for metric in METRICS
    }
    running_counts_df, _ = add_running_totals(keyed_df, ["position"], non_null_flags)
    year_counts_df = keyed_df.groupBy("report_year").agg(
        *[count(metric).alias(metric) for metric in METRICS]
    )
    metric_counts = dict(zip(non_null_flags, map(col, METRICS)))
    year_counts_df, _ = add_running_totals(
        checkpoint(year_counts_df), ["report_year"], metric_counts
    )

    # Offset each ID by the values in prior years, then by its own year's prior metrics and statements.
    start_id = sum(map(col, non_null_flags), lit(first_id))
    offsets = []
    for metric, prior_count_col in zip(METRICS, non_null_flags):
        offsets.append(start_id - col(prior_count_col))
        start_id += col(metric)
    offsets_df = year_counts_df.select("report_year", array(*offsets).alias("offsets"))
    metric_structs = [
        make_struct(
            fact_id=col("offsets")[index] + col(prior_count_col),
            metric=metric,
            value=col(metric),
        )
        for index, (metric, prior_count_col) in enumerate(zip(METRICS, non_null_flags))
    ]
    id_columns = ["line_no", "report_year", *FACT_KEYS]
    with_offsets_df = balanced_lookup(
        running_counts_df, offsets_df, ["report_year"], keys_from=keyed_df
    )
    long_df = with_offsets_df.select(*id_columns, explode_structs(metric_structs))
    return long_df.dropna(subset="value").select(
        "fact_id", *id_columns, "metric", "value"
    )


def merge_scd2_versions(
    statements_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Merge yearly statements into the SCD Type 2 company dimension; all must be newer than it.

    A version covers a company's consecutive statements with the same sector and region. Existing
    versions keep their surrogate keys; new keys are assigned by first year, then company. Each
    company has at most one row per year, so window partitions stay small.
    """
    year = col("report_year")
    intervals_df = statements_df.withColumns(
        {
            "version_id": lit(None).cast("bigint"),
            "valid_from": year,
            "valid_to": year,
            "last_reported": year,
            "statements": lit(1).cast("bigint"),
        }
    ).select(*VERSION_COLUMNS)
    if existing_df is not None:
        intervals_df = intervals_df.unionByName(existing_df)

    company_window = Window.partitionBy("company").orderBy("valid_from")
    tracked_attrs = struct("sector", "region")
    flagged_df = intervals_df.withColumn(
        "moved", ~tracked_attrs.eqNullSafe(lag(tracked_attrs).over(company_window))
    )
    versions_df = (
        flagged_df.withColumn("run", count_if("moved").over(company_window))
        .groupBy("company", "run", "sector", "region")
        .agg(
            F.max("version_id").alias("version_id"),
            F.min("valid_from").alias("valid_from"),
            F.max("last_reported").alias("last_reported"),
            F.sum("statements").alias("statements"),
        )
        .withColumn("valid_to", lead("valid_from").over(company_window) - 1)
    )
    versions_df, stats = checkpoint_with_aggregates(
        versions_df.select(*VERSION_COLUMNS), highest=F.max("version_id")
    )
    new_versions_df = versions_df.filter(isnull("version_id")).drop("version_id")
    first_id = (stats["highest"] or 0) + 1
    new_versions_df = add_sequential_ids(
        new_versions_df, ["valid_from", "company"], "version_id", first_id
    )
    return versions_df.dropna(subset="version_id").unionByName(new_versions_df)
