"""Labour-market gaps, men minus women, across areas and years.

Every report takes the raw indicators and uses the last delivered row of each series. The table
and the benchmark use the values that the observation fact holds; the others use every published
number, whatever its flags. A series has one row per year, so a window over it is always small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    substring_index,
    transform_values,
    try_element_at,
    when,
)

from gapmart.functions.flags import accepted_value, published_value
from gapmart.operators.cleaning import with_non_null_column
from gapmart.operators.columns import get_period_columns
from gapmart.operators.joins import (
    Measured,
    balanced_lookup,
    materialize_with_stats,
    prepare_lookup_table,
)
from gapmart.operators.numbering import compute_value_ranks
from gapmart.operators.staging import checkpoint
from gapmart.stars.indicators import (
    KEY_CODES,
    CellParser,
    map_cells_by_year,
    get_latest_series,
    split_series_keys,
    explode_year_cells,
)

# The work status behind each column of the gap table.
GAP_STATUSES = {
    "employment_gap": "EMP",
    "part_time_gap": "EMP_PT",
    "temporary_gap": "EMP_TEMP",
    "underemployment_gap": "UEMP_PT",
}

ALL_AREAS = "BLOC_ALL"
AGGREGATE_AREAS = (ALL_AREAS, "BLOC12")


def labour_gap_table(indicators: DataFrame) -> DataFrame:
    """One row per area and calendar year, with the four gaps side by side."""
    area = ["freq", "age", "unit", "geo"]
    status = col("wstatus")
    series = _filter_complete_keys(map_cells_by_year(indicators)).filter(
        status.isin(*GAP_STATUSES.values())
    )
    # Picking each status's last row within the pivot saves a shuffle.
    last_rows = [
        max_by("cells", when(status == code, col("line_no"))).alias(gap)
        for gap, code in GAP_STATUSES.items()
    ]
    gaps = [
        accepted_value(try_element_at(gap, "year")).alias(gap) for gap in GAP_STATUSES
    ]
    return (
        series.groupBy(*area)
        .agg(*last_rows)
        .withColumn("year", explode(lit(list(get_period_columns(indicators)))))
        .select(*area, "year", *gaps)
    )


def benchmark_labour_gaps(
    indicators: DataFrame, benchmark_geo: str = ALL_AREAS
) -> DataFrame:
    """Each area's values against those of the benchmark area for the same subject and year."""
    series = _get_area_series(indicators)
    is_benchmark = col("geo") == benchmark_geo
    by_year = transform_values("cells", lambda _, cell: accepted_value(cell))
    benchmarks = series.filter(is_benchmark).select("subject", by_year.alias("by_year"))
    cells = explode_year_cells(
        series.filter(~is_benchmark).join(
            prepare_lookup_table(benchmarks), "subject", "left"
        )
    )
    benchmark = try_element_at("by_year", "year")
    return with_non_null_column(cells, "value", accepted_value(col("cell"))).select(
        "series_key",
        "year",
        "geo",
        "value",
        benchmark.alias("benchmark"),
        (col("value") - benchmark).alias("difference"),
    )


def rank_labour_gaps(indicators: DataFrame) -> DataFrame:
    """Rank the areas by nearness to parity, per subject and year. Ties share a rank."""
    series = checkpoint(
        _get_area_series(indicators, published_value).filter(
            ~col("geo").isin(*AGGREGATE_AREAS)
        )
    )
    contest = ["subject", "year"]
    ranks = compute_value_ranks(_compute_absolute_gaps(series), contest, "size").select(
        *contest, "size", "rows_in_group", (col("rows_below") + 1).alias("rank")
    )
    change = (col("gap_rank") - col("rank_before")).alias("rank_change")
    return _rank_values(series, materialize_with_stats(ranks)).select(
        "series_key", "year", "geo", "value", "areas", "gap_rank", change
    )


def labour_gap_trend(indicators: DataFrame) -> DataFrame:
    """Per series with at least two values: its ends, its least-squares slope and its direction."""
    first = F.abs("first_gap")
    last = F.abs("last_gap")
    direction = (
        when(last < first, "closing").when(last > first, "widening").otherwise("steady")
    )
    return (
        with_non_null_column(
            explode_year_cells(get_latest_series(indicators)),
            "value",
            published_value(col("cell")),
        )
        .groupBy("series_key")
        .agg(
            count("*").cast("int").alias("points"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("value", "year").alias("first_gap"),
            max_by("value", "year").alias("last_gap"),
            regr_slope("value", "year").alias("slope"),
        )
        .filter(col("points") >= 2)
        .withColumn("direction", direction)
    )


def series_gap_fill(indicators: DataFrame) -> DataFrame:
    """Fill the years between two values along a straight line. Nothing is extrapolated."""
    year, value = col("year"), col("value")
    in_time = Window.partitionBy("series_key").orderBy("year")
    before, after = col("before"), col("after")
    progress = (year - before["year"]) / (after["year"] - before["year"])
    on_line = before["value"] + (after["value"] - before["value"]) * progress
    origin = (
        when(value.isNotNull(), "observed")
        .when(on_line.isNotNull(), "filled")
        .otherwise("missing")
    )
    return (
        get_published_values(indicators)
        .withColumn("point", when(value.isNotNull(), struct(year, value)))
        .withColumns(
            {
                "before": expr("lag(point) IGNORE NULLS").over(in_time),
                "after": expr("lead(point) IGNORE NULLS").over(in_time),
            }
        )
        .withColumns({"value": coalesce(value, on_line), "origin": origin})
        .select("series_key", "year", "value", "origin")
    )


def get_published_values(indicators: DataFrame) -> DataFrame:
    """One row per current series and year, with the number published there or null."""
    value = published_value(col("cell")).alias("value")
    return explode_year_cells(get_latest_series(indicators)).select(
        "series_key", "year", value
    )


def _filter_complete_keys(df: DataFrame) -> DataFrame:
    return split_series_keys(df).filter(col("code_count") == len(KEY_CODES))


def _get_area_series(
    indicators: DataFrame, parse: CellParser | None = None
) -> DataFrame:
    """The current series that have all five codes; the four before `geo` are their `subject`."""
    return get_latest_series(_filter_complete_keys(indicators), parse).withColumns(
        {
            "subject": substring_index("series_key", ",", len(KEY_CODES) - 1),
            "geo": substring_index("series_key", ",", -1),
        }
    )


def _compute_absolute_gaps(numeric_series: DataFrame) -> DataFrame:
    values = (
        explode_year_cells(numeric_series)
        .withColumnRenamed("cell", "value")
        .dropna(subset="value")
    )
    return values.withColumn("size", F.abs("value"))


def _rank_values(numeric_series: DataFrame, ranks: Measured) -> DataFrame:
    """Every value with its `areas` and `gap_rank`, and the `rank_before` of the year before."""
    sizes = _compute_absolute_gaps(numeric_series.withColumn("by_year", col("cells")))
    now = ["subject", "year", "size"]
    before = ["subject", "year_before", "size_before"]
    ranked = balanced_lookup(
        sizes, ranks.renamed(*now, "areas", "gap_rank"), now, "inner"
    )
    if ranks.strategy != "broadcast":
        year_before = (
            Window.partitionBy("series_key").orderBy("year").rangeBetween(-1, -1)
        )
        return ranked.withColumn("rank_before", F.max("gap_rank").over(year_before))

    # Every task has the ranks, so looking up the earlier value spares a shuffle and a sort.
    ranked = ranked.withColumn("year_before", col("year") - 1)
    ranked = ranked.withColumn(
        "size_before", F.abs(try_element_at("by_year", "year_before"))
    )
    both = balanced_lookup(
        ranked, ranks.renamed(*before, "areas_before", "rank_before"), before
    )
    # The two lookups share one broadcast only if both rename and use all of its columns.
    return both.withColumn(
        "rank_before", when(col("areas_before") > 0, col("rank_before"))
    )
