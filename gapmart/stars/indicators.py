"""Labour series: measure and method dimensions, the observation fact, and later revisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    transform_values,
    when,
)

from gapmart.functions.flags import accepted_value, published_value, status_flags
from gapmart.functions.text import compose_label, strip_marker
from gapmart.operators.cleaning import map_columns, split_composite_key
from gapmart.operators.columns import get_period_columns, require_period_columns
from gapmart.operators.dimensions import (
    build_first_seen_dimension,
    get_latest_rows,
    deduplicate_dimension,
)
from gapmart.operators.joins import join_dimension_keys
from gapmart.operators.reshape import make_struct, unpivot_with_ids, unpivot_periods

# Components of the composite series key, in order.
KEY_CODES = ("freq", "wstatus", "age", "unit", "geo")

# The publisher's time axis label, which appears as a suffix on the last key code.
AXIS_MARKER = "\\TIME_PERIOD"

# Ordering columns for revisions of the same observation; the greatest takes precedence.
REVISION_ORDER = ("published_at", "revision_id")

CellParser = Callable[[Column], Column]


def split_series_keys(indicators_df: DataFrame) -> DataFrame:
    """Split `series_key` into its five raw code columns and add `code_count`."""
    return split_composite_key(indicators_df, "series_key", KEY_CODES, "code_count")


def find_over_long_keys(indicators_df: DataFrame) -> DataFrame:
    """Return the raw rows whose key has too many codes to parse, with a rejection `reason`."""
    invalid_df = split_series_keys(indicators_df).filter(
        col("code_count") > len(KEY_CODES)
    )
    return invalid_df.select(
        lit("over_long_key").alias("reason"), *indicators_df.columns
    )


def label_series(indicators_df: DataFrame) -> DataFrame:
    """Return valid rows with their key codes and `measure` and `method` labels; values stay strings."""
    valid_df = split_series_keys(indicators_df).filter(
        col("code_count") <= len(KEY_CODES)
    )
    return valid_df.drop("series_key", "code_count").withColumns(
        {
            "geo": strip_marker(col("geo"), AXIS_MARKER),
            "measure": compose_label("wstatus", "age"),
            "method": compose_label("freq", "unit"),
        }
    )


def build_wide_series(series: DataFrame) -> DataFrame:
    """Return one row per labelled series, with its key codes and a numeric column per year."""
    year_columns = get_period_columns(series).values()
    return map_columns(
        series.select("line_no", *KEY_CODES, *year_columns),
        year_columns,
        accepted_value,
    )


def label_dimension(series: DataFrame, label: str) -> DataFrame:
    """Build the `measure` or `method` dimension, with keys in order of first appearance."""
    return build_first_seen_dimension(series, [label], f"{label}_id", "line_no")


def build_long_series(series: DataFrame) -> DataFrame:
    """Unpivot to one row per labelled series and year, including missing values."""
    long_df = unpivot_periods(series, ["line_no", "geo", "measure", "method"], "cell")
    value = accepted_value(col("cell")).alias("value")
    return long_df.select("line_no", "year", "geo", "measure", "method", value)


def parse_flagged_values(
    indicators_df: DataFrame, flag_separator: str = ""
) -> DataFrame:
    """Parse each cell into a `value` and its status `flags`, preserving flagged values."""
    return unpivot_periods(indicators_df, ["line_no", "series_key"], "cell").select(
        "line_no",
        "year",
        "series_key",
        published_value(col("cell")).alias("value"),
        status_flags(col("cell"), flag_separator).alias("flags"),
    )


def observation_fact(
    series: DataFrame,
    years: DataFrame,
    measures: DataFrame,
    methods: DataFrame,
    ragged: bool = False,
) -> DataFrame:
    """Build one fact row per labelled series and year, with IDs ordered by year and `line_no`.

    Set `ragged` when the source files cover different years: a null cell then means the year was
    absent from the file and produces no row. Years missing from the dimension get a null key, so
    `year` and `geo` are also kept as columns on the fact.
    """
    named_series_df = join_dimension_keys(
        series, {"measure": measures, "method": methods}
    ).withColumn("name", compose_label("geo", "measure", "method"))
    period_columns = get_period_columns(series)
    year_structs = [
        make_struct(year=year, value=col(column))
        for year, column in period_columns.items()
    ]
    include_conditions = (
        [isnotnull(column) for column in period_columns.values()] if ragged else None
    )
    if not period_columns:
        year_structs = [make_struct(year=0, value="")]
        include_conditions = [lit(False)]
    id_columns = ["name", "measure_id", "method_id", "geo"]
    fact_df = unpivot_with_ids(
        named_series_df,
        id_columns,
        year_structs,
        ["line_no"],
        "observation_id",
        include_conditions,
    )
    fact_df = map_columns(fact_df, ["value"], accepted_value)
    return join_dimension_keys(
        fact_df, {"year": deduplicate_dimension(years, "year", "year_id")}
    ).select(
        "observation_id",
        "name",
        "measure_id",
        "year_id",
        "method_id",
        "value",
        "geo",
        "year",
    )


def map_cells_by_year(indicators_df: DataFrame) -> DataFrame:
    """Return `line_no`, `series_key` and a `cells` map from year to raw string value."""
    period_columns = require_period_columns(indicators_df)
    cells_by_year = map_from_arrays(
        lit(list(period_columns)), array(*period_columns.values())
    )
    return indicators_df.select("line_no", "series_key", cells_by_year.alias("cells"))


def get_latest_series(
    indicators_df: DataFrame, parser: CellParser | None = None
) -> DataFrame:
    """Return the `cells` map of the latest row, by `line_no`, for each non-null series key.

    `parser` is applied before the shuffle because numbers are smaller to shuffle than strings.
    """
    series_df = map_cells_by_year(indicators_df.dropna(subset="series_key"))
    if parser:
        series_df = series_df.withColumn(
            "cells", transform_values("cells", lambda _, cell: parser(cell))
        )
    return get_latest_rows(series_df, ["series_key"], ["line_no"]).drop("line_no")


def explode_year_cells(series: DataFrame) -> DataFrame:
    """Explode `cells` into one (`year`, `cell`) row per map entry.

    Partitioning is preserved, so grouping by the series key needs no additional shuffle.
    """
    return series.select("*", explode("cells").alias("year", "cell")).drop("cells")


def build_base_observations(indicators_df: DataFrame) -> DataFrame:
    """Build the observation table before revisions, with one row per current series and year."""
    return explode_year_cells(get_latest_series(indicators_df)).select(
        "series_key",
        "year",
        accepted_value(col("cell")).alias("value"),
        lit(None).cast("bigint").alias("revision_id"),
        lit(None).cast("timestamp_ntz").alias("published_at"),
        lit("kept").alias("action"),
    )


def clean_revisions(revisions_df: DataFrame) -> DataFrame:
    """Drop revisions with a null series key or year, and parse `cell` into `value`."""
    return revisions_df.dropna(subset=["series_key", "year_value"]).select(
        "series_key",
        col("year_value").alias("year"),
        accepted_value(col("cell")).alias("value"),
        *REVISION_ORDER,
    )


def find_invalid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the raw revisions with a null series key or year, with a rejection `reason`."""
    invalid_df = revisions_df.filter(isnull("series_key") | isnull("year_value"))
    return invalid_df.select(lit("no_series_or_year").alias("reason"), "*")


def merge_revisions(observations_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Upsert the latest cleaned revision for each series and year, even if its value is null.

    `action` describes each row relative to the original extract: `kept`, `updated` or `inserted`.
    Each row stores its revision, so merging a stale or duplicate revision is a no-op.
    """
    join_keys = ["series_key", "year"]
    joined_df = observations_df.alias("old").join(
        get_latest_rows(revisions_df, join_keys, REVISION_ORDER).alias("new"),
        join_keys,
        "full",
    )
    old_version, new_version = (
        struct(*[f"{side}.{name}" for name in REVISION_ORDER])
        for side in ("old", "new")
    )
    is_newer = new_version > old_version
    merged_columns = [
        when(is_newer, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in ("value", "revision_id", "published_at")
    ]
    action = when(is_newer & (col("action") == "kept"), "updated").otherwise(
        col("action")
    )
    return joined_df.select(
        *join_keys, *merged_columns, coalesce(action, lit("inserted")).alias("action")
    )
