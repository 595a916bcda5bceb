"""Jobs that build the star schema of labour series, table by table or all at once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapmart.operators.joins import join_dimension_keys
from gapmart.operators.reshape import union_with_source_label
from gapmart.operators.staging import stage
from gapmart.plans.inputs import read_delivery, read_year_dimension
from gapmart.plans.steps import BuildStep, write_tables
from gapmart.sources import delimited
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import indicators as star

LABELS = ("measure", "method")


def indicator_steps(
    indicators: DataFrame,
    store: TableStore,
    strict: bool,
    years: DataFrame | None = None,
    ragged: bool = False,
) -> dict[str, BuildStep]:
    """Quarantine invalid series and return the steps that build each table from the valid ones.

    The fact table takes its year keys from `years` if given, else from the store's year dimension.
    """
    series = _validate_series(indicators, store, strict)
    build_fact = partial(star.observation_fact, series, ragged=ragged)
    fact_step = (
        BuildStep(build_fact, ("year", *LABELS))
        if years is None
        else BuildStep(partial(build_fact, years), LABELS)
    )
    dimension_steps = {
        label: BuildStep(partial(star.label_dimension, series, label))
        for label in LABELS
    }
    return {**dimension_steps, "observation_fact": fact_step}


def indicator_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load delivered series files into CSV tables: two dimensions and the observation fact.

    Returns the fact table with its dimension labels. Requires a year dimension, either in the
    output directory, where the enrolment load writes it, or as a fallback in the data directory.
    """
    store = TableStore(spark, out_dir, "csv")
    years = None if store.has("year") else read_year_dimension(spark, data_dir)
    records = stage(
        delimited.scan_series(read_delivery(spark, data_dir, "indicator_lines", files))
    )
    store.quarantine(
        "indicator_lines", delimited.filter_rejected_records(records), strict
    )

    indicators = delimited.filter_valid_records(records).withColumnRenamed(
        "line_id", "line_no"
    )
    write_tables(store, indicator_steps(indicators, store, strict, years, ragged=True))
    dimensions = {f"{label}_id": store.read(label) for label in LABELS}
    return join_dimension_keys(store.read("observation_fact"), dimensions).select(
        "observation_id",
        "name",
        "geo",
        "measure_id",
        "measure",
        "method_id",
        "method",
        "year",
        "year_id",
        "value",
    )


def indicator_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Split each series key into its codes and parse the year columns as numbers."""
    indicators = read_table(spark, data_dir, "indicators")
    return star.build_wide_series(
        _validate_series(indicators, TableStore(spark, out_dir), strict)
    )


def indicator_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the measure and method dimensions, and return the union of their members."""
    store = TableStore(spark, out_dir)
    steps = indicator_steps(read_table(spark, data_dir, "indicators"), store, strict)
    write_tables(store, {label: steps[label] for label in LABELS})
    members = {label: store.read(label).toDF("member_id", "label") for label in LABELS}
    return union_with_source_label(members, "dimension")


def indicator_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each series to one row per year, keeping missing values."""
    return star.build_long_series(
        star.label_series(read_table(spark, data_dir, "indicators"))
    )


def parse_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell into its numeric value and status flags."""
    return star.parse_flagged_values(read_table(spark, data_dir, "indicators"))


def observation_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the observation fact table and its two dimensions, using the stored year keys."""
    store = TableStore(spark, out_dir)
    years = None if store.has("year") else read_year_dimension(spark, data_dir)
    indicators = read_table(spark, data_dir, "indicators")
    write_tables(store, indicator_steps(indicators, store, strict, years))
    return store.read("observation_fact")


def observation_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert revisions into the observation table, keeping each observation's latest publication.

    The table is initialised from the series if it does not exist in the output directory.
    """
    store = TableStore(spark, out_dir)
    table_name = "observation"
    revisions = read_table(spark, data_dir, "indicator_revisions")
    store.quarantine(
        "indicator_revisions", star.find_invalid_revisions(revisions), strict
    )
    if not store.has(table_name):
        store.write(
            table_name,
            star.build_base_observations(read_table(spark, data_dir, "indicators")),
        )
    merged = star.merge_revisions(
        store.read(table_name), star.clean_revisions(revisions)
    )
    return store.write(table_name, merged).drop("published_at")


def _validate_series(
    indicators: DataFrame, store: TableStore, strict: bool
) -> DataFrame:
    store.quarantine("indicators", star.find_over_long_keys(indicators), strict)
    return star.label_series(indicators)
