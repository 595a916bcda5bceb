"""Jobs that process statements from multiple reporting years.

Both loads are incremental: they add the years missing from their output. The latest year is the
most likely to be incomplete, so it is loaded in a separate batch after earlier years are persisted.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from gapmart.operators.cleaning import coerce_numeric
from gapmart.operators.dimensions import (
    extend_dimension,
    grown_dimension,
    seed_dimension,
)
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.numbering import add_sequential_ids
from gapmart.operators.staging import checkpoint
from gapmart.reports import trends
from gapmart.session import run_in_parallel
from gapmart.sources.schemas import METRICS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import BASE_YEAR, history
from gapmart.stars.disclosures import (
    COMPANY_NATURAL_KEY,
    clean_statements,
    drop_blocklisted,
)

_COMPANY_KEY_COLUMNS = ["company", "sector_id", "region_id"]


def disclosure_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Incrementally load the statements star schema by year, preserving existing facts and keys.

    Tables are written to `history` under the output directory. Each batch extends the dimensions,
    writes its own part of the fact table, and only then records its years in `loaded_years`. Years
    recorded there are not loaded again. Returns the full fact table.
    """
    store = TableStore(spark, f"{TableStore(spark, out_dir).root}/history")
    rows, blocklist = (
        read_table(spark, data_dir, n) for n in ("disclosure_history", "blocklist")
    )
    missing_year_df = rows.filter(isnull("report_year")).select(
        lit("no_year").alias("reason"), "*"
    )
    store.quarantine("disclosure_history", missing_year_df, strict)

    years = rows.select("report_year").distinct()
    if store.has("loaded_years"):
        years = years.subtract(store.read("loaded_years").select("report_year"))
    for batch in _split_year_batches(years) or (
        [] if store.has("loaded_years") else [[]]
    ):
        _load_years(store, rows.filter(col("report_year").isin(batch)), blocklist)
    return reduce(
        DataFrame.union, map(store.read, _list_fact_tables(store) or ["metric_fact_1"])
    )


def company_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 dimension that tracks each company's sector and region by year.

    Only years after the latest one in the output directory's dimension are merged into it.
    """
    store = TableStore(spark, out_dir)
    table_name = "company_version"
    statements = _read_yearly_statements(spark, data_dir, ["sector", "region"])
    versions = store.read(table_name) if store.has(table_name) else None
    years = (
        read_table(spark, data_dir, "disclosure_history")
        .select("report_year")
        .distinct()
    )
    if (
        versions is not None
        and (last_year := versions.agg(F.max("last_reported")).first()[0]) is not None
    ):
        years = years.filter(col("report_year") > last_year)
    for batch in _split_year_batches(years) or ([[]] if versions is None else []):
        merged = history.merge_scd2_versions(
            statements.filter(col("report_year").isin(batch)), versions
        )
        versions = store.write(table_name, merged)
    return versions


def company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in each company's workforce, management and board shares."""
    metrics = ["men", "women", "management_pct", "board_pct"]
    return trends.compute_company_trend(
        coerce_numeric(_read_yearly_statements(spark, data_dir, metrics), metrics)
    )


def sector_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sector's change into within-company, size-mix and entry/exit effects."""
    statements = _read_yearly_statements(spark, data_dir, ["sector", "men", "women"])
    return trends.decompose_sector_change(coerce_numeric(statements, ["men", "women"]))


def _read_yearly_statements(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    rows = read_table(spark, data_dir, "disclosure_history")
    rows = drop_blocklisted(rows, read_table(spark, data_dir, "blocklist"))
    return history.deduplicate_yearly_statements(
        rows.select("company", "report_year", "filed_at", "line_no", *columns)
    )


def _split_year_batches(years: DataFrame) -> list[list[int]]:
    """Split distinct years into at most two batches: all earlier years, then the latest."""
    sorted_years = sorted(year for (year,) in years.dropna().collect())
    return [batch for batch in (sorted_years[:-1], sorted_years[-1:]) if batch]


def _list_fact_tables(store: TableStore) -> list[str]:
    if not store.has("loaded_years"):
        return []
    return sorted({row.fact_table for row in store.read("loaded_years").collect()})


def _load_years(store: TableStore, rows: DataFrame, blocklist: DataFrame) -> None:
    rows = rows.select("line_no", "report_year", *COMPANY_NATURAL_KEY, *METRICS)
    rows = rows.withColumn("year", col("report_year"))
    dim_names = ("year", "sector", "region")
    dim_values = checkpoint(rows.select("report_year", *dim_names).distinct())

    def read_or_init_dimension(name: str, members: DataFrame) -> DataFrame:
        if store.has(name):
            return store.read(name)
        if name == "year":
            return seed_dimension(store.spark, [BASE_YEAR], "year", "year_id")
        return members.limit(0).withColumn(f"{name}_id", lit(None).cast("bigint"))

    def update_dimension(name: str) -> DataFrame:
        existing_dim = read_or_init_dimension(name, dim_values)
        return store.write(
            name, grown_dimension(existing_dim, dim_values, name, "report_year")
        )

    keyed_df = clean_statements(rows, blocklist)
    dimensions = run_in_parallel(
        store.spark, *[partial(update_dimension, name) for name in dim_names]
    )
    for dim_name, dimension in zip(dim_names, dimensions):
        keyed_df = balanced_lookup(
            keyed_df, dimension, [dim_name], keys_from=rows
        ).drop(dim_name)
    keyed_df = add_sequential_ids(keyed_df, ["report_year", "line_no"], "position")
    companies = extend_dimension(
        read_or_init_dimension("company", keyed_df),
        keyed_df,
        _COMPANY_KEY_COLUMNS,
        "company_id",
        "position",
    )
    keyed_df = balanced_lookup(
        keyed_df, store.write("company", companies.drop("is_new")), _COMPANY_KEY_COLUMNS
    )

    fact_tables = _list_fact_tables(store)
    first_id = 1 + sum(store.receipt(table_name)["rows"] for table_name in fact_tables)
    new_fact_table = f"metric_fact_{len(fact_tables) + 1}"
    store.write(
        new_fact_table,
        history.build_yearly_fact(checkpoint(keyed_df), first_id),
        history.FACT_KEYS,
    )
    batch_years = dim_values.select(
        "report_year", lit(new_fact_table).alias("fact_table")
    ).distinct()
    store.write(
        "loaded_years",
        batch_years.union(store.read("loaded_years")) if fact_tables else batch_years,
    )
