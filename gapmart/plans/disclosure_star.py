"""Jobs that build the star schema of company statements, table by table or all at once.

The year dimension is shared between star schemas. If it already exists in the output directory,
these jobs preserve its keys and add their reporting `year` if it is missing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapmart.errors import MissingInputError
from gapmart.operators.dimensions import (
    extend_dimension,
    grown_dimension,
    seed_dimension,
)
from gapmart.operators.joins import lookup
from gapmart.operators.reshape import union_with_source_label
from gapmart.operators.staging import stage
from gapmart.plans.inputs import read_delivery, read_raw_statements, read_statements
from gapmart.plans.steps import BuildStep, write_tables
from gapmart.quality.deliveries import delivery_profile
from gapmart.reports import workforce
from gapmart.sources import delimited
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import BASE_YEAR
from gapmart.stars import disclosures as star


def disclosure_steps(
    disclosures: DataFrame,
    blocklist: DataFrame,
    year: int = BASE_YEAR,
    copied: tuple[str, ...] = (),
) -> dict[str, BuildStep]:
    """Return the build step for each star schema table except the shared year dimension."""
    statements = star.clean_statements(disclosures, blocklist)
    build_fact = partial(star.metric_fact, year=year, copied=copied)
    return {
        **_build_label_steps(disclosures),
        "disclosure_wide": BuildStep(partial(star.wide_table, statements)),
        "company": BuildStep(
            partial(star.company_dimension, statements), ("sector", "region")
        ),
        "metric_fact": BuildStep(
            build_fact, ("disclosure_wide", "company", "year"), copied
        ),
    }


def disclosure_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    language: str = "english",
    strict: bool = False,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Load delivered statement files into CSV tables: profile, wide table, dimensions and fact.

    Returns the fact table with each row's company. `language` is the language of the file headers.
    """
    store = TableStore(spark, out_dir, "csv")
    blocklist = read_table(spark, data_dir, "blocklist")
    lines = read_delivery(spark, data_dir, "disclosure_lines", files)
    records = stage(star.scan_delivery(lines, language).drop(*star.OPTIONAL_HEADERS))
    store.quarantine(
        "disclosure_lines", delimited.filter_rejected_records(records), strict
    )

    disclosures = delimited.filter_valid_records(records).withColumnRenamed(
        "line_id", "line_no"
    )
    steps = {
        "quality_profile": BuildStep(partial(delivery_profile, lines)),
        "year": _build_year_step(store, year),
        **disclosure_steps(
            disclosures, blocklist, year, ("company", "sector_id", "region_id")
        ),
    }
    write_tables(store, steps)
    return store.read("metric_fact")


def disclosure_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the statements with numeric metrics, excluding blocklisted companies."""
    wide_df = star.wide_table(read_statements(spark, data_dir))
    return TableStore(spark, out_dir).write("disclosure_wide", wide_df)


def disclosure_dimensions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Write the year, region and sector dimensions, and return the members that statements use."""
    store = TableStore(spark, out_dir)
    disclosures = read_table(spark, data_dir, "disclosures")
    steps = {"year": _build_year_step(store, year), **_build_label_steps(disclosures)}
    write_tables(store, steps)
    tables = {name: store.read(name) for name in steps}
    tables["year"] = tables["year"].filter(col("year") == year)
    members = {
        name: table.selectExpr(f"{name}_id AS member_id", f"string({name}) AS member")
        for name, table in tables.items()
    }
    return union_with_source_label(members, "dimension")


def company_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the company dimension and the sector and region dimensions that it references."""
    store = TableStore(spark, out_dir)
    steps = disclosure_steps(
        read_table(spark, data_dir, "disclosures"),
        read_table(spark, data_dir, "blocklist"),
    )
    write_tables(store, {name: steps[name] for name in ("region", "sector", "company")})
    return store.read("company")


def metric_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Write the metric fact table, looking up foreign keys in the output directory's dimensions.

    If there is no company dimension, the keys are those that `company_dimension` would assign.
    """
    store = TableStore(spark, out_dir)
    statements = read_statements(spark, data_dir)
    build_fact = partial(star.metric_fact, star.wide_table(statements), year=year)
    if store.has("company"):
        fact_step = BuildStep(build_fact, ("company", "year"))
    else:
        fact_step = BuildStep(
            partial(build_fact, star.build_company_members(statements)), ("year",)
        )
    write_tables(
        store, {"year": _build_year_step(store, year), "metric_fact": fact_step}
    )
    return store.read("metric_fact")


def company_dimension_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the extract's new companies into the stored dimension, preserving existing keys.

    Extends the output directory's merged dimension if it exists, so reruns are idempotent.
    """
    store = TableStore(spark, out_dir)
    table_name = "company_lookup"
    existing_dim = (
        store.read(table_name)
        if store.has(table_name)
        else read_table(spark, data_dir, table_name)
    )
    statements = read_raw_statements(spark, data_dir)
    merged_dim = extend_dimension(
        existing_dim, statements, star.COMPANY_NATURAL_KEY, "company_id", "line_no"
    )
    return store.write(table_name, merged_dim)


def star_headcount_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile headcounts by sector and sex between the star schema and the source statements.

    They differ where companies share a name, because the fact table attributes a value to all of
    them. The star schema in `out_dir` is built first if it is incomplete.
    """
    store = TableStore(spark, out_dir)
    disclosures = read_table(spark, data_dir, "disclosures")
    blocklist = read_table(spark, data_dir, "blocklist")
    steps = disclosure_steps(disclosures, blocklist)
    if not all(map(store.has, steps)):
        write_tables(store, {"year": _build_year_step(store, BASE_YEAR), **steps})
    star_counts = workforce.compute_star_headcount(
        *map(store.read, ("metric_fact", "company", "sector"))
    )
    source_counts = workforce.sector_headcount(
        star.clean_statements(disclosures, blocklist)
    )
    return lookup(
        source_counts, star_counts.toDF("sector", "star_women", "star_men"), ["sector"]
    )


def _build_year_step(store: TableStore, year: int) -> BuildStep:
    def build_year_dimension() -> DataFrame:
        seed_dim = seed_dimension(store.spark, [year], "year", "year_id")
        if not store.has("year"):
            return seed_dim
        if not store.receipt("year")["rows"]:
            raise MissingInputError(f"the year dimension in {store.root} is empty")
        return grown_dimension(store.read("year"), seed_dim, "year")

    return BuildStep(build_year_dimension)


def _build_label_steps(disclosures: DataFrame) -> dict[str, BuildStep]:
    return {
        "region": BuildStep(partial(star.region_dimension, disclosures)),
        "sector": BuildStep(partial(star.sector_dimension, disclosures)),
    }
