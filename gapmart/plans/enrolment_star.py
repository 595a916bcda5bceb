"""Jobs that build the star schema of university enrolments, table by table or all at once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapmart.operators.dimensions import (
    deduplicate_rows,
    extend_dimension,
    grown_dimension,
)
from gapmart.operators.numbering import add_sequential_ids
from gapmart.operators.staging import checkpoint, stage
from gapmart.plans.inputs import (
    read_delivery,
    read_stored_dimension,
    read_year_dimension,
)
from gapmart.plans.steps import BuildStep, write_tables
from gapmart.sources import delimited
from gapmart.sources.store import TableStore
from gapmart.sources.tables import has_table, read_table
from gapmart.stars import enrolments as star


def enrolment_steps(
    enrolments: DataFrame, store: TableStore, strict: bool, base: str | None = None
) -> dict[str, BuildStep]:
    """Quarantine invalid national totals, aggregate the rest and return each table's build step."""
    summary = checkpoint(
        star.aggregate_by_year_and_field(
            _validate_national_totals(enrolments, store, strict)
        )
    )
    return {
        **_build_dimension_steps(summary, base),
        "enrolment_fact": BuildStep(
            partial(star.enrolment_fact, summary), ("year", "field")
        ),
    }


def enrolment_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    strict: bool = False,
    base: str | None = None,
) -> DataFrame:
    """Load delivered enrolment files into CSV tables: year and field dimensions and fact by sex.

    Surrogate keys are regenerated, unless `base` names a directory whose keys should be preserved.
    """
    store = TableStore(spark, out_dir, "csv")
    records = star.scan_delivery(
        read_delivery(spark, data_dir, "enrolment_lines", files)
    )
    records = stage(
        records.filter((col("status") != delimited.OK) | star.is_national_total())
    )
    store.quarantine(
        "enrolment_lines", delimited.filter_rejected_records(records), strict
    )
    write_tables(
        store,
        enrolment_steps(delimited.filter_valid_records(records), store, strict, base),
    )
    return store.read("enrolment_fact")


def enrolment_star_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Resume an interrupted load, reusing completed dimensions and building the other tables.

    If the output directory has no year table, the data directory's `year_lookup` is used when
    available. A reused dimension may be stale, causing null foreign keys in the fact and a warning.
    """
    store = TableStore(spark, out_dir)
    if not store.has("year") and has_table(spark, data_dir, "year_lookup"):
        store.write("year", read_year_dimension(spark, data_dir))

    if missing := {
        table for table in ("year", "field", "enrolment_fact") if not store.has(table)
    }:
        steps = enrolment_steps(
            read_table(spark, data_dir, "enrolments"), store, strict
        )
        write_tables(
            store, {table: steps[table] for table in missing | {"enrolment_fact"}}
        )
    return store.read("enrolment_fact")


def enrolment_row_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    base: str | None = None,
) -> DataFrame:
    """Write the year and field dimensions and a fact table with one row per national total."""
    store = TableStore(spark, out_dir)
    totals = _validate_national_totals(
        read_table(spark, data_dir, "enrolments"), store, strict
    )
    members = checkpoint(
        totals.dropna(subset="year").select("year", "field").distinct()
    )
    fact_step = BuildStep(partial(star.enrolment_row_fact, totals), ("year", "field"))
    write_tables(
        store,
        {**_build_dimension_steps(members, base), "enrolment_row_fact": fact_step},
    )
    return store.read("enrolment_row_fact")


def year_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the year dimension: the base year, then the academic years of the national totals."""
    store = TableStore(spark, out_dir)
    totals = _validate_national_totals(
        read_table(spark, data_dir, "enrolments"), store, strict
    )
    return store.write("year", star.year_dimension(totals))


def year_dimension_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new academic years into the stored year dimension, preserving existing keys.

    Extends the output directory's dimension if it exists, so reruns are idempotent.
    """
    store = TableStore(spark, out_dir)
    existing_dim = (
        store.read("year")
        if store.has("year")
        else read_year_dimension(spark, data_dir)
    )
    totals = star.get_national_totals(read_table(spark, data_dir, "enrolments")).dropna(
        subset="year"
    )
    return store.write(
        "year", extend_dimension(existing_dim, totals, ["year"], "year_id")
    )


def field_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the field dimension from the sorted fields of study in the national totals."""
    totals = star.get_national_totals(read_table(spark, data_dir, "enrolments"))
    return TableStore(spark, out_dir).write("field", star.field_dimension(totals))


def enrolment_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write counts of men and women per year and field, with keys from the stored dimensions.

    Dimensions in the output directory take precedence over those in the data directory. Unmatched
    rows are kept with a null foreign key and trigger a warning.
    """
    store = TableStore(spark, out_dir)
    existing_names = tuple(filter(store.has, ("year", "field")))
    missing_names = {"year", "field"} - set(existing_names)
    fallback_dims = {
        name: read_stored_dimension(spark, data_dir, name) for name in missing_names
    }
    totals = _validate_national_totals(
        read_table(spark, data_dir, "enrolments"), store, strict
    )

    def build_fact(*existing_dims: DataFrame) -> DataFrame:
        dims = fallback_dims | dict(zip(existing_names, existing_dims))
        fact = star.enrolment_fact(
            star.aggregate_by_year_and_field(totals), dims["year"], dims["field"]
        )
        return fact.select(
            "fact_id", "men", "women", "field_id", "year_id", "year", "field"
        )

    write_tables(store, {"enrolment_fact": BuildStep(build_fact, existing_names)})
    return store.read("enrolment_fact")


def course_offer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each course at each institution."""
    return star.build_course_offer_dimension(read_table(spark, data_dir, "enrolments"))


def distinct_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enrolment rows, ignoring filing time and preserving first-occurrence order."""
    enrolments = read_table(spark, data_dir, "enrolments")
    dedup_columns = enrolments.drop("line_no", "filed_at").columns
    deduplicated_df = deduplicate_rows(
        enrolments, dedup_columns, "line_no", in_order=True
    )
    first_occurrences = deduplicated_df.select("line_no", *dedup_columns, "copies")
    return add_sequential_ids(first_occurrences, ["line_no"], "position", in_order=True)


def _validate_national_totals(
    enrolments: DataFrame, store: TableStore, strict: bool
) -> DataFrame:
    totals = star.get_national_totals(enrolments)
    store.quarantine("enrolments", star.find_unparseable_years(totals), strict)
    return totals


def _build_dimension_steps(rows: DataFrame, base: str | None) -> dict[str, BuildStep]:
    builders = {"year": star.year_dimension, "field": star.field_dimension}
    if base is None:
        return {
            name: BuildStep(partial(builder, rows))
            for name, builder in builders.items()
        }
    base_dims = {
        name: read_stored_dimension(rows.sparkSession, base, name) for name in builders
    }
    return {
        name: BuildStep(partial(grown_dimension, base_dims[name], rows, name))
        for name in builders
    }
