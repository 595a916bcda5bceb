"""University enrolments: year and field dimensions, and facts built from the national totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from gapmart.functions.numbers import leading_year, whole_number
from gapmart.functions.text import normalize_category
from gapmart.operators.cleaning import map_columns
from gapmart.operators.dimensions import (
    deduplicate_dimension,
    seed_dimension,
    build_sorted_dimension,
)
from gapmart.operators.joins import join_dimension_keys
from gapmart.operators.numbering import add_running_totals, add_sequential_ids
from gapmart.operators.reshape import build_pivot_sums
from gapmart.sources.delimited import scan_columns
from gapmart.stars import BASE_YEAR

# The institution name under which the publisher lists national totals.
NATIONAL_TOTAL = "TOTALE ATENEI"

# Known source file header aliases for each column, in order of preference.
HEADERS = {
    "academic_year": ("ANNO",),
    "institution": ("AteneoNOME",),
    "field": ("DESC_FoET2013", "nome_facolta"),
    "sex": ("SEX", "Sesso", "Genere", "sesso", "sesso_agg"),
    "students": ("ISC", "num_iscritti"),
}
OPTIONAL_HEADERS = {"institution_code": ("AteneoCOD",), "course_code": ("Corso",)}

SEX_SPELLINGS = {"M": "M", "m": "M", "F": "F", "f": "F"}


def scan_delivery(lines: DataFrame) -> DataFrame:
    """Parse raw enrolment file lines into records. Non-integer student counts become null."""
    return map_columns(
        scan_columns(lines, HEADERS, OPTIONAL_HEADERS), ["students"], whole_number
    )


def is_national_total() -> Column:
    """Return a predicate that matches national total rows; false when `institution` is null."""
    return col("institution").eqNullSafe(NATIONAL_TOTAL)


def clean_enrolments(enrolments_df: DataFrame) -> DataFrame:
    """Add `year` (the start of the academic year) and `sex_code` (`M` or `F`).

    Each is null when its source value cannot be parsed.
    """
    return enrolments_df.withColumns(
        {
            "year": leading_year(col("academic_year")),
            "sex_code": normalize_category(col("sex"), SEX_SPELLINGS),
        }
    )


def get_national_totals(enrolments_df: DataFrame) -> DataFrame:
    """Return the cleaned national total rows. Including per-institution rows would double-count."""
    return clean_enrolments(enrolments_df.filter(is_national_total()))


def find_unparseable_years(totals: DataFrame) -> DataFrame:
    """Return the raw total rows whose year cannot be parsed, with a rejection `reason`."""
    invalid_df = totals.filter(isnull("year")).drop("year", "sex_code")
    return invalid_df.select(lit("unreadable_year").alias("reason"), "*")


def sum_students_by_sex(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sum cleaned rows into `men` and `women`, and count rows with a non-null `sex` as `source_rows`."""
    sum_exprs = build_pivot_sums("sex_code", "students", {"M": "men", "F": "women"})
    return rows.groupBy(*group_by).agg(*sum_exprs, count("sex").alias("source_rows"))


def aggregate_by_year_and_field(totals: DataFrame) -> DataFrame:
    """Aggregate totals with a non-null year by year and field, the grain the star schema needs."""
    return sum_students_by_sex(totals.dropna(subset="year"), ["year", "field"])


def countable(summary: DataFrame) -> DataFrame:
    """Keep summary rows that have a field and at least one source row with a non-null `sex`."""
    return summary.filter(isnotnull("field") & (col("source_rows") > 0))


def year_dimension(rows: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Build the year dimension: the base year, always present with key 1, then the rest ascending."""
    other_years_df = rows.select("year").filter(col("year") != base_year).distinct()
    base_year_df = seed_dimension(rows.sparkSession, [base_year], "year", "year_id")
    return base_year_df.unionByName(
        add_sequential_ids(other_years_df, ["year"], "year_id", start=2)
    )


def field_dimension(rows: DataFrame) -> DataFrame:
    """Build the field-of-study dimension from raw values, with keys in sort order."""
    return build_sorted_dimension(rows, ["field"], "field_id")


def build_course_offer_dimension(enrolments_df: DataFrame) -> DataFrame:
    """Build a dimension of distinct institution and course pairs, with keys in sort order."""
    offers_df = enrolments_df.filter(~is_national_total())
    return build_sorted_dimension(offers_df, ["institution", "course_code"], "offer_id")


def enrolment_fact(
    summary: DataFrame, years: DataFrame, fields: DataFrame
) -> DataFrame:
    """Build the fact of men and women per year and field, with IDs ordered by calendar year and field."""
    fact_df = add_sequential_ids(countable(summary), ["year", "field"], "fact_id")
    return _with_dimension_keys(fact_df, years, fields).select(
        "fact_id", "year_id", "year", "field_id", "field", "men", "women"
    )


def enrolment_row_fact(
    totals: DataFrame, years: DataFrame, fields: DataFrame
) -> DataFrame:
    """Build one fact row per total row with a year, regardless of sex, with IDs in source order."""
    valid_df = totals.dropna(subset="year")
    keyed_df = _with_dimension_keys(valid_df, years, fields).select(
        "line_no", "students", "field_id", "year_id"
    )
    numbered_df, _ = add_running_totals(keyed_df, ["line_no"], {"earlier_rows": lit(1)})
    return numbered_df.select(
        (col("earlier_rows") + 1).alias("fact_id"), "students", "field_id", "year_id"
    )


def _with_dimension_keys(
    rows: DataFrame, years: DataFrame, fields: DataFrame
) -> DataFrame:
    """Add `year_id` and `field_id`; each is null when its dimension has no match."""
    dimensions = {
        "year": deduplicate_dimension(years, "year", "year_id"),
        "field": deduplicate_dimension(fields, "field", "field_id"),
    }
    return join_dimension_keys(rows, dimensions)
