"""Company statements: a wide table, region, sector and company dimensions, and the metric fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from gapmart.operators.cleaning import coerce_numeric, exclude_values
from gapmart.operators.dimensions import (
    build_first_seen_dimension,
    build_sorted_dimension,
)
from gapmart.operators.joins import attach_min_key, balanced_lookup, join_dimension_keys
from gapmart.operators.reshape import make_struct, unpivot_with_ids
from gapmart.operators.staging import checkpoint
from gapmart.sources.delimited import scan_columns
from gapmart.sources.schemas import METRICS
from gapmart.stars import BASE_YEAR

# The name alone is not unique: it may also appear in another sector or region.
COMPANY_NATURAL_KEY = ("company", "sector", "region")

# Source file header for each required column, by file language.
HEADERS = {
    "english": {name: (name,) for name in (*COMPANY_NATURAL_KEY, *METRICS)},
    "italian": {
        "company": ("Aziende_nel_Database",),
        "sector": ("Settore",),
        "region": ("Regioni",),
        "men": ("N_uomini_dipendenti",),
        "women": ("N_donne_dipendenti",),
        "board_pct": ("Donne_nel_CdA_(%)",),
        "management_pct": ("Donne_in_posizioni_manageriali_di_vertice_(%)",),
        "pay_pct": ("Disuguaglianza_salariale_di_genere_(%)",),
        "staff_age": ("Eta_media_dipendenti_(%)",),
        "staff_under30_pct": ("Dipendenti_con_eta_30_per",),
        "staff_30_50_pct": ("Dipendenti_con_eta_30_50_per",),
        "staff_over50_pct": ("Dipendenti_con_eta_50_per",),
        "board_age": ("Eta_media_in_CdA_(%)",),
        "board_under30_pct": ("Membri_del_CdA_con_eta_30_per",),
        "board_30_50_pct": ("Membri_del_CdA_con_eta_30_50_per",),
        "board_over50_pct": ("Membri_del_CdA_con_eta_50_per",),
    },
}

# Columns that a source file may omit.
OPTIONAL_HEADERS = {name: (name,) for name in ("registry_code", "listed", "notes")}


def scan_delivery(lines: DataFrame, language: str = "english") -> DataFrame:
    """Parse raw statement file lines into records, using the headers for `language`."""
    return scan_columns(lines, HEADERS[language], OPTIONAL_HEADERS)


def drop_blocklisted(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop blocklisted companies. Matching is case- and whitespace-sensitive; null names are kept."""
    return exclude_values(df, blocklist, "company")


def clean_statements(
    disclosures: DataFrame, blocklist: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Drop blocklisted companies and cast `metrics` to numbers. Keep out-of-range values and duplicates."""
    return coerce_numeric(drop_blocklisted(disclosures, blocklist), metrics)


def wide_table(statements: DataFrame) -> DataFrame:
    """Return one row per cleaned statement, with its company and metrics."""
    return statements.select("line_no", "company", *METRICS)


def region_dimension(disclosures: DataFrame) -> DataFrame:
    """Build the region dimension from raw values, including those of blocklisted companies."""
    return build_sorted_dimension(disclosures, ["region"], "region_id")


def sector_dimension(disclosures: DataFrame) -> DataFrame:
    """Build the sector dimension from raw values, including those of blocklisted companies."""
    return build_sorted_dimension(disclosures, ["sector"], "sector_id")


def build_company_members(statements: DataFrame) -> DataFrame:
    """Return the distinct companies, with surrogate keys assigned in order of first appearance."""
    return build_first_seen_dimension(
        statements, COMPANY_NATURAL_KEY, "company_id", "line_no"
    )


def company_dimension(
    statements: DataFrame, sectors: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build the company dimension, replacing sector and region with foreign keys."""
    keyed_df = join_dimension_keys(
        build_company_members(statements), {"sector": sectors, "region": regions}
    )
    return keyed_df.select("company_id", "company", "sector_id", "region_id")


def metric_fact(
    wide: DataFrame,
    companies: DataFrame,
    years: DataFrame,
    year: int = BASE_YEAR,
    copied: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per non-null metric value, with IDs ordered by metric, statement and company.

    Statements join to companies on name alone, so a name shared by two companies duplicates each
    value. `quality.integrity.find_dependency_violations` reports such names. The `copied` company
    columns are denormalized before the unpivot, which avoids a join on the long fact table.
    """
    with_year_df = attach_min_key(wide, years.filter(col("year") == year), "year_id")
    company_lookup_df = companies.select(
        *dict.fromkeys(["company", "company_id", *copied])
    )
    id_columns = ["company_id", "year_id", *copied]
    joined_df = balanced_lookup(with_year_df, company_lookup_df, ["company"]).select(
        "line_no", *id_columns, *METRICS
    )
    fact_df = unpivot_with_ids(
        checkpoint(joined_df),
        ids=id_columns,
        cells=[make_struct(metric=metric, value=col(metric)) for metric in METRICS],
        present=[isnotnull(metric) for metric in METRICS],
        order_by=["line_no", "company_id"],
        key="fact_id",
    )
    return fact_df.select(
        "fact_id", "metric", "company_id", *copied, "value", "year_id"
    )
