"""Change detection, fuzzy name matching and entity resolution for companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from gapmart.functions.text import plain_form
from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.joins import balanced_lookup, find_new_members
from gapmart.operators.linking import assign_connected_components
from gapmart.operators.matching import match_within_one_edit
from gapmart.operators.staging import checkpoint


def detect_company_changes(statements: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Return the companies that are `new`, `gone` or `moved` to another sector or region.

    Compares each company's latest statement with its latest dimension row.
    """
    old, new = col("old"), col("new")
    joined = _get_latest_sector_region(company_dim, "company_id", "old").join(
        _get_latest_sector_region(statements, "line_no", "new"), "company", "full"
    )
    change_type = (
        when(old.isNull(), "new").when(new.isNull(), "gone").otherwise("moved")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "company",
        change_type.alias("change"),
        old["sector"].alias("old_sector"),
        old["region"].alias("old_region"),
        new["sector"].alias("new_sector"),
        new["region"].alias("new_region"),
    )


def match_company_names(disclosures: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Find the best fuzzy match in the company dimension for each name without an exact match.

    Names are compared on letters and digits only, ignoring case, with a maximum edit distance of 1.
    """
    normalized_name = plain_form(col("company")).alias("plain")
    names = disclosures.select("company").dropna()
    unmatched_names = find_new_members(names, company_dim, ["company"], distinct=True)
    unmatched = checkpoint(unmatched_names.select("company", normalized_name))
    candidates = company_dim.select("company_id", normalized_name)
    best_matches = match_within_one_edit(unmatched, candidates, "plain", "company_id")
    dimension_names = company_dim.select(
        "company_id", col("company").alias("matched_name")
    )
    return balanced_lookup(
        unmatched, best_matches.join(dimension_names, "company_id"), ["plain"]
    ).select("company", "company_id", "matched_name", "distance")


def resolve_company_identities(disclosures: DataFrame) -> DataFrame:
    """Group statements into connected components linked by a shared name or registry code.

    Codes without a digit are placeholders and are not used for linking.
    """
    code = col("registry_code")
    link_keys = disclosures.select(
        "line_no",
        plain_form(col("company")).alias("name"),
        when(code.rlike("[0-9]"), code).alias("code"),
    )
    return assign_connected_components(link_keys, "line_no", ["name", "code"])


def _get_latest_sector_region(
    df: DataFrame, order_col: str, output_col: str
) -> DataFrame:
    rows = df.dropna(subset="company").select("company", "sector", "region", order_col)
    latest = get_latest_rows(rows, ["company"], [order_col])
    return latest.select("company", struct("sector", "region").alias(output_col))
