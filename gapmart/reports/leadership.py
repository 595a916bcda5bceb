"""Women on boards and in top management. Means are not weighted by company size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from gapmart.functions.numbers import null_if_out_of_range
from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.numbering import add_sequential_ids

BOARD_QUOTA_PCT = 40.0
MIN_COMPANIES_PER_REGION = 5
LEADERS_PER_SECTOR = 10


def list_company_shares(statements: DataFrame, metric: str) -> DataFrame:
    """List the non-null values of `metric`, with a `position` ordered by sector and company."""
    reported = statements.dropna(subset=metric).select(
        "line_no", "sector", "company", metric
    )
    numbered = add_sequential_ids(
        reported, ["sector", "company", "line_no"], "position"
    )
    return numbered.select("line_no", "position", "sector", "company", metric)


def compute_leadership_gap(statements: DataFrame) -> DataFrame:
    """Compute board share minus management share in percentage points, with the sector mean."""
    gap = col("board_pct") - col("management_pct")
    gaps = statements.select("line_no", "sector", "company", gap.alias("gap"))
    sector_means = gaps.groupBy("sector").agg(avg("gap").alias("sector_mean_gap"))
    return balanced_lookup(gaps.dropna(subset="gap"), sector_means, ["sector"])


def compute_regional_board_mean(statements: DataFrame) -> DataFrame:
    """Compute the mean board share per region, excluding regions with no reported values."""
    region_means = statements.groupBy("region").agg(
        avg("board_pct").alias("mean_board_pct"), count("board_pct").alias("statements")
    )
    return region_means.filter(col("statements") > 0)


def compute_regional_management_mean(
    statements: DataFrame, min_companies: int = MIN_COMPANIES_PER_REGION
) -> DataFrame:
    """Compute the mean management share per region.

    Only regions where at least `min_companies` distinct, non-null companies report it are kept.
    """
    return (
        statements.dropna(subset="management_pct")
        .groupBy("region")
        .agg(
            avg("management_pct").alias("mean_management_pct"),
            count("*").alias("statements"),
            count_distinct("company").alias("companies"),
        )
        .filter(col("companies") >= min_companies)
    )


def rank_sector_leaders(
    statements: DataFrame, top_n: int = LEADERS_PER_SECTOR
) -> DataFrame:
    """Return the `top_n` companies per sector by management share in their latest statement."""
    shares = statements.select("company", "sector", "management_pct", "line_no")
    latest = get_latest_rows(shares.dropna(subset="company"), ["company"], ["line_no"])
    rank_window = Window.partitionBy("sector").orderBy(
        desc("management_pct"), "company"
    )
    # Spark applies this limit in each task before the shuffle, so large sectors do not cause skew.
    return (
        latest.filter(col("management_pct").between(0, 100))
        .select(
            "sector",
            row_number().over(rank_window).alias("place"),
            "company",
            "management_pct",
        )
        .filter(col("place") <= top_n)
    )


def board_quota_compliance(
    statements: DataFrame, quota: float = BOARD_QUOTA_PCT
) -> DataFrame:
    """Compute board quota compliance per sector.

    Also reports the mean management share for boards that meet the quota and those that do not.
    Shares outside the range 0 to 100 are ignored.
    """
    board_pct = null_if_out_of_range(col("board_pct"))
    management_pct = null_if_out_of_range(col("management_pct"))
    meets_quota = board_pct >= quota
    compliance = statements.groupBy("sector").agg(
        count(board_pct).alias("boards"),
        count_if(meets_quota).alias("at_quota"),
        avg(meets_quota.cast("double")).alias("quota_share"),
        avg(when(meets_quota, management_pct)).alias("management_at_quota"),
        avg(when(~meets_quota, management_pct)).alias("management_below_quota"),
    )
    return compliance.filter(col("boards") > 0)
