"""Jobs that compute the gender-gap reports directly from the source extracts.

Jobs that read company statements cover all sectors unless filtered by `sectors`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapmart.operators.cleaning import filter_by_values
from gapmart.operators.reshape import union_with_source_label
from gapmart.operators.statistics import (
    compute_approx_quantiles,
    compute_pairwise_correlations,
)
from gapmart.plans.inputs import read_statements
from gapmart.reports import education, headline, labour, leadership, pay, workforce
from gapmart.session import run_in_parallel
from gapmart.sources.schemas import METRICS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import BASE_YEAR

Sectors = Sequence[str]

_HEADCOUNT_METRICS = ("women", "men")
_LEADERSHIP_METRICS = ("board_pct", "management_pct")


def sector_headcount(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Count the women and men employed in each sector."""
    return workforce.sector_headcount(
        read_statements(spark, data_dir, _HEADCOUNT_METRICS, sectors)
    )


def workforce_cube(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Aggregate workforce and leadership metrics by sector and region, with all subtotals."""
    metrics = (*_HEADCOUNT_METRICS, *_LEADERSHIP_METRICS)
    return workforce.build_workforce_cube(
        read_statements(spark, data_dir, metrics, sectors)
    )


def age_structure(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Compare the age distributions of staff and boards in each sector."""
    return workforce.compute_age_structure(
        read_statements(spark, data_dir, METRICS, sectors)
    )


def board_share(spark: SparkSession, data_dir: str, sectors: Sectors = ()) -> DataFrame:
    """List women's share of each company's board, by sector and name."""
    statements = read_statements(spark, data_dir, ["board_pct"], sectors)
    return leadership.list_company_shares(statements, "board_pct")


def management_share(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """List women's share of each company's top management, by sector and name."""
    statements = read_statements(spark, data_dir, ["management_pct"], sectors)
    return leadership.list_company_shares(statements, "management_pct")


def leadership_gap(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Compute the gap between women's share of the board and of top management."""
    return leadership.compute_leadership_gap(
        read_statements(spark, data_dir, _LEADERSHIP_METRICS, sectors)
    )


def regional_board_mean(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Compute the mean share of women on boards in each region."""
    return leadership.compute_regional_board_mean(
        read_statements(spark, data_dir, ["board_pct"], sectors)
    )


def regional_management_mean(
    spark: SparkSession,
    data_dir: str,
    sectors: Sectors = (),
    min_companies: int = leadership.MIN_COMPANIES_PER_REGION,
) -> DataFrame:
    """Compute the mean share of women in top management in each region with enough data."""
    statements = read_statements(spark, data_dir, ["management_pct"], sectors)
    return leadership.compute_regional_management_mean(statements, min_companies)


def sector_leaders(
    spark: SparkSession, data_dir: str, top: int = leadership.LEADERS_PER_SECTOR
) -> DataFrame:
    """Return each sector's top companies by share of women in top management."""
    return leadership.rank_sector_leaders(
        read_statements(spark, data_dir, ["management_pct"]), top
    )


def board_quota_compliance(
    spark: SparkSession,
    data_dir: str,
    sectors: Sectors = (),
    quota: float = leadership.BOARD_QUOTA_PCT,
) -> DataFrame:
    """Count companies that meet the board quota and compare their top management with the rest."""
    statements = read_statements(spark, data_dir, _LEADERSHIP_METRICS, sectors)
    return leadership.board_quota_compliance(statements, quota)


def pay_disclosure_rate(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Compute the share of companies without a valid pay value, overall and by sector."""
    return pay.compute_pay_disclosure_rate(
        read_statements(spark, data_dir, ["pay_pct"], sectors)
    )


def pay_gap_direction(
    spark: SparkSession,
    data_dir: str,
    sectors: Sectors = (),
    parity: float = pay.PARITY_PCT,
) -> DataFrame:
    """Count the statements in which women's pay is below, equal to and above men's."""
    return pay.compute_pay_gap_direction(
        read_statements(spark, data_dir, ["pay_pct"], sectors), parity
    )


def pay_range(spark: SparkSession, data_dir: str, sectors: Sectors = ()) -> DataFrame:
    """Return the minimum and maximum pay percentage in each sector."""
    return pay.compute_pay_range(read_statements(spark, data_dir, ["pay_pct"], sectors))


def metric_correlations(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Compute pairwise correlations of metrics such as board share, management share and pay."""
    correlations = compute_pairwise_correlations(
        read_statements(spark, data_dir, METRICS, sectors), METRICS
    )
    return correlations.toDF("metric_a", "metric_b", "statements", "correlation")


def approx_metric_quartiles(
    spark: SparkSession, data_dir: str, sectors: Sectors = ()
) -> DataFrame:
    """Estimate the quartiles of every metric by sector, as benchmarks robust to outliers."""
    statements = read_statements(spark, data_dir, METRICS, sectors)
    quartiles = compute_approx_quantiles(statements, ["sector"], METRICS)
    return quartiles.withColumnsRenamed({"column": "metric", "rows": "statements"})


def enrolment_by_field(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count the women and men enrolled in each field of study."""
    return education.enrolment_by_field(read_table(spark, data_dir, "enrolments"), year)


def enrolment_trend(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Compute the year-over-year trend in women's enrolment, optionally filtered by `fields`."""
    enrolments = filter_by_values(
        read_table(spark, data_dir, "enrolments"), "field", fields
    )
    return education.enrolment_trend(enrolments)


def degree_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's share of each field between first and higher degrees."""
    return education.degree_level_share(read_table(spark, data_dir, "enrolments"))


def institution_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's share at each institution with the national share."""
    return education.institution_share_gap(read_table(spark, data_dir, "enrolments"))


def field_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure gender segregation across fields of study."""
    return education.field_segregation(read_table(spark, data_dir, "enrolments"))


def labour_gap_table(
    spark: SparkSession, data_dir: str, areas: Sequence[str] = ()
) -> DataFrame:
    """Tabulate the four labour gaps by year, optionally filtered by `areas`."""
    gap_table = labour.labour_gap_table(read_table(spark, data_dir, "indicators"))
    return filter_by_values(gap_table, "geo", areas)


def labour_gap_benchmark(
    spark: SparkSession, data_dir: str, benchmark_geo: str = labour.ALL_AREAS
) -> DataFrame:
    """Compare each area's labour gaps with a benchmark, by default the all-areas aggregate."""
    return labour.benchmark_labour_gaps(
        read_table(spark, data_dir, "indicators"), benchmark_geo
    )


def labour_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by absolute labour gap, smallest first."""
    return labour.rank_labour_gaps(read_table(spark, data_dir, "indicators"))


def labour_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direction and slope of the gap trend for each series."""
    return labour.labour_gap_trend(read_table(spark, data_dir, "indicators"))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing years within each series so that areas can be compared by year."""
    return labour.series_gap_fill(read_table(spark, data_dir, "indicators"))


def career_funnel(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Compute women's share at each career stage, university to board, by focus sector."""
    return headline.compute_career_funnel(
        read_statements(spark, data_dir, (*_HEADCOUNT_METRICS, *_LEADERSHIP_METRICS)),
        read_table(spark, data_dir, "enrolments"),
        read_table(spark, data_dir, "sector_fields"),
        year,
    )


def gender_report_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Write the headline metrics as one CSV table per section and return the written rows."""
    sections = headline.build_report_sections(
        read_statements(spark, data_dir, headline.HEADLINE_METRICS),
        read_table(spark, data_dir, "enrolments"),
        read_table(spark, data_dir, "indicators"),
        read_table(spark, data_dir, "sector_fields"),
        year,
    )
    store = TableStore(spark, out_dir, "csv")
    write_tasks = [
        partial(store.write, name, section) for name, section in sections.items()
    ]
    return union_with_source_label(
        dict(zip(sections, run_in_parallel(spark, *write_tasks))), "section"
    )
