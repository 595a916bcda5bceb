"""Reports that combine several extracts: the career funnel and the annual report sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, try_divide, when

from gapmart.functions.flags import accepted_value
from gapmart.functions.numbers import safe_share
from gapmart.operators.columns import require_columns
from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.reshape import explode_structs, make_struct
from gapmart.operators.staging import checkpoint
from gapmart.stars import BASE_YEAR
from gapmart.stars.enrolments import get_national_totals, sum_students_by_sex

HEADLINE_METRICS = ("women", "men", "board_pct", "management_pct", "pay_pct")
CAREER_STAGES = ("university", "workforce", "management", "board")


def compute_career_funnel(
    statements: DataFrame,
    enrolments: DataFrame,
    sector_fields: DataFrame,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Compute women's percentage per focus sector and career stage, and the change between stages.

    `sector_fields` maps each focus sector to its related fields of study.
    """
    students = sum_students_by_sex(
        _get_national_totals_for_year(enrolments, year), ["field"]
    )
    university_shares = (
        sector_fields.distinct()
        .join(students, "field", "left")
        .groupBy("sector")
        .agg(_women_pct(col("women"), col("men")).alias("university"))
    )
    has_both_counts = isnotnull("women") & isnotnull("men")
    women, men = (when(has_both_counts, col(sex)) for sex in ("women", "men"))
    by_sector = _filter_focus_sectors(statements, sector_fields).groupBy("sector")
    employment_shares = by_sector.agg(
        _women_pct(women, men).alias("workforce"),
        avg("management_pct").alias("management"),
        avg("board_pct").alias("board"),
    )

    stages = []
    previous_share = lit(None).cast("double")
    for stage_no, stage in enumerate(CAREER_STAGES, start=1):
        share = col(stage)
        change = share - previous_share
        stages.append(
            make_struct(stage_no=stage_no, stage=stage, women_pct=share, change=change)
        )
        previous_share = share
    return university_shares.join(employment_shares, "sector", "left").select(
        "sector", explode_structs(stages)
    )


def build_report_sections(
    statements: DataFrame,
    enrolments: DataFrame,
    indicators: DataFrame,
    sector_fields: DataFrame,
    year: int = BASE_YEAR,
) -> dict[str, DataFrame]:
    """Build one DataFrame per section with `label`, `value` and `basis` (the sample size).

    Each extract is scanned only once, however many sections use it.
    """
    statement_aggs = checkpoint(
        _filter_focus_sectors(statements, sector_fields)
        .groupBy("sector", "region")
        .agg(*[_sum_and_count(metric) for metric in HEADLINE_METRICS])
    )
    student_aggs = checkpoint(
        _get_national_totals_for_year(enrolments, year)
        .groupBy("field", "sex_code")
        .agg(_sum_and_count("students"))
    )
    year_col = f"y{year}"
    gaps = require_columns(indicators, [year_col], "indicators").select(
        "line_no",
        col("series_key").alias("label"),
        accepted_value(col(year_col)).alias("value"),
    )
    latest_gaps = get_latest_rows(gaps, ["label"], ["line_no"]).dropna(subset="value")
    return {
        "women": _build_section(statement_aggs, "sector", "women"),
        "men": _build_section(statement_aggs, "sector", "men"),
        "board_pct": _build_section(statement_aggs, "region", "board_pct", mean=True),
        "management_pct": _build_section(
            statement_aggs, "region", "management_pct", mean=True
        ),
        "pay_pct": _build_section(statement_aggs, "sector", "pay_pct", mean=True),
        "students_f": _build_section(
            student_aggs.filter(col("sex_code") == "F"), "field", "students"
        ),
        "students_m": _build_section(
            student_aggs.filter(col("sex_code") == "M"), "field", "students"
        ),
        "labour_gap": latest_gaps.select(
            "label", "value", lit(1).cast("bigint").alias("basis")
        ),
    }


def _filter_focus_sectors(statements: DataFrame, sector_fields: DataFrame) -> DataFrame:
    return statements.join(sector_fields, "sector", "left_semi")


def _get_national_totals_for_year(enrolments: DataFrame, year: int) -> DataFrame:
    return get_national_totals(
        enrolments.filter(col("academic_year").startswith(f"{year:04d}"))
    )


def _women_pct(women: Column, men: Column) -> Column:
    return 100 * safe_share(F.sum(women), F.sum(men))


def _sum_and_count(column: str) -> Column:
    return make_struct(total=F.sum(column), basis=count(column)).alias(column)


def _build_section(
    partial_aggs: DataFrame, label_col: str, metric: str, mean: bool = False
) -> DataFrame:
    total = F.sum(f"{metric}.total")
    value_count = F.sum(f"{metric}.basis")
    value = try_divide(total, value_count) if mean else total.cast("double")
    grouped = partial_aggs.groupBy(col(label_col).alias("label"))
    return grouped.agg(value.alias("value"), value_count.alias("basis")).filter(
        col("basis") > 0
    )
