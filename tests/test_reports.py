"""Tests for reports and their options against hand-computed results. All data is synthetic."""

import pytest

from gapmart.plans import reports
from gapmart.stars.enrolments import NATIONAL_TOTAL
from tests.helpers import collect_sorted_rows, write_inputs


def table(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        disclosures=table(
            "company sector region men women management_pct board_pct pay_pct",
            [
                ("Alfa", "Software", "North", "60", "40", "20", "40", "90"),
                ("Beta", "Software", "North", "80", "20", "10", "N.R.", "95"),
                ("Gamma", "Software", "South", "n.d.", "500", "30", "30", "N.R."),
                ("Blocked", "Software", "South", "1", "1", "99", "99", "99"),
                (None, "Steel", None, "10", None, None, None, "100"),
            ],
        ),
        enrolments=table(
            "academic_year institution field sex students",
            [
                ("2019/2020", NATIONAL_TOTAL, "Computing", "F", 25),
                ("2019/2020", NATIONAL_TOTAL, "Computing", "m ", 75),
                ("2019/2020", "Some University", "Computing", "F", 1000),
                ("2020/2021", NATIONAL_TOTAL, "Computing", "F", 30),
                ("2022/2023", NATIONAL_TOTAL, "Computing", "M", 10),
                ("2020/2021", NATIONAL_TOTAL, "Teaching", "F", 9),
            ],
        ),
        indicators=table(
            "series_key y2018 y2019 y2022",
            [
                ("A,EMP,Y,P,XA", "99", "99", "99"),
                ("A,EMP,Y,P,XA", "10", "8 b", "2 d"),
                ("A,EMP,Y,P,XB", "-4", "-8", ":"),
            ],
        ),
        blocklist=[{"company": "Blocked"}],
        sector_fields=[{"sector": "Software", "field": "Computing"}],
    )


def test_career_funnel_reports_share_and_change_per_stage(spark, data_dir):
    assert collect_sorted_rows(
        reports.career_funnel(spark, data_dir).drop("sector")
    ) == [
        (1, "university", 25, None),
        (2, "workforce", 30, 5),
        (3, "management", 20, -10),
        (4, "board", 35, 15),
    ]


def test_statement_reports_can_be_filtered_by_sector(spark, data_dir):
    assert collect_sorted_rows(reports.sector_headcount(spark, data_dir)) == [
        ("Software", 560, 140, 3),
        ("Steel", None, 10, 1),
    ]
    assert collect_sorted_rows(reports.pay_range(spark, data_dir, ["Software"])) == [
        ("Software", 90, 95, 2)
    ]


def test_thresholds_are_configurable(spark, data_dir):
    regions_df = reports.regional_management_mean(spark, data_dir, min_companies=2)
    assert collect_sorted_rows(regions_df) == [("North", 15, 2, 2)]
    directions_df = reports.pay_gap_direction(spark, data_dir, parity=90)
    assert collect_sorted_rows(directions_df, "direction", "statements") == [
        ("above", 2),
        ("below", 0),
        ("equal", 1),
    ]
    assert collect_sorted_rows(reports.sector_leaders(spark, data_dir, top=1)) == [
        ("Software", 1, "Gamma", 30)
    ]


def test_year_over_year_change_is_null_after_missing_year(spark, data_dir):
    assert collect_sorted_rows(
        reports.enrolment_trend(spark, data_dir, ["Computing"]).drop("field")
    ) == [
        (2019, 25, 75, 0.25, None, None),
        (2020, 30, 0, 1.0, 5, 0.75),
        (2022, 0, 10, 0.0, None, None),
    ]


def test_enrolment_by_field_filters_by_year(spark, data_dir):
    fields_df = reports.enrolment_by_field(spark, data_dir, year=2019)
    assert collect_sorted_rows(fields_df) == [("Computing", 25, 75, 0.25)]


def test_labour_gaps_use_latest_record_and_configurable_benchmark(spark, data_dir):
    gaps_df = reports.labour_gap_table(spark, data_dir, ["XA"]).dropna(
        subset="employment_gap"
    )
    assert collect_sorted_rows(gaps_df, "year", "employment_gap") == [
        (2018, 10),
        (2019, 8),
    ]
    comparison_df = reports.labour_gap_benchmark(spark, data_dir, benchmark_geo="XB")
    assert collect_sorted_rows(comparison_df, "geo", "year", "difference") == [
        ("XA", 2018, 14),
        ("XA", 2019, 16),
    ]


def test_gaps_with_equal_absolute_value_have_same_rank(spark, data_dir):
    ranking_df = reports.labour_gap_ranking(spark, data_dir).filter("year = 2019")
    assert collect_sorted_rows(ranking_df, "geo", "gap_rank", "rank_change") == [
        ("XA", 1, -1),
        ("XB", 1, 0),
    ]


def test_interpolates_missing_years_between_flagged_values(spark, data_dir):
    interpolated_df = reports.series_gap_fill(spark, data_dir).filter(
        "origin = 'filled'"
    )
    assert collect_sorted_rows(interpolated_df, "year", "value") == [
        (2020, 6),
        (2021, 4),
    ]
