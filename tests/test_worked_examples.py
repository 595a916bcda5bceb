"""Tests with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

import pytest

from gapmart.plans import audits, deliveries, disclosure_star, reports
from gapmart.sources.store import TableStore
from tests.helpers import collect_sorted_rows, write_inputs

NATIONAL_TOTAL_LABEL = "TOTALE ATENEI"


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [{**constants, **dict(zip(columns.split(), row))} for row in rows]


def test_label_variants_normalize_case_and_whitespace_in_any_script(spark, tmp_path):
    labels = [
        "Энергия",
        "Энергия",
        "ЭНЕРГИЯ ",
        "東京 1",
        "東京 1",
        "大阪 1",
        "Café",
        "Café",
        "Cafà",
    ]
    data_dir = write_inputs(tmp_path, disclosures=table("sector", *zip(labels)))
    assert collect_sorted_rows(audits.label_variants(spark, data_dir)) == [
        ("disclosures", "sector", "ЭНЕРГИЯ ", 1, "Энергия", 2)
    ]


@pytest.mark.parametrize("exponent", ["e200", "e-200"])
def test_correlations_are_numerically_stable_at_extreme_magnitudes(
    spark, tmp_path, exponent
):
    rows = [(f"{n}{exponent}", str(n)) for n in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path, disclosures=table("men women", *rows, ("1e308", None))
    )
    assert collect_sorted_rows(
        reports.metric_correlations(spark, data_dir).dropna()
    ) == [("men", "women", 3, pytest.approx(1))]


def test_import_stores_missing_year_cell_as_null(spark, tmp_path):
    lines = table(
        "line_text", ("key\t2019\t2020",), ("A,B\t\t4",), file_name="series.tsv"
    )
    data_dir = write_inputs(tmp_path, indicator_lines=lines)
    deliveries.import_deliveries(spark, data_dir, tmp_path / "out")
    indicators_df = TableStore(spark, tmp_path / "out").read("indicators")
    assert collect_sorted_rows(indicators_df, "y2019", "y2020") == [(None, "4")]


def test_star_join_fans_out_metrics_to_companies_with_same_name(spark, tmp_path):
    statements = table(
        "company sector women men", ("A", "X", "1", "2"), ("A", "Y", "10", "20")
    )
    data_dir = write_inputs(tmp_path, disclosures=statements)
    result_df = disclosure_star.star_headcount_check(spark, data_dir)
    assert collect_sorted_rows(result_df) == [
        ("X", 1, 2, 1, 11, 22),
        ("Y", 10, 20, 1, 11, 22),
    ]


def test_national_totals_are_reconciled_against_institution_rows(spark, tmp_path):
    enrolments = table(
        "institution course_code students",
        *[
            (NATIONAL_TOTAL_LABEL, "agrees", 5),
            ("U1", "agrees", 2),
            ("U2", "agrees", 3),
        ],
        *[
            (NATIONAL_TOTAL_LABEL, "differs", 5),
            ("U1", "differs", 4),
            (NATIONAL_TOTAL_LABEL, "lone", 1),
            ("U1", "unlisted", 2),
        ],
        academic_year="2020/2021",
        sex="f ",
    )
    discrepancies_df = audits.totals_reconciliation(
        spark, write_inputs(tmp_path, enrolments=enrolments)
    )
    assert collect_sorted_rows(discrepancies_df) == [
        (2020, "differs", "F", 5, 4, 1, "mismatch"),
        (2020, "lone", "F", 1, None, 1, "no_detail"),
        (2020, "unlisted", "F", None, 2, -2, "no_total"),
    ]


def test_degree_level_share_uses_first_degree_as_baseline(spark, tmp_path):
    rows = [
        ("first", "F", 3),
        ("first", "M", 1),
        ("doctoral", "F", 1),
        ("doctoral", "M", 3),
    ]
    enrolments = table(
        "degree_level sex students",
        *rows,
        institution=NATIONAL_TOTAL_LABEL,
        academic_year="2020",
        field="Law",
    )
    data_dir = write_inputs(tmp_path, enrolments=enrolments)
    assert collect_sorted_rows(reports.degree_level_share(spark, data_dir)) == [
        ("Law", 2020, "doctoral", 1, 3, 0.25, -0.5),
        ("Law", 2020, "first", 3, 1, 0.75, 0.0),
    ]


def test_field_segregation_computes_dissimilarity_index(spark, tmp_path):
    rows = [
        ("Law", "F", 30),
        ("Physics", "F", 10),
        ("Law", "M", 1),
        ("Physics", "M", 3),
    ]
    enrolments = table(
        "field sex students", *rows, institution="U1", academic_year="2020"
    )
    result_df = reports.field_segregation(
        spark, write_inputs(tmp_path, enrolments=enrolments)
    )
    assert collect_sorted_rows(result_df) == [("U1", 2020, 2, 4, 40, 0.5)]


def test_value_equal_to_upper_iqr_fence_is_not_an_outlier(spark, tmp_path):
    # For these 21 values Q1 = 6 and Q3 = 16, so the upper fence (Q3 + 3 * IQR) is 46.
    statements = table(
        "men", *[(str(value),) for value in [*range(1, 20), 46, 47]], sector="X"
    )
    outliers_df = audits.metric_outliers(
        spark, write_inputs(tmp_path, disclosures=statements)
    )
    assert collect_sorted_rows(outliers_df) == [(21, "men", "X", 47, 6, 16)]


def test_cube_distinguishes_null_region_from_subtotal(spark, tmp_path):
    rows = [("North", "1", "40"), (None, "2", "20")]
    statements = table("region women board_pct", *rows, company="A", sector="X")
    data_dir = write_inputs(tmp_path, disclosures=statements)
    assert collect_sorted_rows(reports.workforce_cube(spark, data_dir)) == [
        ("all", None, None, 2, 1, 3, None, 30, None),
        ("region", None, "North", 1, 1, 1, None, 40, None),
        ("region", None, None, 1, 1, 2, None, 20, None),
        ("sector", "X", None, 2, 1, 3, None, 30, None),
        ("sector_region", "X", "North", 1, 1, 1, None, 40, None),
        ("sector_region", "X", None, 1, 1, 2, None, 20, None),
    ]
