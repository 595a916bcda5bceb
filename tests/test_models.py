"""Tests that evaluate models on holdout data or against an exact solution."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from gapmart.models import forecast, pay
from gapmart.plans.inputs import read_statements
from gapmart.sources.tables import read_table
from tests.helpers import make_df, collect_sorted_rows, write_inputs


@pytest.fixture
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "model, low, high", [(pay.impute_pay, 50, 150), (pay.disclosure_propensity, 0, 1)]
)
class TestPayModels:
    def test_holdout_pay_does_not_leak_into_predictions(
        self, spark, odd_data, model, low, high
    ):
        statements_df = read_statements(spark, odd_data).withColumn(
            "pay_pct", col("pay_pct") + 60
        )
        altered_pay = when(col("line_no") % 5 == 0, 149.0).otherwise(col("pay_pct"))
        before, after = (
            np.array([row[-1] for row in collect_sorted_rows(model(df))])
            for df in (statements_df, statements_df.withColumn("pay_pct", altered_pay))
        )
        assert len(before) == statements_df.count()
        assert low <= before.min() < before.max() <= high
        assert after == pytest.approx(before, abs=1e-6)

    @pytest.mark.parametrize(
        "cells", [[], [None, "N.R."], ["90", "90"], ["90", "70", None]]
    )
    def test_handles_empty_and_minimal_input(
        self, spark, tmp_path, model, low, high, cells
    ):
        data_dir = write_inputs(
            tmp_path, disclosures=[{"pay_pct": cell} for cell in cells]
        )
        rows = collect_sorted_rows(model(read_statements(spark, data_dir)))
        assert len(rows) == len(cells) and all(low <= row[-1] <= high for row in rows)


def compute_clustering_metrics(pdf: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of rows assigned to their nearest centroid and the unexplained variance ratio."""
    points = pdf[["workforce_pct", "management_pct", "board_pct"]]
    centroids = points.groupby(pdf.segment).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(pdf)), centroids.index.get_indexer(pdf.segment)
    ]
    total_ss = ((points - points.mean()) ** 2).values.sum()
    return (
        assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9
    ).mean(), assigned_sq_distances.sum() / total_ss


def fit_reference_shares(pdf: pd.DataFrame) -> np.ndarray:
    design_matrix = pd.get_dummies(pdf[["institution", "course_code"]]).to_numpy(float)
    sqrt_weights = np.sqrt(pdf.students.to_numpy(float))
    coefficients = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None],
        pdf.women_share * sqrt_weights,
        rcond=None,
    )[0]
    return design_matrix @ coefficients


def assert_effects_are_optimal(pdf: pd.DataFrame) -> None:
    assert np.abs(fit_reference_shares(pdf) - pdf.fitted_share).max() <= 0.001
    assert np.allclose(pdf.institution_effect + pdf.course_effect, pdf.fitted_share)
    assert np.average(pdf.institution_effect, weights=pdf.students) == pytest.approx(
        0, abs=1e-6
    )
    assert pdf.groupby("institution").institution_effect.nunique().max() == 1
    assert pdf.groupby("course_code").course_effect.nunique().max() == 1


def write_weakly_connected_enrolments(data_dir: Path) -> str:
    """Write a chain of institutions linked by low-enrolment courses, plus one isolated institution."""
    rng = random.Random(0)
    edges = [
        (n, n + offset, size)
        for n in range(6)
        for offset, size in [(0, 9000), (1, 40), (2, 1)]
    ]
    rows = [
        {
            "institution": f"U{institution}",
            "course_code": f"C{course}",
            "sex": sex,
            "students": students,
        }
        for institution, course, size in [*edges, (99, 99, 10)]
        for sex, students in [("F", rng.randint(0, size)), ("M", rng.randint(1, size))]
    ]
    return write_inputs(data_dir, enrolments=rows)


def test_holdout_years_do_not_leak_into_forecasts(spark, odd_data):
    indicators_df = read_table(spark, odd_data, "indicators")
    altered_df = indicators_df.withColumns(
        {f"y{year}": lit("999") for year in (2022, 2023, 2024)}
    )
    before, after = (
        collect_sorted_rows(forecast.forecast_labour_gap(df).drop("actual"))
        for df in (indicators_df, altered_df)
    )
    assert before == after and np.isfinite([row[-1] for row in before]).all()


def test_backtest_discounts_older_observations_after_trend_change(spark):
    train_rows = [("S", year, float(abs(year - 2013))) for year in range(2009, 2022)]
    holdout_rows = [("S", year, -99.0) for year in (2022, 2023, 2024)]
    series_df = make_df(
        spark, "series_key string, year int, value double", train_rows + holdout_rows
    )
    assert forecast.tune_by_backtest(series_df, 2021, 3) == (0.7, 0.1)
