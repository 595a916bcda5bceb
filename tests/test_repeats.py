"""Tests for deduplicating rows in order of first occurrence. All data is synthetic."""

import pytest
from pyspark.sql.functions import xxhash64

from gapmart.operators import repeats
from gapmart.operators.dimensions import deduplicate_rows
from gapmart.plans.enrolment_star import distinct_enrolments
from gapmart.session import ROWS_PER_TASK_SETTING
from tests.helpers import (
    assert_matches_specification,
    make_df,
    collect_sorted_rows,
    settings,
    collect_shuffle_metrics,
    write_inputs,
)

COURSES = [{"course_code": f"C{i % 1950}"} for i in range(2000)]


@pytest.mark.parametrize("empty_rows", [0, 500], ids=["even", "hot"])
def test_full_rows_are_shuffled_and_read_once(spark, tmp_path, empty_rows):
    near_duplicate_rows = [{"field": "X"}, {"sex": "X"}, {"sex": ""}]
    rows = COURSES + near_duplicate_rows + [{}] * empty_rows
    data_dir = write_inputs(tmp_path, enrolments=rows)
    with settings(spark, {ROWS_PER_TASK_SETTING: "250"}):
        shuffles = collect_shuffle_metrics(
            spark, lambda: distinct_enrolments(spark, data_dir)
        )
    full_row_shuffles = [
        shuffle for shuffle in shuffles if "institution" in shuffle.columns
    ]
    assert 2000 < sum(shuffle.written for shuffle in full_row_shuffles) < 2300
    assert 2000 < sum(shuffle.read for shuffle in full_row_shuffles) < 2300


@pytest.mark.parametrize(
    "odd_rows",
    [
        [{}, {}, {"field": ""}, {"field": "X"}, {"sex": "X"}, {"course_code": "c7"}],
        [{"line_no": -(2**63), "course_code": "C7"}, {"line_no": 2**63 - 1}],
        [{"line_no": None}, {"line_no": None, "course_code": "C7"}],
        [{"line_no": 8, "course_code": "C7"}, {"line_no": 101, "course_code": "C100"}],
    ],
    ids=["null cells", "extreme lines", "null lines", "repeated lines"],
)
def test_edge_case_rows_are_counted_and_numbered(spark, tmp_path, odd_rows):
    data_dir = write_inputs(tmp_path, enrolments=COURSES + odd_rows)
    result_df = distinct_enrolments(spark, data_dir)
    assert_matches_specification(result_df, "distinct_enrolments", data_dir)


def test_keeps_row_sharing_line_number_with_dropped_duplicate(spark):
    rows = [*[(f"N{line}", line) for line in range(10)], ("N0", 5)]
    df = make_df(spark, "name string, line long", rows)
    expected = [(name, line, 2 if line == 0 else 1) for name, line in rows[:-1]]
    assert (
        collect_sorted_rows(deduplicate_rows(df, ["name"], "line", in_order=True))
        == expected
    )


@pytest.mark.parametrize(
    "name, value",
    [
        ("_row_hash", lambda columns, _: xxhash64(*columns) % 5000),
        ("_ROWS_FOR_ONE_HASH", 1),
    ],
    ids=["colliding hashes", "two hashes"],
)
def test_result_is_unaffected_by_hash_collisions_or_hash_count(
    spark, tmp_path, monkeypatch, name, value
):
    monkeypatch.setattr(repeats, name, value)
    data_dir = write_inputs(tmp_path, enrolments=COURSES)
    result_df = distinct_enrolments(spark, data_dir)
    assert_matches_specification(result_df, "distinct_enrolments", data_dir)
