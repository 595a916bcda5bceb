"""Tests for key discovery, functional dependency discovery and lossless decomposition."""

import random
from collections import Counter, defaultdict

import pytest

from gapmart.operators import dependencies, normal_forms
from gapmart.plans.design import normal_form_design
from gapmart.session import ROWS_PER_TASK_SETTING
from tests.helpers import LARGE_DATA_SETTINGS, make_df, collect_sorted_rows, settings

DESCRIPTIVE_COLUMNS = ["course", "field", "faculty", "term"]


@pytest.fixture(scope="module")
def courses(spark):
    """Return rows where course determines field and field determines faculty, with three injected errors."""
    rng = random.Random(0)
    rows = [
        [
            f"C{course}",
            f"F{course % 12}",
            f"G{course % 4}",
            term,
            rng.randrange(1000),
            None,
        ]
        for course in range(48)
        for term in range(8)
    ]
    rows[0][1], rows[9][1], rows[20][0] = "typo", None, None
    schema = "id int, course string, field string, faculty string, term int, size int, note string"
    return make_df(spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)])


def test_discovers_known_dependencies_with_exception_counts(courses):
    result = dependencies.discover_dependencies(courses)
    assert (result.rows, result.keys) == (384, ["id"])
    assert [
        (fd.determinant, fd.dependent, fd.exceptions) for fd in result.dependencies
    ] == [
        (("course",), "field", 2),
        (("course",), "faculty", 0),
        (("field",), "faculty", 0),
    ]
    lookups = normal_forms.choose_lookup_tables(result.dependencies)
    assert list(lookups.items()) == [
        (("course",), ["field"]),
        (("field",), ["faculty"]),
    ]


def test_discovers_and_splits_skewed_rare_and_composite_dependencies(spark):
    rng, rows = random.Random(1), []
    for row_id in range(3000):
        course = rng.randrange(100)
        term = rng.randrange(6)
        ticket = row_id if row_id >= 24 else row_id // 2
        level = "first" if course < 90 else "second"
        rows.append(
            (
                row_id,
                course,
                level,
                term,
                (7 * course + 3 * term) % 5,
                ticket,
                ticket % 97,
            )
        )
    schema = (
        "id int, course int, level string, term int, room int, ticket int, desk int"
    )
    df = make_df(spark, schema, rows)

    fds = dependencies.discover_dependencies(df).dependencies
    assert {(fd.determinant, fd.dependent, fd.exceptions) for fd in fds} == {
        (("course",), "level", 0),
        (("ticket",), "desk", 0),
        (("course", "term"), "room", 0),
    }
    lookups = normal_forms.choose_lookup_tables(fds)
    tables = normal_forms.split(df, "id", lookups)
    assert tables["by_course_and_term"].columns == ["course", "term", "room"]
    assert (
        normal_forms.count_mismatched_rows(
            df, normal_forms.denormalize(tables, "id", lookups)
        )
        == 0
    )


@pytest.mark.parametrize("mistakes, expected", [(39, [390]), (41, [])])
def test_exception_tolerance_counts_all_rows_of_consistent_hot_key(
    spark, mistakes, expected
):
    # The typos are synthetic. The tolerance for this dataset is 399 exceptions.
    rows = [("hot", "usual", seat) for seat in range(8000)] + [
        (
            f"C{course}",
            f"typo {course} {seat}" if seat < mistakes else f"F{course}",
            seat,
        )
        for course in range(10)
        for seat in range(200)
    ]
    result = dependencies.discover_dependencies(
        make_df(spark, "course string, field string, seat int", rows)
    )
    assert [
        fd.exceptions
        for fd in result.dependencies
        if (fd.determinant, fd.dependent) == (("course",), "field")
    ] == expected


def test_discovery_does_not_stage_or_join_rows_per_determinant(spark, monkeypatch):
    staged_counts, joined_counts = [], []
    original_stage = dependencies.stage
    original_lookup = dependencies.balanced_lookup

    def stage_spy(df):
        staged_counts.append(df.count())
        return original_stage(df)

    def lookup_spy(df, *args):
        joined_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(dependencies, "stage", stage_spy)
    monkeypatch.setattr(dependencies, "balanced_lookup", lookup_spy)
    rows = [(row_id, row_id % 50, row_id % 5, row_id // 50) for row_id in range(2000)]
    result = dependencies.discover_dependencies(
        make_df(spark, "id int, course int, field int, term int", rows)
    )
    assert [(*fd.determinant, fd.dependent) for fd in result.dependencies] == [
        ("course", "field")
    ]
    assert staged_counts == [2000] and not joined_counts


@pytest.mark.parametrize(
    "sizes", [{}, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "500"}]
)
def test_counts_are_exact_for_high_cardinality_and_skewed_determinants(spark, sizes):
    rng, rows = random.Random(2), []
    for i in range(3000):
        filing = -1 if i % 3 == 0 else i // 3
        seat = rng.randrange(40)
        year = 99 if i % 500 == 1 else filing % 7
        rows.append((37 * i - 2000, filing, year, seat, (filing + seat) % 11, i % 97))
    df = make_df(
        spark, "id int, filing int, year int, seat int, room int, size int", rows
    )
    with settings(spark, sizes):
        result = dependencies.discover_dependencies(df)
        lookups = {("filing",): ["year"]}
        tables = normal_forms.split(df, "id", lookups)
        assert tables["by_filing_exceptions"].count() == 6
        assert normal_forms.lost_rows(df, tables, "id", lookups) == 0
    assert result.keys == ["id"]
    fds = {(fd.determinant, fd.dependent): fd for fd in result.dependencies}
    assert {(("filing",), "year"), (("filing", "seat"), "room")} <= set(fds)
    for (determinant, dependent), fd in fds.items():
        groups = defaultdict(Counter)
        for record in (dict(zip(df.columns, row)) for row in rows):
            groups[tuple(map(record.get, determinant))][record[dependent]] += 1
        exceptions = sum(
            group.total() - max(group.values()) for group in groups.values()
        )
        assert (fd.values, fd.exceptions) == (len(groups), exceptions)


def test_lost_rows_detects_changes_in_non_join_columns(courses):
    lookups = {("course",): ["field"]}
    tables = normal_forms.split(courses, "id", lookups)
    tables["rows"] = tables["rows"].replace(7, 8, "term")
    assert normal_forms.lost_rows(courses, tables, "id", lookups) == 2 * 48


def test_natural_key_excludes_functionally_dependent_columns(courses):
    assert dependencies.natural_key(courses, DESCRIPTIVE_COLUMNS) == ["course", "term"]


def test_mutually_dependent_columns_produce_single_lookup_table():
    fds = [
        dependencies.FunctionalDependency(("name",), "code", values=12, exceptions=0),
        dependencies.FunctionalDependency(("code",), "name", values=10, exceptions=2),
    ]
    assert normal_forms.choose_lookup_tables(fds) == {("code",): ["name"]}


def test_split_is_lossless_only_with_all_exception_rows(courses):
    lookups = {("course",): ["field"], ("field",): ["faculty"]}
    tables = normal_forms.split(courses, "id", lookups)
    assert tables["rows"].columns == ["id", "course", "term", "size", "note"]
    assert collect_sorted_rows(tables["by_course_exceptions"]) == [
        (0, "typo"),
        (9, None),
        (20, "F2"),
    ]
    denormalized_df = normal_forms.denormalize(tables, "id", lookups)
    assert collect_sorted_rows(
        denormalized_df, *courses.columns
    ) == collect_sorted_rows(courses)

    tables["by_course_exceptions"] = tables["by_course_exceptions"].filter("id <> 20")
    assert (
        normal_forms.count_mismatched_rows(
            courses, normal_forms.denormalize(tables, "id", lookups)
        )
        == 2
    )


def test_sample_enrolments_normalize_into_courses_and_institutions(spark, sample_data):
    design_df = normal_form_design(spark, str(sample_data / "sf0.001"))
    fds = collect_sorted_rows(
        design_df.filter("kind = 'dependency'"), "subject", "columns"
    )
    assert {("course_code", "field"), ("institution_code", "institution")} <= set(fds)
    (base_table,) = design_df.filter("subject = 'enrolments_rows'").collect()
    assert {"course_code", "sex", "students", "filed_at"} <= set(
        base_table.columns.split(", ")
    )
    assert collect_sorted_rows(
        design_df.filter("kind = 'join_back'"), "exceptions"
    ) == [(0,), (0,)]


def test_decomposition_is_lossless_for_edge_case_and_empty_extracts(
    spark, odd_data, empty_data
):
    for data_dir in (odd_data, empty_data):
        design_df = normal_form_design(spark, data_dir)
        assert collect_sorted_rows(
            design_df.filter("kind = 'join_back'"), "exceptions"
        ) == [(0,), (0,)]
