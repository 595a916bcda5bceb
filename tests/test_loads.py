"""Tests for load job side effects: quarantine, idempotency, recovery and partial builds."""

import shutil
from datetime import datetime

import pytest

from gapmart.catalog import get_all_jobs
from gapmart.errors import MissingInputError, RejectedRowsError
from gapmart.plans import (
    audits,
    disclosure_star,
    enrolment_star,
    indicator_star,
    warehouse,
)
from gapmart.plans.steps import BuildStep, write_tables
from gapmart.sources.store import TableStore
from tests.helpers import (
    assert_matches_specification,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

JOBS = get_all_jobs()


@pytest.mark.parametrize(
    "job",
    [
        "disclosure_star_load",
        "enrolment_fact",
        "enrolment_row_fact",
        "enrolment_star_load",
        "indicator_clean",
        "indicator_star_load",
        "observation_revision_merge",
        "warehouse_build",
        "year_dimension",
    ],
)
def test_strict_load_fails_before_writing_tables(spark, odd_data, tmp_path, job):
    with pytest.raises(RejectedRowsError):
        JOBS[job](spark, odd_data, tmp_path, strict=True)
    assert all(path.name.startswith("quarantine_") for path in tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [
        "csv_export_round_trip",
        "enrolment_star_load",
        "gender_report_publish",
        "observation_revision_merge",
    ],
)
def test_rerun_is_idempotent(spark, odd_data, tmp_path, job):
    JOBS[job](spark, odd_data, tmp_path)
    assert_matches_specification(JOBS[job](spark, odd_data, tmp_path), job, odd_data)


@pytest.mark.parametrize("job", ["company_dimension_merge", "year_dimension_extend"])
def test_dimension_merge_is_idempotent(spark, odd_data, tmp_path, job):
    first_df, second_df = (JOBS[job](spark, odd_data, tmp_path) for _ in range(2))
    assert first_df.filter("is_new").count() > 0
    assert second_df.filter("is_new").count() == 0
    assert collect_sorted_rows(second_df.drop("is_new")) == collect_sorted_rows(
        first_df.drop("is_new")
    )


def test_late_arriving_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    def merge_revisions(*revisions: tuple) -> list[tuple]:
        rows = [
            {
                "revision_id": day,
                "series_key": "K",
                "year_value": year,
                "cell": cell,
                "published_at": datetime(2026, 1, day),
            }
            for day, year, cell in revisions
        ]
        data_dir = write_inputs(
            tmp_path / f"day{revisions[0][0]}",
            indicators=[{"series_key": "K", "y2023": "1 ", "y2024": "2 "}],
            indicator_revisions=rows,
        )
        merged_df = indicator_star.observation_revision_merge(
            spark, data_dir, tmp_path / "out"
        )
        return collect_sorted_rows(merged_df.filter("year >= 2023").drop("series_key"))

    merge_revisions((5, 2024, "3 b"), (6, 2025, "4"))
    assert merge_revisions((1, 2024, "9"), (7, 2025, ":")) == [
        (2023, 1.0, None, "kept"),
        (2024, 3.0, 5, "updated"),
        (2025, None, 7, "inserted"),
    ]


def test_resume_skips_committed_tables_and_rebuilds_uncommitted_tables(
    spark, odd_data, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.write("year", make_df(spark, "year_id long, year int", [(77, 2019)]))
    uncommitted_df = make_df(spark, "field_id long, field string", [(99, "Steel")])
    uncommitted_df.write.parquet(str(tmp_path / "field" / "v000001"))

    fact_rows = collect_sorted_rows(
        enrolment_star.enrolment_star_resume(spark, odd_data, tmp_path)
    )
    assert {row[1] for row in fact_rows} == {77, None}
    assert not {row[3] for row in fact_rows} & {99, None}
    assert store.superseded("year") == []

    files_before = set(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(
            enrolment_star.enrolment_star_resume(spark, odd_data, tmp_path)
        )
        == fact_rows
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_resume_rebuilds_missing_year_dimension(spark, odd_data, tmp_path):
    shutil.copy(f"{odd_data}/enrolments.parquet", tmp_path)
    fact_df = enrolment_star.enrolment_star_resume(spark, tmp_path)
    years = collect_sorted_rows(fact_df.select("year_id", "year").distinct())
    assert years == [(1, 2019), (2, 999), (3, 2018), (4, 2021), (5, 2022)]


def test_metric_fact_uses_year_key_from_stored_dimension(spark, odd_data, tmp_path):
    store = TableStore(spark, tmp_path)
    years_df = store.write(
        "year", make_df(spark, "year_id long, year int", [(3, 2018), (8, 2019)])
    )
    fact_df = disclosure_star.metric_fact(spark, odd_data, tmp_path)
    assert collect_sorted_rows(fact_df.select("year_id").distinct()) == [(8,)]

    TableStore(spark, tmp_path / "other").write("year", years_df.filter("false"))
    with pytest.raises(MissingInputError):
        disclosure_star.metric_fact(spark, odd_data, tmp_path / "other")


def test_disclosure_load_preserves_existing_year_dimension(spark, odd_data, tmp_path):
    store = TableStore(spark, tmp_path)
    enrolment_star.enrolment_star_load(spark, odd_data, tmp_path)
    years = collect_sorted_rows(store.read("year"))
    fact_df = disclosure_star.disclosure_star_load(spark, odd_data, tmp_path)
    assert len(years) > 1 and collect_sorted_rows(store.read("year")) == years
    assert_matches_specification(fact_df, "disclosure_star_load", odd_data)


def test_unmapped_keys_warn_without_failing(spark, odd_data, caplog):
    fact_df = enrolment_star.enrolment_fact(spark, odd_data)
    assert (
        f"{fact_df.filter('field_id IS NULL').count()} rows have an unmapped field_id"
        in caplog.text
    )
    audits.unmapped_keys(spark, odd_data)
    assert "have a company that the stored dimension lacks" in caplog.text


def test_each_checked_statement_is_written_to_exactly_one_partition(
    spark, odd_data, tmp_path
):
    failures_df = audits.disclosure_rule_checks(spark, odd_data, tmp_path)
    table_path = TableStore(spark, tmp_path).location("checked_statements")
    passed, quarantined = (
        collect_sorted_rows(
            spark.read.parquet(f"{table_path}/outcome={outcome}"), "line_no"
        )
        for outcome in ("passed", "quarantined")
    )
    expected = run_sql(
        "SELECT * FROM disclosures ANTI JOIN blocklist USING (company)", odd_data
    )
    assert sorted(passed + quarantined) == sorted(zip(expected["line_no"].to_pylist()))
    assert quarantined == collect_sorted_rows(failures_df.select("line_no").distinct())


def test_warehouse_builds_by_target_and_is_queryable_with_sql(
    spark, odd_data, tmp_path
):
    def build_target(target: str) -> dict[str, int]:
        return dict(
            warehouse.warehouse_build(
                spark, odd_data, tmp_path, target, "mart"
            ).collect()
        )

    spark.sql("CREATE DATABASE mart")
    with pytest.raises(MissingInputError, match="year"):
        build_target("indicators")
    with pytest.raises(ValueError):
        build_target("everything")
    assert list(build_target("year")) == ["year"]
    row_counts = build_target("indicators")
    assert build_target("observation_fact") == {
        "observation_fact": row_counts["observation_fact"]
    }

    assert {
        table: spark.table(f"mart.{table}").count() for table in row_counts
    } == row_counts
    years_df = spark.sql(
        "SELECT DISTINCT fact.year, year.year AS member "
        "FROM mart.observation_fact AS fact JOIN mart.year USING (year_id)"
    )
    assert collect_sorted_rows(years_df) == [
        (year, year) for year in (2018, 2019, 2021, 2022)
    ]


def test_table_is_not_built_from_stale_version_of_failed_dependency(spark, tmp_path):
    def fail():
        raise OSError("stopped for the test")

    store = TableStore(spark, tmp_path)
    store.write("dimension", spark.range(1))
    with pytest.raises(OSError):
        write_tables(
            store,
            {
                "fact": BuildStep(lambda df: df, ("dimension",)),
                "dimension": BuildStep(fail),
            },
        )
    assert not store.has("fact")


def test_missing_input_fails_build_before_writing(spark, tmp_path):
    for job in (warehouse.warehouse_build, indicator_star.indicator_star_load):
        with pytest.raises(MissingInputError):
            job(spark, tmp_path / "nothing", tmp_path / "out")
    assert not (tmp_path / "out").exists()
