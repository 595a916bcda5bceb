"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapmart.errors import MissingInputError
from gapmart.sources.store import TableStore
from gapmart.streaming import jobs
from tests.helpers import (
    make_arrow_table,
    assert_matches_specification,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_tables import generate_edge_case_tables

SOURCE_TABLE_BY_JOB = {
    "stream_enrolment_fact": "enrolments",
    "stream_metric_ingest": "disclosures",
    "stream_latest_headcount": "disclosures",
    "stream_observation_upsert": "indicator_revisions",
    "stream_quality_monitor": "disclosures",
}


class FileStreamSource:
    """A test input directory whose streaming source table is delivered as four Parquet files."""

    def __init__(self, data_dir, source_table: str):
        tables = generate_edge_case_tables(seed=1)
        self.data_dir = data_dir
        self.feed = source_table
        self.rows = tables.pop(source_table)
        (data_dir / f"{source_table}.parquet").mkdir(parents=True)
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
            )

    def deliver(self, *parts: int) -> None:
        for part in parts:
            part_file = self.data_dir / f"{self.feed}.parquet" / f"{part}.parquet"
            pq.write_table(make_arrow_table(self.feed, self.rows[part::4]), part_file)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_late_arriving_files_update_output_across_runs(spark, tmp_path, name):
    job = getattr(jobs, name)
    source = FileStreamSource(tmp_path / "data", SOURCE_TABLE_BY_JOB[name])
    assert job(spark, source.data_dir, tmp_path / "out").count() == 0
    for parts in [(3,), (0, 2, 1), ()]:
        source.deliver(*parts)
        result_df = job(spark, source.data_dir, tmp_path / "out", files_per_batch=2)
        assert_matches_specification(result_df, name, source.data_dir)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_failure_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    source = FileStreamSource(tmp_path / "data", SOURCE_TABLE_BY_JOB[name])
    source.deliver(0, 1)
    job(spark, source.data_dir, tmp_path / "out")

    original_write = TableStore.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped for the test")

    source.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "write", write_then_fail)
        job(spark, source.data_dir, tmp_path / "out")
    assert not spark.streams.active

    source.deliver(3)
    result_df = job(spark, source.data_dir, tmp_path / "out")
    assert_matches_specification(result_df, name, source.data_dir)


def test_totals_with_unparseable_years_are_quarantined_once(spark, tmp_path):
    source = FileStreamSource(tmp_path / "data", "enrolments")
    for parts in [(0, 1), (2, 3)]:
        source.deliver(*parts)
        jobs.stream_enrolment_fact(spark, source.data_dir, tmp_path / "out")
    expected_rejects = run_sql(
        "SELECT line_no FROM enrolments WHERE institution = 'TOTALE ATENEI' "
        "AND regexp_matches(academic_year, '^[0-9]{4}') IS NOT TRUE ORDER BY 1",
        source.data_dir,
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine_enrolment_feed")
    )
    assert collect_sorted_rows(quarantine_df, "line_no") == list(
        zip(expected_rejects["line_no"].to_pylist())
    )


def test_error_names_missing_source_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="disclosures"):
        jobs.stream_quality_monitor(spark, tmp_path)


def test_small_upserts_do_not_rewrite_full_table(spark, tmp_path):
    source_dir = tmp_path / "indicator_revisions.parquet"
    store = TableStore(spark, tmp_path / "out")
    source_dir.mkdir()
    rewrite_counts = []
    for day, series_ids in enumerate(
        [range(100), range(3), range(2, 6), range(90, 110)], start=1
    ):
        revisions = [
            {
                "revision_id": 1000 * day + series_id,
                "series_key": f"K{series_id}",
                "year_value": 2024,
                "cell": str(day),
                "published_at": datetime(2026, 1, day),
            }
            for series_id in series_ids
        ]
        pq.write_table(
            make_arrow_table("indicator_revisions", revisions),
            source_dir / f"{day}.parquet",
        )
        result_df = jobs.stream_observation_upsert(spark, tmp_path, store.root)
        assert_matches_specification(result_df, "stream_observation_upsert", tmp_path)
        rewrite_counts.append(len(store.superseded("current_observations")))
    assert rewrite_counts == [0, 0, 0, 1]


def write_statement_file(source: FileStreamSource, file_name: str, **overrides) -> None:
    row = {
        "line_no": 10**18 + len(file_name),
        "company": "Solo",
        "sector": "Solo",
        **overrides,
    }
    pq.write_table(
        make_arrow_table("disclosures", [row]),
        source.data_dir / "disclosures.parquet" / file_name,
    )


def test_incremental_ingest_does_not_reread_processed_files(spark, tmp_path):
    source = FileStreamSource(tmp_path / "data", "disclosures")
    source.deliver(0, 1)
    count_before = jobs.stream_metric_ingest(
        spark, source.data_dir, tmp_path / "out"
    ).count()
    for part_file in (source.data_dir / "disclosures.parquet").iterdir():
        part_file.write_text(
            "corrupted for the test, so that reading it again would fail"
        )
    write_statement_file(source, "new.parquet", men="1", women="2")
    count_after = jobs.stream_metric_ingest(
        spark, source.data_dir, tmp_path / "out"
    ).count()
    assert count_after == count_before + 2


def test_refiled_statement_upserts_one_company_without_rounding_error(spark, tmp_path):
    source = FileStreamSource(tmp_path / "data", "disclosures")
    store = TableStore(spark, tmp_path / "out")
    source.deliver(0, 1, 2, 3)
    write_statement_file(source, "a.parquet", company="Other", women="0.25")
    write_statement_file(source, "ab.parquet", women="1e300")
    jobs.stream_latest_headcount(spark, source.data_dir, store.root)

    write_statement_file(source, "abc.parquet", women="3")
    result_df = jobs.stream_latest_headcount(spark, source.data_dir, store.root)
    assert collect_sorted_rows(result_df.filter("sector = 'Solo'")) == [
        ("Solo", 2, 3.25, None)
    ]
    assert store.receipt("current_statements_recent")["rows"] == 1
    assert store.superseded("current_statements") == []


def test_upsert_uses_two_state_stores_and_leaves_one_table_version(spark, tmp_path):
    source = FileStreamSource(tmp_path / "data", "indicator_revisions")
    store = TableStore(spark, tmp_path)
    source.deliver(0, 1, 2)
    jobs.stream_observation_upsert(
        spark, source.data_dir, store.root, files_per_batch=1
    )
    state_dirs = (tmp_path / "_progress" / "current_observations" / "state").glob(
        "[0-9]*"
    )
    assert len(list(state_dirs)) == len(["revisions seen", "latest value of each cell"])
    assert store.superseded("current_observations") == []
