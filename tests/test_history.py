"""Tests for multi-year disclosure history: worked examples, idempotency and failure recovery."""

from datetime import datetime

import pytest

from gapmart.plans import history
from gapmart.sources.store import TableStore
from tests.helpers import (
    assert_matches_specification,
    collect_sorted_rows,
    write_inputs,
)
from tests.odd_tables import generate_edge_case_tables


def write_disclosure_history(data_dir, columns: str, rows: list[tuple]) -> str:
    records = [
        dict(zip(["company", "report_year", *columns.split()], row)) for row in rows
    ]
    return write_inputs(data_dir, disclosure_history=records)


def test_reverting_to_earlier_sector_creates_new_version(spark, tmp_path):
    rows = [
        ("A", 2017, "X"),
        ("A", 2019, "X"),
        ("A", 2021, None),
        ("A", 2022, "X"),
        ("B", 2021, "X"),
    ]
    assert collect_sorted_rows(
        history.company_versions(
            spark, write_disclosure_history(tmp_path, "sector", rows)
        )
    ) == [
        (1, "A", "X", None, 2017, 2020, 2019, 2),
        (2, "A", None, None, 2021, 2021, 2021, 1),
        (3, "B", "X", None, 2021, None, 2021, 1),
        (4, "A", "X", None, 2022, None, 2022, 1),
    ]


def test_company_trend_uses_latest_filing_across_year_gaps(spark, tmp_path):
    rows = [
        ("A", 2018, "3", "1", "20", None),
        ("A", 2021, "1", "1", "n.d.", datetime(2022, 6, 1)),
        ("A", 2021, "0", "9", "50", datetime(2022, 1, 1)),
    ]
    trend_df = history.company_trend(
        spark, write_disclosure_history(tmp_path, "men women board_pct filed_at", rows)
    )
    assert collect_sorted_rows(trend_df) == [
        ("A", 2018, 1, None, 25.0, None, 20.0, None, None, None),
        ("A", 2021, 2, 2018, 50.0, None, None, 25.0, None, None),
    ]


def test_sector_change_decomposes_into_three_effects(spark, tmp_path):
    # A's share of women rises from 20% to 30%, B triples its headcount at a constant 50%,
    # and C is a new entrant that employs only women.
    rows = [
        ("A", 2020, "80", "20"),
        ("A", 2021, "70", "30"),
        ("B", 2020, "50", "50"),
        ("B", 2021, "150", "150"),
        ("C", 2021, "0", "100"),
    ]
    (row,) = collect_sorted_rows(
        history.sector_change_breakdown(
            spark, write_disclosure_history(tmp_path, "men women", rows)
        )
    )
    assert row == pytest.approx((None, 2021, 56, 21, 2, 5, 5, 11))


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("disclosure_history_load", "loaded_years"),
        ("company_versions", "company_version"),
    ],
)
def test_incremental_load_recovers_from_failure_and_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch, name, last_table
):
    job = getattr(history, name)
    tables = generate_edge_case_tables()
    out_dir = tmp_path / "out"
    initial_rows = [
        row for row in tables["disclosure_history"] if row["report_year"] == -1
    ]
    job(
        spark,
        write_inputs(
            tmp_path / "early", **{**tables, "disclosure_history": initial_rows}
        ),
        out_dir,
    )

    def fail_on_last_table(store, table, *args, original_write=TableStore.write):
        if table == last_table:
            raise OSError("stopped for the test")
        return original_write(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "write", fail_on_last_table)
        job(spark, odd_data, out_dir)
    for _ in range(2):
        assert_matches_specification(job(spark, odd_data, out_dir), name, odd_data)
