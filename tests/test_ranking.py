"""Tests for shuffle behaviour and edge cases in labour gap ranking. All data is synthetic."""

import pytest

from gapmart.plans.reports import labour_gap_ranking
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    get_final_plan,
    collect_sorted_rows,
    settings,
    collect_shuffle_metrics,
    write_inputs,
)


def make_series_row(geo: str, *values: str | None, **overrides) -> dict:
    values_by_year = {
        f"y{year}": value for year, value in enumerate(values, start=2009)
    }
    return {"series_key": f"A,EMP,,PP,{geo}", **values_by_year, **overrides}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("ranking"),
        indicators=[
            make_series_row("XA", "9", "9", "9", "9"),
            make_series_row("XA", "1", " -3 b", ":", "-0.0"),
            *[make_series_row("XB", "2", "3", "5", "0", line_no=50)] * 2,
            make_series_row("", "3", "1 d", "4,5", "7"),
            make_series_row("WITHDRAWN", "0", "0"),
            make_series_row("WITHDRAWN", None, ""),
            make_series_row("BLOC12", "0", "0"),
            make_series_row("TOO,LONG", "0", "0"),
            make_series_row("", "0", "0", series_key=None),
        ],
    )


@pytest.mark.parametrize(
    "plan", [{}, LARGE_DATA_SETTINGS], ids=["broadcast ranks", "shuffled ranks"]
)
def test_handles_malformed_keys_and_values_and_duplicate_rows(spark, data_dir, plan):
    with settings(spark, plan):
        assert collect_sorted_rows(
            labour_gap_ranking(spark, data_dir).drop("series_key")
        ) == [
            (2009, "", 3, 3, 3, None),
            (2009, "XA", 1, 3, 1, None),
            (2009, "XB", 2, 3, 2, None),
            (2010, "", 1, 3, 1, -2),
            (2010, "XA", -3, 3, 2, 1),
            (2010, "XB", 3, 3, 2, 0),
            (2011, "XB", 5, 1, 1, -1),
            (2012, "", 7, 3, 3, None),
            (2012, "XA", 0, 3, 1, None),
            (2012, "XB", 0, 3, 1, 0),
        ]


def test_values_are_parsed_to_doubles_before_shuffle(spark, data_dir):
    shuffles = collect_shuffle_metrics(
        spark, lambda: labour_gap_ranking(spark, data_dir)
    )
    shuffled_types = " ".join(
        dtype for shuffle in shuffles for dtype in shuffle.columns.values()
    )
    assert (
        "map<int,double>" in shuffled_types and "map<int,string>" not in shuffled_types
    )


def test_series_are_shuffled_once(spark, data_dir):
    shuffles = collect_shuffle_metrics(
        spark, lambda: labour_gap_ranking(spark, data_dir)
    )
    assert sum("series_key" in shuffle.columns for shuffle in shuffles) == 1


def test_current_and_previous_year_lookups_reuse_one_broadcast(spark, data_dir):
    plan = get_final_plan(labour_gap_ranking(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "ReusedExchange" in plan
    assert "Sort" not in plan
