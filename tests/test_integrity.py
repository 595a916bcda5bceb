"""Tests that the primary and foreign key checks detect deliberately invalid keys."""

import pytest

from gapmart.quality.integrity import check_foreign_key, check_primary_key
from tests.helpers import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    "keys, violations",
    [
        ([], 0),
        ([3, 1, 2], 0),
        ([1, 2, 2], 1),
        ([1, 2, 40_000], 39_997),
        ([1, None, 0, -1], 3),
        ([None], 1),
    ],
)
def test_primary_key_must_be_contiguous_from_one(spark, keys, violations):
    df = make_df(spark, "id long", list(zip(keys)))
    assert collect_sorted_rows(check_primary_key(df, "id")) == [(len(keys), violations)]


def test_counts_rows_with_null_and_orphaned_foreign_keys(spark):
    fact_df = make_df(spark, "id long", [(1,), (1,), (9,), (9,), (None,)])
    dimension_df = make_df(spark, "id long", [(1,), (1,), (2,)])
    assert collect_sorted_rows(check_foreign_key(fact_df, dimension_df, "id")) == [
        (5, 2, 1, 2, 0)
    ]


def test_foreign_key_referencing_wrong_dimension_member_is_stale(spark):
    fact_df = make_df(
        spark, "year_id long, year int", [(1, 2019), (2, 2015), (2, 2015)]
    )
    dimension_df = make_df(
        spark, "year_id long, year int", [(1, 2019), (2, 2014), (3, 2015)]
    )
    assert collect_sorted_rows(check_foreign_key(fact_df, dimension_df, "year_id")) == [
        (3, 2, 0, 0, 2)
    ]
