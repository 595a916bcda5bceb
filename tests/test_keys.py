"""Tests for ID assignment, dimensions and lookups, checked against plain Python results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from gapmart.errors import MissingInputError
from gapmart.operators import dimensions, joins, numbering
from gapmart.operators.reshape import make_struct, unpivot_with_ids
from tests.helpers import LARGE_DATA_SETTINGS, make_df, collect_sorted_rows, settings


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_ids_do_not_depend_on_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (rng.choice(["a", "a", "B", "é", "～", "😀", None]), position)
        for position in range(30)
    ]
    rng.shuffle(rows)
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    ):
        df = make_df(spark, "name string, place long", rows)
        numbered_df = numbering.add_sequential_ids(
            df, ["name", "place"], "id", start=2**40
        )
    rows.sort(key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (row_id, *row) for row_id, row in enumerate(rows, start=2**40)
    ]


@pytest.mark.parametrize("max_broadcast_blocks", [3, 10_000], ids=["nested", "flat"])
def test_running_totals_over_sparse_and_extreme_positions(spark, max_broadcast_blocks):
    rng = random.Random(1)
    positions = {-(2**63), 2**63 - 1, *range(4090, 4100)}
    positions = sorted(
        positions | {rng.randrange(-(2**bits), 2**bits) for bits in range(63)}
    )
    weights = [rng.randrange(5) for _ in positions]
    df = make_df(spark, "place long, weight long", list(zip(positions, weights)))
    counters = {"rows": lit(1), "mass": col("weight")}
    result_df, totals = numbering.add_running_totals(
        df, ["place"], counters, max_broadcast_blocks
    )
    assert totals == {"rows": len(positions), "mass": sum(weights)}
    expected = zip(positions, range(len(positions)), accumulate(weights, initial=0))
    assert collect_sorted_rows(result_df, "place", "rows", "mass") == list(expected)


def test_unpivot_assigns_sequential_ids_to_non_null_cells(spark):
    df = make_df(spark, "line long, a int, b int", [(9000, 2, 3), (1, 1, None)])
    cells = [make_struct(metric=name, value=col(name)) for name in "ab"]
    not_null_conditions = [isnotnull(name) for name in "ab"]
    assert collect_sorted_rows(
        unpivot_with_ids(df, ["line"], cells, ["line"], "id", not_null_conditions)
    ) == [
        (1, 1, "a", 1),
        (2, 9000, "a", 2),
        (3, 9000, "b", 3),
    ]


def test_value_ranks_for_skewed_group_spanning_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(60) / 2)
        for _ in range(500)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        df = make_df(spark, "name string, value double", [*rows, ("hot", None)])
        ranks = collect_sorted_rows(
            numbering.compute_value_ranks(df, ["name"], "value")
        )
    assert len(ranks) == len(set(rows))
    for name, value, num_below, num_equal, group_size in ranks:
        group_values = [x for group, x in rows if group == name]
        assert num_below == sum(x < value for x in group_values)
        assert (num_equal, group_size) == (group_values.count(value), len(group_values))


def test_null_dimension_member_sorts_last_and_matches_in_lookup(spark):
    df = make_df(spark, "name string", [("a",), (None,), ("B",), ("a",)])
    dimension_df = dimensions.build_sorted_dimension(df, ["name"], "id")
    assert collect_sorted_rows(dimension_df) == [(1, "B"), (2, "a"), (3, None)]
    joined_df = joins.lookup(df, dimension_df, ["name"])
    assert collect_sorted_rows(joined_df) == [("B", 1), ("a", 2), ("a", 2), (None, 3)]


def test_first_seen_keys_follow_position_column_not_row_order(spark):
    df = make_df(
        spark, "line int, name string", [(40, "m"), (30, "z"), (20, "a"), (10, "z")]
    )
    dimension_df = dimensions.build_first_seen_dimension(df, ["name"], "id", "line")
    assert collect_sorted_rows(dimension_df) == [(1, "z"), (2, "a"), (3, "m")]


def test_extend_dimension_preserves_keys_and_is_idempotent(spark):
    incoming_df = make_df(spark, "year int", [(2007,), (2005,), (2003,), (None,)])
    base_df = dimensions.seed_dimension(spark, [2005], "year", "id")
    extended_df = dimensions.extend_dimension(base_df, incoming_df, ["year"], "id")
    assert collect_sorted_rows(extended_df) == [
        (1, 2005, False),
        (2, 2003, True),
        (3, 2007, True),
        (4, None, True),
    ]
    rerun_df = dimensions.extend_dimension(extended_df, incoming_df, ["year"], "id")
    assert collect_sorted_rows(rerun_df) == [
        (key, year, False) for key, year, _ in collect_sorted_rows(extended_df)
    ]


def test_get_latest_rows_keeps_latest_row_even_with_null_values(spark):
    rows = [("a", 1, 5, "old"), ("a", 2, None, None), (None, 3, 1, "x")]
    df = make_df(spark, "key string, line int, day int, cell string", rows)
    assert (
        collect_sorted_rows(dimensions.get_latest_rows(df, ["key"], ["line"]))
        == rows[1:]
    )
    assert collect_sorted_rows(
        dimensions.get_latest_rows(df, ["key"], ["day", "line"])
    ) == [rows[0], rows[2]]


def test_find_unmapped_values_counts_rows_and_is_null_safe(spark):
    df = make_df(spark, "name string", [("a",), ("b",), ("b",), (None,)])
    lookup_df = make_df(spark, "name string", [("a",), (None,)])
    assert collect_sorted_rows(joins.find_unmapped_values(df, lookup_df, "name")) == [
        ("b", 2)
    ]


def test_attach_min_key_raises_on_empty_dimension(spark):
    with pytest.raises(MissingInputError):
        joins.attach_min_key(
            spark.range(1), make_df(spark, "year_id long", []), "year_id"
        )
