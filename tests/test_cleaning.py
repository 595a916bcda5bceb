"""Tests for column name resolution, cleaning and reshaping."""

import pytest
from pyspark.sql.functions import lit

from gapmart.errors import MissingInputError
from gapmart.operators import cleaning, columns, reshape
from tests.helpers import make_df, collect_sorted_rows


def test_project_selects_renames_and_reorders(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF("pay.(%)", "b", "c")
    projected_df = columns.project(df, {"last": "c", "pay": "pay.(%)"})
    assert projected_df.first().asDict() == {"last": 3, "pay": 1}


def test_resolve_aliases_uses_first_case_sensitive_match(spark):
    df = make_df(spark, "a string, b string", [("lower", "upper")]).toDF(
        "sesso", "Sesso"
    )
    assert (
        columns.resolve_aliases(df, {"sex": ["SEX", "Sesso", "sesso"]}).first().sex
        == "upper"
    )
    with pytest.raises(MissingInputError, match="SEX or Genere"):
        columns.resolve_aliases(df, {"sex": ["SEX", "Genere"]})


def test_detects_year_columns_after_cleaning_headers(spark):
    names = ['"key"', "2020 ", "2020-Q4", "y2019", "\t2020", "12345"]
    df = (
        spark.range(1).select(*[lit(index) for index in range(len(names))]).toDF(*names)
    )
    assert columns.get_period_columns(columns.clean_headers(df)) == {
        2019: "y2019",
        2020: "2020",
    }


def test_exclude_values_matches_exactly_and_keeps_nulls(spark):
    df = make_df(spark, "id int, name string", [(1, "X"), (2, "X "), (3, None)])
    filtered_df = cleaning.exclude_values(
        df, make_df(spark, "name string", [("X ",), ("X ",)]), "name"
    )
    assert collect_sorted_rows(filtered_df) == [(1, "X"), (3, None)]


def test_cleans_quoted_and_padded_null_placeholders(spark):
    cells = ['"n.d."\t', "n.D.", "N.R.", " ", " a  b "]
    df = make_df(spark, "id int, cell string", list(enumerate(cells))).toDF(
        "id", "odd.`name"
    )
    cleaned_df = cleaning.clean_masked_nulls(df)
    assert [cell for _, cell in sorted(cleaned_df.collect())] == [
        None,
        "n.D.",
        "N.R.",
        None,
        "a  b",
    ]
    assert sorted(cleaning.clean_masked_nulls(cleaned_df).collect()) == sorted(
        cleaned_df.collect()
    )


def test_split_composite_key_pads_with_nulls_and_counts_parts(spark):
    df = make_df(spark, "key string", [("a,",), ("a",), ("a,b,c",), (None,)])
    assert collect_sorted_rows(
        cleaning.split_composite_key(df, "key", ["x", "y"], "parts")
    ) == [
        ("a", "a", None, 1),
        ("a,", "a", "", 2),
        ("a,b,c", "a", "b", 3),
        (None, None, None, 0),
    ]


def test_unpivot_drops_nulls_for_metrics_and_keeps_them_for_periods(spark):
    df = make_df(
        spark, "id int, y2019 double, y2020 double", [(1, 1.0, None), (2, 2.0, 3.0)]
    )
    assert reshape.unpivot_metrics(df, ["id"], ["y2019", "y2020"]).count() == 3
    assert collect_sorted_rows(reshape.unpivot_periods(df, ["id"])) == [
        (1, 2019, 1.0),
        (1, 2020, None),
        (2, 2019, 2.0),
        (2, 2020, 3.0),
    ]
    with pytest.raises(MissingInputError):
        reshape.unpivot_periods(df.select("id"), ["id"])


def test_pivot_sums_keep_groups_with_unmapped_categories(spark):
    rows = [("a", "M", 2), ("a", "M", 3), ("a", "F", None), ("b", "X", 9)]
    df = make_df(spark, "field string, sex string, students long", rows)
    sum_exprs = reshape.build_pivot_sums("sex", "students", {"M": "men", "F": "women"})
    assert collect_sorted_rows(df.groupBy("field").agg(*sum_exprs)) == [
        ("a", 5, 0),
        ("b", 0, 0),
    ]


def test_union_matches_columns_by_name(spark):
    dfs_by_source = {
        "x": make_df(spark, "a int, b int", [(1, 2)]),
        "y": make_df(spark, "b int, a int", [(4, 3)]),
    }
    assert collect_sorted_rows(
        reshape.union_with_source_label(dfs_by_source, "part")
    ) == [("x", 1, 2), ("y", 3, 4)]
