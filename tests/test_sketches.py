"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, when

from gapmart.operators import sketches
from gapmart.plans import profiles, reports
from gapmart.plans.inputs import read_statements
from gapmart.sources.schemas import METRICS


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_data, odd_data, empty_data) -> str:
    data_dirs = {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_data,
        "empty": empty_data,
    }
    return data_dirs[request.param]


def read_string_columns(data_dir: str, table_name: str) -> dict[str, list]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    string_columns = [field.name for field in table.schema if field.type == "string"]
    return table.select(string_columns).to_pydict()


def test_distinct_count_estimates_are_within_five_percent(spark, data_dir):
    estimates = profiles.approx_distinct_counts(spark, data_dir).collect()
    table_names = ("disclosures", "indicators", "enrolments")
    tables = {name: read_string_columns(data_dir, name) for name in table_names}
    assert len(estimates) == sum(map(len, tables.values()))
    for table, column, non_null_count, estimate in estimates:
        values = [value for value in tables[table][column] if value is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    results = profiles.frequent_values(spark, data_dir).collect()
    for column, values in read_string_columns(data_dir, "enrolments").items():
        exact_counts = Counter(value for value in values if value is not None)
        estimates = {
            value: estimate for name, value, estimate in results if name == column
        }
        assert all(
            value in estimates
            for value in exact_counts
            if exact_counts[value] >= 0.01 * len(values)
        )
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.005 * len(values)
            assert abs(estimate - exact_counts[value]) <= 0.005 * len(values)


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 400_000, col("id")
    value = when(row_id < num_rows // 100, "early").when(row_id % 250 == 0, "rare")
    df = spark.range(num_rows).select(
        coalesce(value, row_id.cast("string")).alias("cell")
    )
    (result,) = sketches.find_frequent_values(df).collect()
    assert result.value == "early"
    assert result.estimated_rows == pytest.approx(num_rows // 100, abs=0.001 * num_rows)


def test_approx_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for statement in (
        read_statements(spark, data_dir).select("sector", *METRICS).collect()
    ):
        for metric in METRICS:
            if statement[metric] is not None:
                groups[statement.sector, metric].append(statement[metric])

    results = reports.approx_metric_quartiles(spark, data_dir).collect()
    assert len(results) == len(groups)
    for sector, metric, count, *quartiles in results:
        values = sorted(groups[sector, metric])
        assert count == len(values) and quartiles == sorted(quartiles)
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.01 * count - 1
                <= fraction * count
                <= max_rank + 0.01 * count + 1
            )
