"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from gapmart.operators.joins import BROADCAST_THRESHOLD_SETTING
from gapmart.sources.schemas import SCHEMAS
from gapmart.specifications import load_specifications

SPECIFICATIONS = load_specifications()
YEAR_COLUMNS = [f"y{year}" for year in range(2009, 2025)]

# Disable broadcast joins and partition coalescing so small tables use the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_THRESHOLD_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Disable AQE so that only the library's own salting mitigates key skew.
NO_AQE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session settings for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. The first column defaults to the row number and the others to null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    if table_name == "indicators":
        schema = pa.schema(
            [*schema, *[pa.field(year, pa.string()) for year in YEAR_COLUMNS]]
        )
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`; tables that are not passed in are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMetrics(NamedTuple):
    """The SQL type of each shuffled column, and the number of rows the shuffle wrote and read."""

    columns: dict[str, str]
    written: int
    read: int


def collect_shuffle_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[ShuffleMetrics]:
    """Run the job and return metrics for each shuffle in the plans of its result and checkpoints."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    dfs = [*(call.args[0] for call in checkpoint_spy.call_args_list), result_df]
    return [
        shuffle
        for df in dfs
        for shuffle in _iter_shuffles(df._jdf.queryExecution().executedPlan())
    ]


def compute_skew_ratio(df: DataFrame) -> float:
    """Return the largest partition's row count divided by the mean per shuffle partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return (
        max(partition_sizes)
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / sum(partition_sizes)
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_specification(
    result_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that the schema and rows match the job's reference SQL, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(SPECIFICATIONS[job_name], data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_cells_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _iter_shuffles(node) -> Iterator[ShuffleMetrics]:
    node_name = node.nodeName()
    if node_name == "Exchange":
        column_types = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        metrics = map(node.metrics().apply, ["shuffleRecordsWritten", "recordsRead"])
        yield ShuffleMetrics(column_types, *[metric.value() for metric in metrics])
    elif node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*sorted_table.to_pydict().values()))


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _cells_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
