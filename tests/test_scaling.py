"""Tests for scalability properties of query plans that output checks on small data cannot verify."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf, when

from gapmart.catalog import get_all_jobs
from gapmart.errors import MissingInputError
from gapmart.operators.dimensions import deduplicate_rows
from gapmart.operators.joins import (
    BROADCAST_THRESHOLD_SETTING,
    balanced_lookup,
    lookup,
    prepare_lookup_table,
    pinned,
)
from gapmart.operators.linking import replace_with_parent, find_component_roots
from gapmart.operators.numbering import add_running_totals, add_sequential_ids
from gapmart.operators.staging import (
    CHECKPOINT_DIR_SETTING,
    new_staging_path,
    get_checkpoint_dir,
)
from gapmart.plans import disclosure_star, enrolment_star, reports
from gapmart.plans.inputs import read_statements, read_year_dimension
from gapmart.session import ROWS_PER_TASK_SETTING
from gapmart.sources import delimited
from gapmart.sources.store import TableStore
from gapmart.stars import disclosures
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    NO_AQE_SETTINGS,
    assert_matches_specification,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    settings,
    compute_skew_ratio,
    write_inputs,
)

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
SKEW_JOIN_CONF = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have the same name."""
    name = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 500).cast("string"))
    return spark.range(30_000, numPartitions=8).withColumn("name", name)


def test_lookup_is_broadcast_only_below_threshold(spark, hot_rows):
    lookup_df = hot_rows.groupBy("name").count()
    for threshold, expected_join in [
        ("100000", "BroadcastHashJoin"),
        ("10000", "SortMergeJoin"),
    ]:
        with settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
            assert expected_join in get_final_plan(
                lookup(hot_rows, prepare_lookup_table(lookup_df), ["name"])
            )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, hot_rows):
    with settings(spark, SKEW_JOIN_CONF):
        lookup_df = prepare_lookup_table(hot_rows.groupBy("name").count())
        assert "skew=true" in get_final_plan(lookup(hot_rows, lookup_df, ["name"]))
        assert "skew=true" in get_final_plan(hot_rows.join(lookup_df, "name", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_results(spark, how):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, (row_id % 500).cast("int"))
    df = spark.range(30_000, numPartitions=32).withColumn("key", key)
    lookup_rows = [(7, "a"), (7, "b"), *[(i, "c") for i in range(0, 500, 2)]]
    lookup_df = make_df(spark, "key long, member string", lookup_rows)
    with settings(spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}):
        salted_df = balanced_lookup(df, lookup_df, ["key"], how)
        partition_sizes_df = salted_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 4000
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            lookup(df, lookup_df, ["key"], how)
        )


def test_large_file_does_not_cause_skew_when_headers_are_not_broadcast(spark, hot_rows):
    lines_df = hot_rows.selectExpr(
        "id AS line_id", "name AS file_name", "'a;b' AS line_text"
    )
    with settings(spark, NO_AQE_SETTINGS):
        assert compute_skew_ratio(delimited.scan_columns(lines_df, {"a": ["a"]})) < 3


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    key = when(col("id") % 120 == 0, -1).otherwise(col("id"))
    df = spark.range(240_000, numPartitions=1).withColumn("key", key)
    with settings(spark, {**NO_AQE_SETTINGS, "spark.sql.shuffle.partitions": "400"}):
        assert (
            compute_skew_ratio(
                balanced_lookup(df, make_df(spark, "key long", [(-1,)]), ["key"])
            )
            < 3
        )


def test_root_of_large_connected_component_does_not_cause_skew(spark):
    low = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    edges_df = spark.range(1, 20_000).select(
        (col("id") + 50_000).alias("high"), low.alias("low")
    )
    with settings(spark, NO_AQE_SETTINGS):
        assert (
            compute_skew_ratio(
                replace_with_parent(edges_df, find_component_roots(edges_df), "low")
            )
            < 3
        )


def test_pinned_rows_are_evenly_partitioned_and_not_reshuffled(spark, hot_rows):
    lookup_df = make_df(
        spark, "name string", [("hot",), *[(str(i),) for i in range(500)]]
    )
    with settings(spark, NO_AQE_SETTINGS), pinned(hot_rows, "name", "merge") as join:
        plan_after_cache_scan = get_final_plan(join(lookup_df)).split(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_after_cache_scan
            and "Exchange" not in plan_after_cache_scan
        )
        assert (
            join(lookup_df).count() == 30_000
            and compute_skew_ratio(join(lookup_df)) < 3
        )


def test_loaded_fact_is_read_without_joins_and_exported_without_denormalized_columns(
    spark, odd_data, tmp_path
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(
            disclosure_star.disclosure_star_load(spark, odd_data, tmp_path)
        )
    assert "FileScan parquet" in plan and not re.search("Exchange|Join", plan)
    exported_df = spark.read.csv(str(tmp_path / "metric_fact" / "csv"), header=True)
    assert exported_df.columns == [
        "fact_id",
        "metric",
        "company_id",
        "value",
        "year_id",
    ]


def test_sequential_ids_distribute_hot_sort_key_across_partitions(spark, hot_rows):
    with settings(spark, SKEW_JOIN_CONF):
        numbered_df = add_sequential_ids(hot_rows, ["name", "id"], "position")
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000


@pytest.mark.parametrize("empty_rows", [0, 1000])
def test_deduplication_and_numbering_keep_partition_sizes_bounded(
    spark, tmp_path, empty_rows
):
    rows = [{"course_code": f"C{i % 3000}"} for i in range(3500)] + [{}] * empty_rows
    data_dir = write_inputs(tmp_path, enrolments=rows)
    enrolments_df = spark.read.parquet(f"{data_dir}/enrolments.parquet")
    with settings(spark, {ROWS_PER_TASK_SETTING: "150"}):
        numbered_df = enrolment_star.distinct_enrolments(spark, data_dir)
        for result_df in (
            deduplicate_rows(enrolments_df, ["course_code"], "line_no"),
            numbered_df,
        ):
            partition_sizes_df = result_df.groupBy(spark_partition_id()).count()
            assert partition_sizes_df.agg(F.max("count")).first()[0] < 250
    assert_matches_specification(numbered_df, "distinct_enrolments", data_dir)


def test_metric_fact_is_unpivoted_after_last_shuffle(spark, odd_data):
    statements_df = read_statements(spark, odd_data)
    with settings(spark, LARGE_DATA_SETTINGS):
        fact_df = disclosures.metric_fact(
            disclosures.wide_table(statements_df),
            disclosures.build_company_members(statements_df),
            read_year_dimension(spark, odd_data),
        )
        plan_after_unpivot, _ = get_final_plan(fact_df).split("Generate")
    assert not re.search("Exchange|Sort", plan_after_unpivot)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, odd_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        headcount_plan = get_final_plan(reports.sector_headcount(spark, odd_data))
        enrolment_plan = get_final_plan(reports.enrolment_by_field(spark, odd_data))
    assert (
        "struct<company:string,sector:string,men:string,women:string>" in headcount_plan
    )
    assert re.search(
        r"PushedFilters: \[.*\(institution,TOTALE ATENEI\)", enrolment_plan
    )


def test_sector_leaders_applies_group_limit_before_shuffle(spark, odd_data):
    plan = get_final_plan(reports.sector_leaders(spark, odd_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("clean_masked_nulls", 0),
        ("indicator_long", 0),
        ("parse_flagged", 0),
        ("labour_gap_table", 1),
        ("labour_gap_trend", 1),
        ("sector_headcount", 1),
        ("series_gap_fill", 1),
        ("totals_reconciliation", 1),
    ],
)
def test_job_has_expected_shuffle_count(spark, odd_data, job, shuffles):
    plan = get_final_plan(get_all_jobs()[job](spark, odd_data))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_task_retries_do_not_change_keys_or_counts(spark, tmp_path):
    @udf("long")
    def fail_on_first_attempt(row_id):
        if TaskContext.get().attemptNumber() == 0 and row_id % 10_000 == 9000:
            raise OSError("lost for the test")
        return row_id

    df = spark.range(20_000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("line")
    )
    store = TableStore(spark, tmp_path)
    assert store.write("lines", df).count() == store.receipt("lines")["rows"] == 20_000

    with settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = add_sequential_ids(df, ["line"], "key", start=0)
        running_totals_df, totals = add_running_totals(df, ["line"], {"key": lit(1)})
    assert totals == {"key": 20_000}
    assert (
        numbered_df.filter("key = line").count()
        == running_totals_df.filter("key = line").count()
        == 20_000
    )


def test_staging_path_is_under_configured_checkpoint_dir(spark):
    assert new_staging_path(spark, "x").startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
