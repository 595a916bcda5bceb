"""Structured Streaming jobs.

Each job processes the data added since its last run with the same `out_dir`, then returns its table.
Rows can arrive arbitrarily late, so there are no watermarks and late data is never dropped.
Results are unaffected by arrival order or restarts.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, to_date

from gapmart.operators.cleaning import coerce_numeric
from gapmart.operators.dimensions import get_latest_rows
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.reshape import unpivot_metrics
from gapmart.sources.schemas import METRICS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import enrolments
from gapmart.stars.disclosures import clean_statements
from gapmart.stars.indicators import REVISION_ORDER, clean_revisions
from gapmart.streaming.feed import read_table_stream
from gapmart.streaming.headcounts import adjust_headcounts, present_headcounts
from gapmart.streaming.sinks import (
    AppendSink,
    MicroBatchSink,
    OverwriteSink,
    UpsertWithTotalsSink,
    UpsertSink,
    process_available_data,
)


def stream_enrolment_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the national counts of enrolled men and women per year and field."""
    store = TableStore(spark, out_dir)
    totals_df = enrolments.get_national_totals(
        read_table_stream(spark, data_dir, "enrolments", files_per_batch)
    )
    summary_df = enrolments.aggregate_by_year_and_field(totals_df)
    rejected_df = enrolments.find_unparseable_years(totals_df)
    return process_available_data(
        OverwriteSink(store, "current_enrolments", summary_df, enrolments.countable),
        AppendSink(store, "quarantine_enrolment_feed", rejected_df),
    )


def stream_metric_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new statements to a long-format metric fact, with keys from the company lookup table.

    Each micro-batch filters the lookup table to the company names it contains, and detects hot
    join keys from its own rows.
    """
    store = TableStore(spark, out_dir)
    disclosures_df = read_table_stream(spark, data_dir, "disclosures", files_per_batch)
    statements_df = clean_statements(
        disclosures_df, read_table(spark, data_dir, "blocklist")
    )
    companies_df = read_table(spark, data_dir, "company_lookup").select(
        "company", "company_id"
    )

    def build_batch_facts(batch_df: DataFrame) -> DataFrame:
        company_names_df = batch_df.select("company").distinct()
        matched_companies_df = balanced_lookup(
            companies_df, company_names_df, ["company"], "left_semi"
        )
        keyed_df = balanced_lookup(batch_df, matched_companies_df, ["company"])
        fact_df = unpivot_metrics(keyed_df, ["line_no", "company_id"], METRICS)
        return fact_df.select("line_no", "metric", "company_id", "value")

    return process_available_data(
        MicroBatchSink(store, "ingested_metrics", statements_df, build_batch_facts)
    )


def stream_latest_headcount(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain headcounts per sector as companies refile or change sector.

    The state holds each company's latest statement. A micro-batch emits only the companies it
    contains, retracting their old headcounts from the previous sector and adding the new ones to
    the current sector.
    """
    store = TableStore(spark, out_dir)
    disclosures_df = read_table_stream(spark, data_dir, "disclosures", files_per_batch)
    blocklist_df = read_table(spark, data_dir, "blocklist")
    statements_df = clean_statements(
        disclosures_df.dropna(subset="company"), blocklist_df, ["women", "men"]
    )
    filings_df = statements_df.select(
        "company", "sector", "women", "men", "filed_at", "line_no"
    )
    latest_df = get_latest_rows(filings_df, ["company"], ["filed_at", "line_no"])
    sink = UpsertWithTotalsSink(
        store,
        "current_statements",
        latest_df.drop("filed_at", "line_no"),
        ["company"],
        summary="current_headcount",
        adjust=adjust_headcounts,
        present=present_headcounts,
    )
    return process_available_data(sink)


def stream_observation_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest published value for each series and year, counting each revision once."""
    store = TableStore(spark, out_dir)
    revisions_df = read_table_stream(
        spark, data_dir, "indicator_revisions", files_per_batch
    )
    key_columns = ["series_key", "year"]
    revision_order = struct(*REVISION_ORDER)
    cleaned_df = clean_revisions(revisions_df)

    # Streaming deduplication runs only after the shuffle, so a revision redelivered in bulk would
    # skew one task. Deduplicate each Arrow batch on the map side first, which needs no state.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["revision_id"]), batch["revision_id"])
            )

    latest_df = (
        cleaned_df.mapInArrow(deduplicate_batches, cleaned_df.schema)
        .dropDuplicates(["revision_id"])
        .groupBy(*key_columns)
        .agg(
            max_by("revision_id", revision_order).alias("revision_id"),
            max_by("value", revision_order).alias("value"),
            count("*").alias("revisions"),
        )
    )
    return process_available_data(
        UpsertSink(store, "current_observations", latest_df, key_columns)
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each metric's missing-value rate per filing date; late rows update earlier dates."""
    store = TableStore(spark, out_dir)
    disclosures_df = read_table_stream(spark, data_dir, "disclosures", files_per_batch)
    daily_counts_df = (
        coerce_numeric(disclosures_df.dropna(subset="filed_at"), METRICS)
        .groupBy(to_date("filed_at").alias("filed_on"))
        .agg(
            count("*").alias("statements"),
            *[count_if(isnull(metric)).alias(metric) for metric in METRICS],
        )
    )
    return process_available_data(
        OverwriteSink(
            store, "daily_missing_metrics", daily_counts_df, _compute_missing_rates
        )
    )


def _compute_missing_rates(days: DataFrame) -> DataFrame:
    long_df = days.unpivot(
        ["filed_on", "statements"], list(METRICS), "metric", "missing"
    )
    missing_rate = (col("missing") / col("statements")).alias("missing_share")
    return long_df.select("filed_on", "metric", "statements", "missing", missing_rate)
