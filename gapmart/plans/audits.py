"""Data quality jobs that validate the extracts against rules, each other and stored dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from gapmart.operators.reshape import union_with_source_label, unpivot_metrics
from gapmart.operators.staging import checkpoint_with_aggregates
from gapmart.operators.statistics import find_iqr_outliers
from gapmart.plans.inputs import (
    read_raw_statements,
    read_statements,
    read_year_dimension,
)
from gapmart.quality import cells, companies, integrity
from gapmart.sources.schemas import METRICS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars.disclosures import drop_blocklisted
from gapmart.stars.enrolments import get_national_totals

log = logging.getLogger(__name__)


def numeric_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metric values that cleaning sets to null, with the rejection reason."""
    return cells.find_numeric_rejects(read_raw_statements(spark, data_dir))


def flag_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicator status flags by year, and the flagged values lost during cleaning."""
    return cells.audit_flag_loss(read_table(spark, data_dir, "indicators"))


def disclosure_rule_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the statements that fail validation and return their rule violations.

    A single write partitions the statements into `outcome=passed` and `outcome=quarantined`.
    """
    validated_df = cells.validate_statements(read_raw_statements(spark, data_dir))
    store = TableStore(spark, out_dir)
    written_df = store.write(
        "checked_statements", validated_df, partition_by=["outcome"]
    )
    quarantined_df = written_df.filter(col("outcome") == "quarantined")
    return quarantined_df.select("line_no", inline("violations"))


def metric_outliers(
    spark: SparkSession, data_dir: str, reach: float = 3.0, min_statements: int = 20
) -> DataFrame:
    """List the metric values more than `reach` IQRs below their sector's `q1` or above its `q3`."""
    metrics_df = unpivot_metrics(
        read_statements(spark, data_dir), ["line_no", "sector"], METRICS
    )
    outliers_df = find_iqr_outliers(
        metrics_df, ["metric", "sector"], "value", reach, min_statements
    )
    return outliers_df.select("line_no", "metric", "sector", "value", "q1", "q3")


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that violate a functional dependency assumed by the normalized tables."""
    violations = {
        name: integrity.find_dependency_violations(
            read_table(spark, data_dir, name), dependencies
        )
        for name, dependencies in integrity.ASSUMED_DEPENDENCIES.items()
    }
    return union_with_source_label(violations, "table_name")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistent spellings of the same sector, region, field or institution."""
    variants = {
        name: integrity.find_label_variants(read_table(spark, data_dir, name), columns)
        for name, columns in integrity.LABEL_COLUMNS.items()
    }
    return union_with_source_label(variants, "table_name")


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and warn about the years, fields and companies missing from the stored dimensions."""
    unmapped_df = integrity.find_unmapped_keys(
        get_national_totals(read_table(spark, data_dir, "enrolments")),
        read_raw_statements(spark, data_dir),
        years=read_year_dimension(spark, data_dir),
        fields=read_table(spark, data_dir, "field_lookup"),
        companies=read_table(spark, data_dir, "company_lookup"),
    )
    aggregates = {
        dimension: F.sum(when(col("dimension") == dimension, col("row_count")))
        for dimension in ("year", "field", "company")
    }
    unmapped_df, counts = checkpoint_with_aggregates(unmapped_df, **aggregates)
    for dimension, row_count in counts.items():
        if row_count:
            log.warning(
                "%d rows have a %s that the stored dimension lacks",
                row_count,
                dimension,
            )
    return unmapped_df


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published national totals with the institution-level rows."""
    return integrity.totals_reconciliation(read_table(spark, data_dir, "enrolments"))


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, removed and moved companies by comparing the extract with the stored dimension."""
    changes_df = companies.detect_company_changes(
        read_table(spark, data_dir, "disclosures"),
        read_table(spark, data_dir, "company_lookup"),
    )
    return drop_blocklisted(changes_df, read_table(spark, data_dir, "blocklist"))


def company_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match names to stored companies, allowing for whitespace, case and spelling variants."""
    return companies.match_company_names(
        read_table(spark, data_dir, "disclosures"),
        read_table(spark, data_dir, "company_lookup"),
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements by company across spelling variants, name changes and code changes."""
    return companies.resolve_company_identities(
        read_table(spark, data_dir, "disclosures")
    )
