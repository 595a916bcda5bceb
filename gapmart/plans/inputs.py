"""Input readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapmart.operators.cleaning import filter_by_values
from gapmart.sources.files import read_lines
from gapmart.sources.schemas import METRICS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars.disclosures import clean_statements, drop_blocklisted

# The encoding in which each publisher delivers its files.
ENCODINGS = {
    "disclosure_lines": "utf-8",
    "indicator_lines": "latin-1",
    "enrolment_lines": "latin-1",
}


def read_statements(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = METRICS,
    sectors: Sequence[str] = (),
) -> DataFrame:
    """Read cleaned statements with `metrics` cast to numbers, filtered to `sectors` if given."""
    disclosures = filter_by_values(
        read_table(spark, data_dir, "disclosures"), "sector", sectors
    )
    return clean_statements(
        disclosures, read_table(spark, data_dir, "blocklist"), metrics
    )


def read_raw_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read statements with their raw values, excluding blocklisted companies."""
    disclosures = read_table(spark, data_dir, "disclosures")
    return drop_blocklisted(disclosures, read_table(spark, data_dir, "blocklist"))


def read_year_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the year dimension from a previous load as (`year_id`, `year`)."""
    return read_table(spark, data_dir, "year_lookup").withColumnRenamed(
        "year_value", "year"
    )


def read_stored_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `year` or `field` dimension from `folder`, falling back to its lookup table."""
    if (store := TableStore(spark, folder)).has(name):
        return store.read(name).select(f"{name}_id", name)
    lookup_df = read_table(spark, folder, f"{name}_lookup").withColumnRenamed(
        "year_value", "year"
    )
    return lookup_df.select(f"{name}_id", name)


def read_delivery(
    spark: SparkSession, data_dir: str, name: str, files: str | None
) -> DataFrame:
    """Read a delivery's raw lines from the text `files` if given, else from the table `name`."""
    return (
        read_lines(spark, files, ENCODINGS[name])
        if files
        else read_table(spark, data_dir, name)
    )
