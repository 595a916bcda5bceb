"""Jobs that read and inspect delivered text files.

Each job reads its raw lines table from the data directory, or the text `files` directly if given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from gapmart.operators.cleaning import coerce_numeric, normalize_nulls
from gapmart.operators.columns import conform_to_schema, get_period_columns
from gapmart.operators.reshape import union_with_source_label
from gapmart.operators.staging import stage
from gapmart.plans.inputs import read_delivery
from gapmart.quality.deliveries import delivery_profile
from gapmart.session import run_in_parallel
from gapmart.sources import delimited
from gapmart.sources.schemas import METRICS, SCHEMAS
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars import disclosures, enrolments

DIALECTS = {
    "disclosure_lines": delimited.SEMICOLONS,
    "indicator_lines": delimited.TABS,
    "enrolment_lines": delimited.SEMICOLONS,
}


def scan_delimited(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    language: str = "english",
) -> DataFrame:
    """Parse the company and metrics of each statement record, flagging invalid records."""
    lines = read_delivery(spark, data_dir, "disclosure_lines", files)
    column_headers = {
        name: disclosures.HEADERS[language][name] for name in ("company", *METRICS)
    }
    return delimited.scan_columns(lines, column_headers).drop("line_text")


def scan_tolerant(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Parse statement files with mixed delimiters, skipping lines with too many fields."""
    lines = read_delivery(spark, data_dir, "disclosure_lines", files)
    return delimited.scan_tolerant(lines, delimited.parse_tolerant_headers(lines)).drop(
        "repeated"
    )


def scan_encoded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse Latin-1 enrolment files into a fixed schema, resolving header aliases."""
    records = enrolments.scan_delivery(
        read_delivery(spark, data_dir, "enrolment_lines", files)
    )
    TableStore(spark, out_dir).quarantine(
        "enrolment_lines", delimited.filter_rejected_records(records), strict
    )
    return delimited.filter_valid_records(records).drop(*enrolments.OPTIONAL_HEADERS)


def scan_series_tsv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse series files and unpivot each record to one row per year column in its source file."""
    records = delimited.scan_series(
        read_delivery(spark, data_dir, "indicator_lines", files)
    )
    TableStore(spark, out_dir).quarantine(
        "indicator_lines", delimited.filter_rejected_records(records), strict
    )
    return delimited.unpivot_series_records(delimited.filter_valid_records(records))


def resolve_aliases(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Report each enrolment file's header-to-column mapping and whether the file can be loaded."""
    lines = read_delivery(spark, data_dir, "enrolment_lines", files)
    return delimited.resolve_column_aliases(
        lines, enrolments.HEADERS
    ).withColumnsRenamed(
        {
            "academic_year": "year_column",
            "institution": "institution_column",
            "field": "field_column",
            "sex": "sex_column",
            "students": "count_column",
        }
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's columns and its records with the expected, too few or too many fields."""
    shapes = {
        name: delimited.compute_file_shapes(read_table(spark, data_dir, name), dialect)
        for name, dialect in DIALECTS.items()
    }
    return union_with_source_label(shapes, "source")


def disclosure_quality_profile(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Profile statement files before loading them: nulls, values, and categories or range."""
    return delivery_profile(read_delivery(spark, data_dir, "disclosure_lines", files))


def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    disclosure_files: str | None = None,
    indicator_files: str | None = None,
    enrolment_files: str | None = None,
    language: str = "english",
    strict: bool = False,
) -> DataFrame:
    """Ingest delivered files into the extract tables that the other jobs read.

    Imports the extracts whose files are given, or all three raw lines tables if none are. If
    `out_dir` is the data directory, the other batch jobs pick up the result, unless a Parquet table
    of the same name also exists there. Returns record counts by file and status.
    """
    deliveries = {
        "disclosures": (
            "disclosure_lines",
            disclosure_files,
            partial(disclosures.scan_delivery, language=language),
        ),
        "indicators": ("indicator_lines", indicator_files, delimited.scan_series),
        "enrolments": ("enrolment_lines", enrolment_files, enrolments.scan_delivery),
    }
    store = TableStore(spark, out_dir)

    def import_extract(extract: str) -> DataFrame:
        lines_table, files, scan = deliveries[extract]
        records = stage(scan(read_delivery(spark, data_dir, lines_table, files)))
        store.quarantine(
            lines_table, delimited.filter_rejected_records(records), strict
        )
        valid_df = delimited.filter_valid_records(records).withColumnRenamed(
            "line_id", "line_no"
        )
        year_fields = [
            valid_df.schema[name] for name in get_period_columns(valid_df).values()
        ]
        valid_df = normalize_nulls(
            valid_df, [field.name for field in year_fields], [""]
        )
        store.write(
            extract,
            conform_to_schema(valid_df, StructType([*SCHEMAS[extract], *year_fields])),
        )
        return records.groupBy("file_name", "status").agg(count("*").alias("records"))

    selected = [
        extract for extract, (_, files, _) in deliveries.items() if files
    ] or list(deliveries)
    counts = run_in_parallel(
        spark, *[partial(import_extract, extract) for extract in selected]
    )
    return union_with_source_label(dict(zip(selected, counts)), "table_name")


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the statements' free text and board share as CSV, then read the export back."""
    columns = ("line_no", "company", "sector", "region", "notes", "board_pct")
    statements = read_table(spark, data_dir, "disclosures")
    export = coerce_numeric(statements.select(*columns), ["board_pct"])
    # Many CSV readers cannot distinguish empty strings from nulls, so export both as null.
    store = TableStore(spark, out_dir, "csv")
    store.write("disclosure_export", normalize_nulls(export, tokens=[""]))
    return store.read_export("disclosure_export")
