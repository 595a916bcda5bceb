"""Schemas defining the required columns of each input table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The metric columns of a company statement, in schema order.
METRICS = (
    "men",
    "women",
    "board_pct",
    "management_pct",
    "pay_pct",
    "staff_age",
    "staff_under30_pct",
    "staff_30_50_pct",
    "staff_over50_pct",
    "board_age",
    "board_under30_pct",
    "board_30_50_pct",
    "board_over50_pct",
)

# The three age band columns that a statement reports for staff and for the board.
AGE_BANDS = {
    "staff": ("staff_under30_pct", "staff_30_50_pct", "staff_over50_pct"),
    "board": ("board_under30_pct", "board_30_50_pct", "board_over50_pct"),
}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STATEMENT_FIELDS = {
    **dict.fromkeys(("company", "sector", "region", *METRICS), _TEXT),
    **dict.fromkeys(("registry_code", "listed", "notes"), _TEXT),
    "filed_at": _TIME,
}

# `indicators` also has one string column per year; these are detected by column name.
SCHEMAS = {
    "disclosures": _build_schema(line_no=_LONG, **_STATEMENT_FIELDS),
    "disclosure_history": _build_schema(
        line_no=_LONG, report_year=_INT, **_STATEMENT_FIELDS
    ),
    "indicators": _build_schema(line_no=_LONG, series_key=_TEXT),
    "indicator_revisions": _build_schema(
        revision_id=_LONG,
        series_key=_TEXT,
        year_value=_INT,
        cell=_TEXT,
        published_at=_TIME,
    ),
    "enrolments": _build_schema(
        line_no=_LONG,
        academic_year=_TEXT,
        institution_code=_TEXT,
        institution=_TEXT,
        course_code=_TEXT,
        degree_level=_TEXT,
        field=_TEXT,
        sex=_TEXT,
        students=_LONG,
        filed_at=_TIME,
    ),
    "disclosure_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "indicator_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "enrolment_lines": _build_schema(
        line_id=_LONG, file_name=_TEXT, line_bytes=BinaryType()
    ),
    "company_lookup": _build_schema(
        company_id=_LONG, company=_TEXT, sector=_TEXT, region=_TEXT
    ),
    "year_lookup": _build_schema(year_id=_LONG, year_value=_INT),
    "field_lookup": _build_schema(field_id=_LONG, field=_TEXT),
    "blocklist": _build_schema(company=_TEXT),
    "sector_fields": _build_schema(sector=_TEXT, field=_TEXT),
}
