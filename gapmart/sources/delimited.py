"""Parsers for delimited source files, where each file has its own header.

Spark's CSV reader applies one schema to all files and cannot distinguish short records from long
ones, so these parsers take a DataFrame of lines instead: `line_id`, `file_name`, and either
`line_text` or Latin-1 `line_bytes`. A trailing carriage return is stripped, empty lines are
skipped, and the first remaining line of each file is its header. Headers are parsed once per file
and joined to the lines, so a whole file never has to be shuffled to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    decode,
    explode,
    forall,
    get,
    left,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
    zip_with,
)

from gapmart.functions.text import null_if_in, strip, tidy
from gapmart.operators.cleaning import clean_masked_nulls, normalize_nulls
from gapmart.operators.columns import get_period_columns
from gapmart.operators.joins import Measured, balanced_lookup, materialize_with_stats

# Placeholders that spreadsheets and statistics packages export for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

OK = "ok"
OVER_LONG = "over_long"
MISSING_COLUMN = "missing_column"

ColumnAliases = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Dialect:
    """A file format's delimiter characters and whether its cells can be double-quoted."""

    separators: str
    quoted: bool = False

    def split(self, line: Column) -> Column:
        """Split a line into raw cells, keeping any enclosing quotes."""
        delimiters = "".join(f"\\{delimiter}" for delimiter in self.separators)
        plain_cells = F.split(
            line, delimiters if len(self.separators) == 1 else f"[{delimiters}]"
        )
        if not self.quoted:
            return plain_cells
        cell_pattern = f'("[^"]*+(?:""[^"]*+)*+"|[^{delimiters}]*+)[{delimiters}]'
        quoted_cells = regexp_extract_all(
            concat(line, lit(self.separators[0])), lit(cell_pattern)
        )
        return when(line.contains('"'), quoted_cells).otherwise(plain_cells)

    def most_cells(self, line: Column) -> Column:
        """Return a cheap upper bound on the cell count by counting delimiters, ignoring quotes."""
        without_delimiters = line
        for delimiter in self.separators:
            without_delimiters = replace(without_delimiters, lit(delimiter))
        return octet_length(line) - octet_length(without_delimiters) + 1

    def unwrap(self, cell: Column) -> Column:
        """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
        if not self.quoted:
            return cell
        unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


SEMICOLONS = Dialect(";", quoted=True)
TABS = Dialect("\t")
SEMICOLONS_OR_COMMAS = Dialect(";,")


def parse_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per file with its `header_id`, `header` cells and column count (`width`).

    All three are null for a file that contains only empty lines.
    """
    raw_column = _raw_column_name(lines)
    non_empty_line_id = when(_has_content(lines), col("line_id"))
    first_lines = lines.groupBy("file_name").agg(
        F.min(non_empty_line_id).alias("header_id"),
        min_by(raw_column, non_empty_line_id).alias(raw_column),
    )
    header = transform(
        dialect.split(col("line_text")), lambda cell: dialect.unwrap(cell)
    )
    headers = _decode_lines(first_lines).select(
        "file_name", "header_id", header.alias("header")
    )
    return headers.withColumn("width", array_size("header"))


def parse_records(lines: DataFrame, headers: Measured, dialect: Dialect) -> DataFrame:
    """Return one row per record with its `line_text` and `cells`, joined to its file's header.

    `headers` is derived from `parse_headers`. `status` is `ok` or `over_long`; filtering on it
    only splits lines that have enough delimiters to be too long.
    """
    records = _decode_lines(lines.filter(_has_content(lines))).select(
        "line_id", "file_name", "line_text"
    )
    joined = balanced_lookup(records, headers, ["file_name"], "inner", keys_from=lines)
    data_lines = joined.filter(col("line_id") > col("header_id"))
    text, width = col("line_text"), col("width")
    is_too_long = (dialect.most_cells(text) > width) & (array_size("cells") > width)
    status = when(is_too_long, OVER_LONG).otherwise(OK)
    return data_lines.withColumn("cells", dialect.split(text)).withColumn(
        "status", status
    )


def compute_file_shapes(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Count each file's columns and records, and the records that are too short or too long."""
    text = col("line_text")
    cell_count = when(text != "", array_size(dialect.split(text)))
    width_counts = (
        _decode_lines(lines)
        .groupBy("file_name", cell_count.alias("cells"))
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_line"))
    )
    # The header is the first line of one of these groups, so a single pass over the lines suffices.
    cells, width = col("cells"), col("width")
    header_width = min_by(cells, when(cells.isNotNull(), col("first_line")))
    return (
        width_counts.withColumn(
            "width", header_width.over(Window.partitionBy("file_name"))
        )
        .groupBy("file_name")
        .agg(
            F.max(width).alias("column_count"),
            (F.sum(when(cells.isNotNull(), col("lines"))) - 1).alias("record_count"),
            F.sum(when(cells < width, col("lines"))).alias("short_count"),
            F.sum(when(cells > width, col("lines"))).alias("long_count"),
        )
        .fillna(0)
    )


def resolve_column_aliases(
    lines: DataFrame, aliases: ColumnAliases, dialect: Dialect = SEMICOLONS
) -> DataFrame:
    """Return the header name matching each column per file, and whether all match (`loadable`).

    Each column resolves to the first of its aliases found in the header, at any position.
    """
    matched_names = {
        column: get("header", _find_header_index(candidates))
        for column, candidates in aliases.items()
    }
    resolved = parse_headers(lines, dialect).withColumns(matched_names)
    return resolved.select(
        "file_name", *aliases, _all_not_null(array(*aliases)).alias("loadable")
    )


def scan_columns(
    lines: DataFrame,
    required: ColumnAliases,
    optional: ColumnAliases | None = None,
    dialect: Dialect = SEMICOLONS,
) -> DataFrame:
    """Parse lines into one row per record, with a `status` and the requested columns as strings.

    The status is `missing_column` if the file lacks a `required` column, otherwise `over_long` if
    the record has more cells than the header, otherwise `ok`. Only `ok` records have values, and
    only rejected records keep their `line_text`. Absent cells, missing-value markers and
    `optional` columns that the file lacks are null. Values are not trimmed.
    """
    aliases = {**required, **(optional or {})}
    headers = (
        parse_headers(lines, dialect)
        .withColumn(
            "places",
            array(*[_find_header_index(candidates) for candidates in aliases.values()]),
        )
        .withColumn("loadable", _all_not_null(F.slice("places", 1, len(required))))
        .drop("header")
    )
    status = when(~col("loadable"), MISSING_COLUMN).otherwise(col("status"))
    records = parse_records(lines, materialize_with_stats(headers), dialect).withColumn(
        "status", status
    )
    return _map_cells_to_columns(records, list(aliases), dialect)


def scan_series(lines: DataFrame, dialect: Dialect = TABS) -> DataFrame:
    """Parse time series into one row per record with `status`, `series_key` and `y<year>` columns.

    The key is the first cell. Any other column whose trimmed header is four digits is a year
    column, and the output has the union of the years in all files. A year's value is null if the
    record's file lacks that column, and an empty string if only the value is missing.
    """
    column_names = transform(F.slice("header", 2, col("width")), strip)
    year_headers = transform(
        column_names, lambda name: when(name.rlike(r"\A\d{4}\z"), name)
    )
    headers = materialize_with_stats(
        parse_headers(lines, dialect).withColumn("header", year_headers)
    )
    # Safe to collect: there are at most 10,000 four-digit years, regardless of the file count.
    year_rows = (
        headers.table.select(explode("header").alias("year"))
        .dropna()
        .distinct()
        .collect()
    )
    years = sorted(row.year for row in year_rows)

    year_indices = [nullif(array_position("header", year), lit(0)) for year in years]
    headers = headers.with_column(
        "places", array(lit(0), *year_indices).cast("array<int>")
    )
    records = parse_records(lines, headers, dialect)
    series = _map_cells_to_columns(
        records, ["series_key", *[f"y{year}" for year in years]], dialect, ""
    )
    return normalize_nulls(series, ["series_key"], [""])


def unpivot_series_records(records: DataFrame) -> DataFrame:
    """Unpivot valid `scan_series` records into one row per year present in their source file."""
    period_columns = get_period_columns(records)
    cells = posexplode(array(*period_columns.values()).cast("array<string>")).alias(
        "place", "cell"
    )
    year = get(lit(list(period_columns)).cast("array<int>"), "place").alias("year")
    unpivoted = records.select("*", cells).dropna(subset="cell")
    return normalize_nulls(unpivoted, ["cell"], [""]).select(
        "line_id", year, "file_name", "series_key", "cell"
    )


def parse_tolerant_headers(
    lines: DataFrame, dialect: Dialect = SEMICOLONS_OR_COMMAS
) -> Measured:
    """Parse and materialize headers for `scan_tolerant`, stripping quotes and whitespace."""
    return materialize_with_stats(
        parse_headers(lines, dialect).withColumn("header", transform("header", tidy))
    )


def scan_tolerant(
    lines: DataFrame, headers: Measured, dialect: Dialect = SEMICOLONS_OR_COMMAS
) -> DataFrame:
    """Parse files too malformed to load into one cleaned `cell` per record and header `position`.

    Records with too many cells are skipped and short ones are padded with nulls, so no line raises
    an error. `repeated` flags a `column_name` that already appeared earlier in the same header.
    """
    duplicate_flags = transform(
        "header", lambda name, index: array_position("header", name) <= index
    )
    records = parse_records(
        lines, headers.with_column("repeats", duplicate_flags), dialect
    )
    cells = (
        records.filter(col("status") == OK)
        .select(
            "line_id",
            "cells",
            "repeats",
            posexplode("header").alias("place", "column_name"),
        )
        .select(
            "line_id",
            (col("place") + 1).alias("position"),
            "column_name",
            get("cells", "place").alias("cell"),
            get("repeats", "place").alias("repeated"),
        )
    )
    return clean_masked_nulls(
        normalize_nulls(cells, ["cell"], MISSING_MARKERS), ["cell"]
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records with status `ok`, dropping `status` and `line_text`."""
    return records.filter(col("status") == OK).drop("status", "line_text")


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their original text and the rejection `reason`."""
    return records.filter(col("status") != OK).select(
        "line_id", "file_name", col("status").alias("reason"), "line_text"
    )


def _map_cells_to_columns(
    records: DataFrame,
    column_names: Sequence[str],
    dialect: Dialect,
    fill_value: str | None = None,
) -> DataFrame:
    """Extract cells into named columns using the indices in `places`.

    Missing values become `fill_value`. A column whose index is null is always null.
    """

    def normalize_cell(index: Column, cell: Column) -> Column:
        value = null_if_in(cell, MISSING_MARKERS)
        return when(index.isNotNull(), coalesce(value, lit(fill_value)))

    is_valid = col("status") == OK
    selected_cells = transform(
        "places", lambda index: dialect.unwrap(get("cells", index))
    )
    parsed = records.withColumns(
        {
            "values": when(
                is_valid, zip_with("places", selected_cells, normalize_cell)
            ),
            "line_text": when(~is_valid, col("line_text")),
        }
    )
    columns = [
        get("values", index).alias(name) for index, name in enumerate(column_names)
    ]
    return parsed.select("line_id", "file_name", "status", "line_text", *columns)


def _raw_column_name(lines: DataFrame) -> str:
    return "line_bytes" if "line_bytes" in lines.columns else "line_text"


def _has_content(lines: DataFrame) -> Column:
    return ~col(_raw_column_name(lines)).cast("string").isin("", "\r")


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode `line_bytes`, if present, into `line_text` and strip a trailing carriage return."""
    if "line_bytes" in lines.columns:
        lines = lines.withColumn("line_text", decode("line_bytes", "ISO-8859-1"))
    text = col("line_text")
    content = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines.withColumn("line_text", content).drop("line_bytes")


def _find_header_index(candidates: Sequence[str]) -> Column:
    """Return the zero-based header index of the first matching candidate, or null if none match."""
    positions = [nullif(array_position("header", name), lit(0)) for name in candidates]
    return (coalesce(*positions) - 1).cast("int")


def _all_not_null(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull())
