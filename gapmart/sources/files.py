"""Read raw text files into a DataFrame of lines for the parsers in `delimited`."""

import codecs

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
)

from gapmart.errors import MissingInputError
from gapmart.operators.joins import lookup, prepare_lookup_table
from gapmart.operators.numbering import add_sequential_ids
from gapmart.operators.staging import stage

# Maps Python codec names to Spark charsets, for encodings in which a line feed is a single byte.
_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}

# The low bits of a line ID hold its position within the file split; the rest hold the split index.
_LINE_BITS = 33


def read_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read a file, directory or glob into (`line_id`, `file_name`, `line_text`).

    `line_id` is not consecutive, but is ordered by file path and then position in the file. Large
    files are read in parallel splits; only the list of splits is sorted, never the lines.
    """
    charset = _CHARSETS.get(codecs.lookup(encoding).name)
    if charset is None:
        raise ValueError(f"files are read as {', '.join(_CHARSETS)}, not as {encoding}")
    try:
        raw_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        raise MissingInputError(f"no delivered files at {path}") from error

    raw_line = col("value")
    decoded_line = (
        make_valid_utf8(raw_line)
        if charset == "UTF-8"
        else decode(raw_line.cast("binary"), charset)
    )
    lines = stage(
        raw_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("slot"),
            decoded_line.alias("line_text"),
        )
    )
    split_keys = ["file_name", "split_start"]
    split_offsets = lines.groupBy(*split_keys).agg(F.min("slot").alias("first_slot"))
    splits = prepare_lookup_table(
        add_sequential_ids(split_offsets, split_keys, "split_no", start=0)
    )
    line_id = shiftleft("split_no", _LINE_BITS) + col("slot") - col("first_slot") + 1
    return lookup(lines, splits, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )
