"""UTF-8 CSV with a header row, in a format that databases can import and Spark can read back.

Values are quoted only when needed, embedded quotes are doubled, whitespace is preserved and lines
end with LF. Null is written as an empty field and the empty string as `""`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
WRITE_OPTIONS = {**_COMMON_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "2000000"}

# Spark reads `""` as null unless `nullValue` is set to something else. This sentinel consists of
# Unicode noncharacters, which are reserved for internal use and do not occur in exchanged text.
_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\ufdd0\ufdd1",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV with the given schema, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv(path, lineSep="\n", enforceSchema=False)


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV written by another tool, with any line endings and all columns as strings."""
    return spark.read.options(**_READ_OPTIONS).csv(path)
