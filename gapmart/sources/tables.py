"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gapmart.errors import MissingInputError
from gapmart.operators.columns import (
    clean_headers,
    conform_to_schema,
    require_columns,
    resolve_aliases,
)
from gapmart.sources.csv_tables import read_external_csv
from gapmart.sources.filesystem import StoragePath
from gapmart.sources.schemas import SCHEMAS
from gapmart.sources.store import TableStore

# English and Italian column aliases accepted in dimension CSV exports.
CSV_ALIASES = {
    "year_lookup": {"year_id": ("id_anno",), "year_value": ("year", "valore")},
    "field_lookup": {"field_id": ("id_facolta",), "field": ("nome",)},
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir` in a format that `read_table` supports."""
    paths = (
        StoragePath(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )
    return any(path.exists() for path in paths) or TableStore(spark, data_dir).has(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising an error if the table or a required column is missing.

    Uses the first source that exists: `<name>.parquet`; `<name>.csv`, intended for short lists and
    dimensions exported from other tools; or a `TableStore` table that a job wrote to `data_dir`.
    """
    base_path = f"{data_dir}/{name}"
    schema = SCHEMAS[name]
    if StoragePath(spark, f"{base_path}.parquet").exists():
        return require_columns(
            spark.read.parquet(f"{base_path}.parquet"), schema.names, name
        )
    if StoragePath(spark, f"{base_path}.csv").exists():
        aliases = CSV_ALIASES.get(name, {})
        column_candidates = {
            column: (column, *aliases.get(column, ())) for column in schema.names
        }
        raw_df = clean_headers(read_external_csv(spark, f"{base_path}.csv"))
        return conform_to_schema(resolve_aliases(raw_df, column_candidates), schema)
    if (store := TableStore(spark, data_dir)).has(name):
        return require_columns(store.read(name), schema.names, name)
    raise MissingInputError(f"input table {name} is missing from {data_dir}")
