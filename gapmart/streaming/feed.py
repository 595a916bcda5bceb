"""Streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from gapmart.errors import MissingInputError
from gapmart.sources.filesystem import StoragePath
from gapmart.sources.schemas import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<table_name>.parquet` as a stream with its declared schema.

    If the path is a directory, each file added to it is picked up as new input.
    """
    path = f"{data_dir}/{table_name}.parquet"
    storage_path = StoragePath(spark, path)
    if not storage_path.exists():
        raise MissingInputError(f"input table {table_name} is missing from {data_dir}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(
        path if storage_path.is_folder() else f"{data_dir}/{{{table_name}}}.parquet"
    )
