"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gapmart.errors import MissingInputError
from gapmart.sources.filesystem import StoragePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise MissingInputError(
                    f"set {CHECKPOINT_DIR_SETTING} to a shared folder"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gapmart-"))
    return configured_dir or sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage. Best for narrow or aggregated data."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, which provides size statistics and column pruning."""
    return _stage_as_parquet(df, new_staging_path(df.sparkSession, "staged"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `stage` function for large temporary tables, which are deleted on exit."""
    scratch_dir = new_staging_path(spark, "scratch")
    with StoragePath(spark, scratch_dir).temporary():
        yield lambda df: _stage_as_parquet(df, f"{scratch_dir}/{uuid.uuid4().hex}")


def checkpoint_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute global aggregates in the same pass."""
    observed_df, observation = observe(df, **aggregates)
    return checkpoint(observed_df), observation.get


def observe(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach global aggregates to be computed by the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def _stage_as_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
