"""Spark session setup and helpers for running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds a row per company or per series and year, and may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, and cleaning a dozen columns generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.gapmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("gapmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for aggregations and sorts."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to meet the rows-per-task target and use every core."""
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


class SparkThreadPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int):
        super().__init__(max_workers=max(size, 1))
        self._spark = spark

    def submit(self, action: Callable, /, *args: Any) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(action), *args)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small ones do not leave executors idle.

    Results are returned in input order. All actions finish before any exception is raised.
    """
    with SparkThreadPool(spark, len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
