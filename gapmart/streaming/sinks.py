"""Sinks that write a stream to an output table. All are idempotent under micro-batch replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from gapmart.operators.joins import prepare_lookup_table
from gapmart.operators.staging import checkpoint
from gapmart.sources.store import TableStore


@dataclass
class TableSink(ABC):
    """Base class for sinks that write `stream` to the table `name` in `store`."""

    store: TableStore
    name: str
    stream: DataFrame

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer that writes each micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch; empty if no data has arrived yet."""

    def _no_rows(self) -> DataFrame:
        return self.store.spark.createDataFrame([], self.stream.schema)


@dataclass
class AppendSink(TableSink):
    """Append every row exactly once, using Spark's built-in file sink."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self._folder())

    def read(self) -> DataFrame:
        return self.store.spark.read.schema(self.stream.schema).parquet(self._folder())

    def _folder(self) -> str:
        return f"{self.store.root}/{self.name}"


@dataclass
class MicroBatchSink(TableSink):
    """Apply `transform` to each micro-batch and store each result as a separate part of the table."""

    transform: Callable[[DataFrame], DataFrame]

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        batch_store = self._parts()
        if batch_paths := [
            batch_store.location(table_name) for table_name in batch_store.tables()
        ]:
            return self.store.spark.read.parquet(*batch_paths)
        return self.transform(self._no_rows())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._parts().write(f"batch_{batch_id:09d}", self.transform(batch_df))

    def _parts(self) -> TableStore:
        return TableStore(self.store.spark, f"{self.store.root}/{self.name}")


@dataclass
class OverwriteSink(TableSink):
    """Overwrite the table after each micro-batch with a summary of the full aggregation state."""

    summarise: Callable[[DataFrame], DataFrame]

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("complete").foreachBatch(
            self._replace
        )

    def read(self) -> DataFrame:
        table_exists = self.store.has(self.name)
        return (
            self.store.read(self.name)
            if table_exists
            else self.summarise(self._no_rows())
        )

    def _replace(self, state_df: DataFrame, _batch_id: int) -> None:
        self.store.write(self.name, self.summarise(state_df))
        self.store.retire_own(self.name)


@dataclass
class UpsertSink(TableSink):
    """Upsert the latest row of a streaming aggregation for each `key`, which must be non-null.

    To avoid rewriting a large table for a few changes, updates accumulate in `<name>_recent` and
    are merged on read. They are compacted into the main table once they exceed `fold_share` of its
    row count.
    """

    key: list[str]
    fold_share: float = 0.1

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        if self.store.has(self._recent):
            return self._overlay(self.name, self.store.read(self._recent))
        return (
            self.store.read(self.name) if self.store.has(self.name) else self._no_rows()
        )

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        store = self.store
        if not store.has(self.name):
            store.write(self.name, updates_df)
            return
        if store.has(self._recent):
            updates_df = self._overlay(self._recent, checkpoint(updates_df))
        recent_df = store.write(self._recent, updates_df)
        if (
            store.receipt(self._recent)["rows"]
            > self.fold_share * store.receipt(self.name)["rows"]
        ):
            store.write(self.name, self._overlay(self.name, recent_df))
            store.write(self._recent, recent_df.filter("false"))
        store.retire_own(self.name)
        store.retire_own(self._recent)

    def _overlay(self, table_name: str, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            self.store.read(table_name).join(updates_df, self.key, "left_anti")
        )


@dataclass(kw_only=True)
class UpsertWithTotalsSink(UpsertSink):
    """An `UpsertSink` that also maintains totals, retracting the rows each micro-batch replaces.

    `adjust` takes the current totals, or None, and rows with a `sign` column: -1 for an old row and
    1 for a new one. `present` converts the totals into the `summary` table, which `read` returns.
    """

    summary: str
    adjust: Callable[[DataFrame | None, DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        if self.store.has(self.summary):
            return self.store.read(self.summary)
        return self.present(
            self.adjust(None, self._no_rows().withColumn("sign", lit(1)))
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        store = self.store
        totals_table = f"{self.name}_totals"
        updates_df = checkpoint(updates_df)
        totals_df = store.read(totals_table) if store.has(totals_table) else None
        # Write the totals first, tagged with the batch ID, so a replay never applies a change twice.
        if totals_df is None or totals_df.filter(col("batch") == batch_id).isEmpty():
            signed_df = updates_df.withColumn("sign", lit(1))
            if store.has(self.name):
                updated_keys_df = prepare_lookup_table(updates_df.select(*self.key))
                replaced_df = (
                    super().read().join(updated_keys_df, self.key, "left_semi")
                )
                signed_df = signed_df.unionByName(
                    replaced_df.withColumn("sign", lit(-1))
                )
            adjusted_df = self.adjust(
                None if totals_df is None else totals_df.drop("batch"), signed_df
            )
            totals_df = store.write(
                totals_table, adjusted_df.withColumn("batch", lit(batch_id))
            )
        super()._upsert(updates_df, batch_id)
        store.write(self.summary, self.present(totals_df))
        store.retire_own(totals_table)
        store.retire_own(self.summary)


def process_available_data(
    primary_sink: TableSink, *other_sinks: TableSink
) -> DataFrame:
    """Run the sinks' queries concurrently on all available data and return the primary sink's table."""
    queries = []
    try:
        for sink in (primary_sink, *other_sinks):
            checkpoint_location = f"{sink.store.root}/_progress/{sink.name}"
            writer = sink.writer().option("checkpointLocation", checkpoint_location)
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return primary_sink.read()
