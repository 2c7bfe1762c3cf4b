"""Streaming query execution. Each query passes its micro-batches to an idempotent batch writer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homelake.sources.compaction import compact
from homelake.sources.tables import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamHandle:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def wait(self) -> DataFrame:
        """Block until the query terminates, then read its output table. Raise the query's error if it failed."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class Streams:
    """Starts queries that write to the silver and gold layers, with checkpoints in silver's ``_progress`` directory.

    With an ``interval`` such as ``"5 minutes"``, queries run until stopped. Without one, they process all available
    data and terminate, which suits scheduled jobs. In both modes, a restart resumes from the checkpoint.
    Each micro-batch adds small files, so tables are compacted every ``compact_every`` batches.
    """

    silver_dir: str
    gold_dir: str
    interval: str | None = None
    compact_every: int = 20

    def start(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        name: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each batch and its ID. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.silver_dir}/_progress/{name}"
        ).start()

    def append(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to ``table`` exactly once, and compact the table when due."""
        table.append_batch(rows, batch_id)
        if self.compacts_after(batch_id):
            compact(table.folder)

    def compacts_after(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.compact_every == 0

    def mirror(self, agg_df: DataFrame, name: str) -> StreamHandle:
        """Overwrite gold table ``name`` with the complete result of a small streaming aggregation after each batch."""
        table = Table.shaped_like(agg_df, f"{self.gold_dir}/{name}")
        return StreamHandle(
            self.start(
                agg_df, lambda batch_df, _: table.overwrite(batch_df), name, "complete"
            ),
            table,
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
