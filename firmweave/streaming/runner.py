"""Helpers for reading CDC tables as streams and running streaming queries against a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from firmweave.changes.log import CDC_METADATA_COLUMNS, change_schema
from firmweave.feeds import FEEDS, Feed
from firmweave.operators.merge import union_tagged
from firmweave.sources.scratch import materialize, scratch_scope
from firmweave.sources.tables import table_path
from firmweave.sources.warehouse import Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings: the maximum files per micro-batch and the processing-time interval.

    Without an `interval` (e.g. '1 minute'), the query processes the data available at startup and then stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


def read_change_stream(
    spark: SparkSession, data_dir: str, feed: Feed, trigger: TriggerConfig
) -> DataFrame:
    # Use a glob so the path can be either a single file or a directory of incoming files.
    path = table_path(data_dir, f"{{{feed.changes_table}}}")
    return trigger.reader(spark).schema(change_schema(feed)).parquet(path)


def read_all_change_streams(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Union the change streams of all three feeds, tagging each row with its `feed`."""
    return union_tagged(
        {
            feed.name: read_change_stream(spark, data_dir, feed, trigger)
            for feed in FEEDS
        },
        "feed",
    )


def filter_feed_changes(feed: Feed, batch: DataFrame) -> DataFrame:
    """Select one feed's changes from a micro-batch of the combined stream."""
    return batch.filter(f"feed = '{feed.name}'").selectExpr(
        *CDC_METADATA_COLUMNS, *feed.columns
    )


def append_to_files(
    stream: DataFrame, warehouse: Warehouse, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Write a stream to Spark's exactly-once file sink and return the sink's full contents."""
    path = warehouse.location("streamed_store", name)
    warehouse.publish_files(path, stream.schema, "streamed", name)
    _run(
        stream.writeStream.format("parquet").option("path", path),
        warehouse,
        name,
        trigger,
    )
    return warehouse.read("streamed", name)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger: TriggerConfig,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Process each micro-batch with `handler`, which must be idempotent.

    The prepared batch is materialized in the caller's session, so the source is read only once, the batch
    size is known, and adaptive query execution (disabled in the stream's own session) is available.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(prepare(batch), warehouse.spark), batch_id)

    _run(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        warehouse,
        name,
        trigger,
    )


def _run(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, trigger: TriggerConfig
) -> None:
    """Run the query until it terminates, checkpointing in the warehouse so a rerun resumes where it stopped."""
    kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(warehouse.spark):
        query = (
            writer.option("checkpointLocation", warehouse.location("checkpoints", name))
            .trigger(**kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Late changes must not be dropped, so state isn't bounded by a watermark and must be kept off-heap.
    """
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
