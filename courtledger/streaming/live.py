"""Helpers for starting streaming queries that keep a stored table up to date.

Deliveries can arrive months late and must not be dropped, so no stream sets a watermark. Each
query checkpoints to `<folder>/progress` and resumes from there when restarted on the same folder.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtledger.session import default_settings
from courtledger.workspace import short_lived_spools

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpoints.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a `read` function for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch and its id to `process_batch`, then deletes spools."""
    return df.writeStream.foreachBatch(short_lived_spools()(process_batch))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with `trigger_interval` (e.g. '1 minute'), or `availableNow` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(spark, _STATE_STORE_CONFIG):
        return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")
