"""Start checkpointed streaming queries and monitor them until they terminate."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayscout.session import SHUFFLE_PARTITIONS, session_settings
from stayscout.streaming.messages import MESSAGE_COUNTS

log = logging.getLogger(__name__)

# Trigger that processes all available data, respecting the topic's batch size limit, then stops.
AVAILABLE_NOW_TRIGGER = "available-now"

# For state with one entry per calendar day. Rows are partially aggregated before the shuffle, so
# more partitions would only mean more state files to write in every batch.
SMALL_STATE_SETTINGS = {SHUFFLE_PARTITIONS: "2"}

# For state that grows with the data: store it on disk and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamTarget:
    """Output path, checkpoint location and trigger for a streaming query.

    Every query in this package resumes from its checkpoint when restarted with the same target.
    """

    output: str
    checkpoint: str
    trigger: str = "10 seconds"

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query with its own copy of ``settings``, then restore the session config."""
        if self.trigger == AVAILABLE_NOW_TRIGGER:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger)
        with session_settings(spark, settings or {}):
            return writer.option("checkpointLocation", self.checkpoint).start()


def monitor_stream(query: StreamingQuery) -> Counter:
    """Log each batch's message counts until the query terminates, and return the totals by metric."""
    totals = Counter()
    last_batch_id = -1
    is_terminated = False
    try:
        while not is_terminated:
            is_terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                counts = progress.observedMetrics.get(MESSAGE_COUNTS)
                if counts and counts.messages and progress.batchId > last_batch_id:
                    last_batch_id = progress.batchId
                    totals.update(counts.asDict())
                    log.info("Batch %d: %s", last_batch_id, counts.asDict())
    finally:
        query.stop()
    return totals
