"""Fault injection on real storage, to verify that the feed recovers from a worst-case failure."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.games.sinks import FolderSink
from tallyhouse.plans.games.stored_feed import cross_check
from tallyhouse.streaming.ingest import ArchivedFeed
from tallyhouse.streaming.runner import FILES_PER_BATCH


class InjectedFailure(Exception):
    """Raised to deliberately fail the stream."""


class FaultInjectingSink(FolderSink):
    """A `FolderSink` that fails between the detail and aggregate writes from batch `stop_at` on."""

    def __init__(self, spark: SparkSession, location: str, stop_at: int):
        super().__init__(spark, location)
        self._stop_at = stop_at
        self.stopped = False

    def write_aggregates(self, aggregates: DataFrame, batch_id: int) -> None:
        if batch_id >= self._stop_at:
            self.stopped = True
            raise InjectedFailure(
                f"the drill stops before the aggregates of batch {batch_id}"
            )
        super().write_aggregates(aggregates, batch_id)


def run_feed_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stop_at: int = 0,
) -> DataFrame:
    """Fail the feed mid-batch, restart it twice, and reconcile the detail and aggregate tables.

    The first restart completes the failed batch and the rest of the topic. The second is a no-op.
    """
    feed = ArchivedFeed(spark, data_dir, output, files_per_batch)
    failing_sink = FaultInjectingSink(spark, feed.location, stop_at)
    try:
        feed.start(failing_sink).awaitTermination()
    except StreamingQueryException:
        if not failing_sink.stopped:
            raise
    feed.run()
    return cross_check(feed.run())
