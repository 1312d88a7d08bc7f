"""Consumer lag monitoring for the feed."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, to_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import constant_rows
from tallyhouse.schemas import BOOLEAN, DOUBLE, TIMESTAMP, LONG, columns
from tallyhouse.sources.batch_tables import BATCH_ID, COMPACT_AFTER, BatchTable, before
from tallyhouse.sources.topics import Topic
from tallyhouse.streaming.ingest import ArchivedFeed
from tallyhouse.streaming.runner import FILES_PER_BATCH

log = logging.getLogger(__name__)

DEFAULT_MAX_LAG_SECONDS = 60.0
_POLL_SECONDS = 1

METRIC_COLUMNS = columns(
    started_at=TIMESTAMP,
    input_rows=LONG,
    duration_ms=LONG,
    rows_per_second=DOUBLE,
    messages_consumed=LONG,
    messages_behind=LONG,
    seconds_behind=DOUBLE,
    falling_behind=BOOLEAN,
)


class LagMonitor:
    """Records one row of `METRIC_COLUMNS` per micro-batch under `location`.

    Metrics come from Spark's progress reports, so monitoring adds no work to the batches. The feed
    is flagged as falling behind, and a warning is logged, if the backlog grew during a batch or
    would take more than `max_lag_seconds` to clear at that batch's throughput.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        location: str,
        max_lag_seconds: float = DEFAULT_MAX_LAG_SECONDS,
    ):
        self._spark = spark
        self._topic = topic
        self._tolerated_seconds = max_lag_seconds
        self._table = BatchTable(spark, f"{location}/batch_metrics", METRIC_COLUMNS)
        latest_row = self._table.newest(1).orderBy(desc(BATCH_ID)).first()
        self._last = latest_row.asDict() if latest_row else None

    def watch(self, query: StreamingQuery) -> None:
        """Poll a running query and record its batch metrics until it terminates."""
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self._record_recent(query)
        finally:
            self._record_recent(query)

    def record(self, progress: Mapping[str, Any]) -> None:
        """Record one progress report, skipping empty and already recorded batches."""
        batch_id = progress["batchId"]
        row_count = progress["numInputRows"]
        previous = self._last
        if not row_count or (previous and batch_id <= previous[BATCH_ID]):
            return
        duration_ms = progress["durationMs"]["triggerExecution"]
        rate = 1000 * row_count / max(duration_ms, 1)
        consumed = row_count + (previous["messages_consumed"] if previous else 0)
        backlog = self._topic.backlog(self._spark, progress, consumed)
        backlog_grew = previous is not None and backlog > previous["messages_behind"]
        metrics = {
            "started_at": to_timestamp(lit(progress["timestamp"])),
            "input_rows": row_count,
            "duration_ms": duration_ms,
            "rows_per_second": rate,
            "messages_consumed": consumed,
            "messages_behind": backlog,
            "seconds_behind": backlog / rate,
            "falling_behind": backlog_grew or backlog / rate > self._tolerated_seconds,
        }
        if metrics["falling_behind"]:
            log.warning(
                "the feed is %d messages behind after batch %d", backlog, batch_id
            )
        self._table.compact(
            lambda df: df.hint("rebalance"), before(batch_id), COMPACT_AFTER
        )
        self._table.write(constant_rows(self._spark, [metrics]), batch_id)
        self._last = {BATCH_ID: batch_id, **metrics}

    def metrics(self) -> DataFrame:
        return self._table.read()

    def _record_recent(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            self.record(json.loads(progress.json))


def run_feed_lag_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and return per-batch throughput and lag metrics."""
    feed = ArchivedFeed(spark, data_dir, output, files_per_batch)
    monitor = LagMonitor(spark, feed.topic, feed.location)
    monitor.watch(feed.start())
    return monitor.metrics()
