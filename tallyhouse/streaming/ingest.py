"""Ingest game feed messages into detail rows and per-batch category aggregates."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import files
from tallyhouse.plans.games.messages import details
from tallyhouse.plans.games.publishing import DEFAULT_GROUP_SIZE, publish_csv
from tallyhouse.plans.games.sinks import FeedSink, FolderSink, store_batch
from tallyhouse.plans.games.stored_feed import (
    category_tier_summary,
    category_totals,
    compact_details,
    cross_check,
    newest_aggregates,
    rolled_up_aggregates,
)
from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    get_archive_path,
    start_stream,
    resolve_stream_dir,
)


def start_feed(
    spark: SparkSession,
    topic: Topic,
    sink: FeedSink,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Start the feed from the topic's earliest offset, or resume from its checkpoint."""
    required_args = {"topic": topic, "sink": sink, "checkpoint": checkpoint}
    missing = [name for name, value in required_args.items() if not value]
    if missing:
        raise ValueError(f"the feed needs a {' and a '.join(missing)}")
    sink.create_if_absent()
    details_df = details(topic.stream(spark))
    return start_stream(details_df, partial(store_batch, sink), checkpoint, follow)


def run_from_csv(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    sink: FeedSink,
    checkpoint: str,
    group_size: int = DEFAULT_GROUP_SIZE,
    republish: bool = False,
) -> DataFrame:
    """Publish the catalog CSV, consume the topic into the sink, and summarize the detail table.

    A successful publish writes a marker file to the checkpoint directory. A rerun with the same
    CSV path then only resumes the stream, unless `republish` is set.
    """
    source_path = files.qualify_path(spark, csv_path)
    marker_path = f"{checkpoint}/published/{hashlib.sha256(source_path.encode()).hexdigest()}.json"
    is_published = files.exists(spark, marker_path)
    if republish or not is_published:
        publish_csv(spark, csv_path, topic, group_size)
    if not is_published:
        files.create_json(spark, marker_path, {"csv": source_path})
    start_feed(spark, topic, sink, checkpoint).awaitTermination()
    return category_tier_summary(sink)


class ArchivedFeed:
    """A feed configured to replay the archived topic into tables under one directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        location: str | None,
        files_per_batch: int,
    ):
        self._spark = spark
        self.location = resolve_stream_dir(spark, location)
        self.topic = FolderTopic(
            get_archive_path(spark, data_dir, GAME_MESSAGES), files_per_batch
        )
        self.sink = FolderSink(spark, self.location)

    def start(self, sink: FeedSink | None = None) -> StreamingQuery:
        return start_feed(
            self._spark, self.topic, sink or self.sink, f"{self.location}/checkpoint"
        )

    def run(self) -> FolderSink:
        self.start().awaitTermination()
        return self.sink


def run_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and return the detail table."""
    return ArchivedFeed(spark, data_dir, output, files_per_batch).run().details()


def run_feed_aggregate_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and roll up the per-batch aggregates."""
    return rolled_up_aggregates(
        ArchivedFeed(spark, data_dir, output, files_per_batch).run()
    )


def run_feed_batch_aggregates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and return the aggregate table."""
    return ArchivedFeed(spark, data_dir, output, files_per_batch).run().aggregates()


def run_feed_latest_aggregates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and return the ten latest aggregate rows."""
    return newest_aggregates(
        ArchivedFeed(spark, data_dir, output, files_per_batch).run()
    )


def run_feed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic and reconcile the detail and aggregate tables."""
    return cross_check(ArchivedFeed(spark, data_dir, output, files_per_batch).run())


def run_feed_sink_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the archived topic, then compact the detail table's small files."""
    sink = ArchivedFeed(spark, data_dir, output, files_per_batch).run()
    file_counts = compact_details(sink)
    return category_totals(sink).join(file_counts, "game_category", "left")
