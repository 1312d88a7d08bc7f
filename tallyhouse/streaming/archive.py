"""Append-only stream archives, for consumers that need neither batch IDs nor aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.games.messages import details
from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    replay_table,
    resolve_stream_dir,
    with_trigger,
)


def append_to_files(
    stream_df: DataFrame, folder: str, checkpoint: str, follow: bool = False
) -> DataFrame:
    """Write a stream to Spark's exactly-once Parquet sink and return the sink's contents."""
    writer = with_trigger(stream_df.writeStream.format("parquet"), follow)
    writer.start(folder, checkpointLocation=checkpoint).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(folder)


def archive_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all raw messages into an archive that batch jobs can read as a table."""
    messages = replay_table(spark, data_dir, GAME_MESSAGES, files_per_batch)
    location = resolve_stream_dir(spark, output)
    folder = table_path(location, GAME_MESSAGES)
    archived_df = append_to_files(messages, folder, f"{location}/archive_checkpoint")
    return archived_df.selectExpr(
        "kafka_partition", "kafka_offset", "sent_at", "md5(message_value) AS value_md5"
    )


def stream_detail_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the archived topic to plain Parquet, applying only the feed's detail transform."""
    details_df = details(replay_table(spark, data_dir, GAME_MESSAGES, files_per_batch))
    folder = f"{resolve_stream_dir(spark, output)}/detail_rows"
    return append_to_files(details_df, f"{folder}/files", f"{folder}/checkpoint")
