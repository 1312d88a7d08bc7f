"""Helpers for running checkpointed streaming queries and replaying archived tables as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse import files
from tallyhouse.schemas import TableSpec
from tallyhouse.session import with_shuffle_partitions
from tallyhouse.sources.tables import table_path
from tallyhouse.workspace import create_scratch_dir

FILES_PER_BATCH = 1000

BatchWriter = Callable[[DataFrame, int], None]


def with_trigger(writer: DataStreamWriter, follow: bool) -> DataStreamWriter:
    """Apply the `availableNow` trigger, unless `follow` is set to keep the query running."""
    return writer if follow else writer.trigger(availableNow=True)


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    follow: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `write_batch` must be idempotent for a given batch ID."""
    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    return with_trigger(writer, follow).start(checkpointLocation=checkpoint)


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    location: str,
    follow: bool = False,
    output_mode: str = "append",
) -> None:
    """Call `start_stream` with a checkpoint under `location` and wait for termination."""
    query = start_stream(
        stream_df, write_batch, f"{location}/checkpoint", follow, output_mode
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_archive_path(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Return a table's path for the file stream source, which needs a glob for a single file."""
    path = table_path(data_dir, table)
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}" if files.is_file(spark, path) else path


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    files_per_batch: int,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream an archived table in place, with up to `files_per_batch` files per micro-batch."""
    session = (
        with_shuffle_partitions(spark, state_partitions) if state_partitions else spark
    )
    reader = session.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(get_archive_path(spark, data_dir, table))


def resolve_stream_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new scratch directory, for a replay's tables and checkpoint."""
    return output or create_scratch_dir(spark, "stream")
