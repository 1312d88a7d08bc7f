"""The feed's producer, which publishes catalogue records as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tallyhouse.functions.messages import encode_json_message, message_key
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    row_number,
    sample_for_range_bounds,
)
from tallyhouse.plans.games.messages import POSITION_COLUMNS, decode
from tallyhouse.schemas import GAME_CATALOG, GAME_FIELDS
from tallyhouse.sources.csv_files import read_text_csv
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.workspace import create_scratch_dir

DEFAULT_GROUP_SIZE = 50


def with_sequence_numbers(catalog: DataFrame) -> DataFrame:
    """Add a zero-based `seq_no` column, ordered by `row_no`."""
    window = RangePartitionedWindow(sample_for_range_bounds(catalog), [], ["row_no"])
    return window.scan(catalog, seq_no=row_number()).withColumn(
        "seq_no", col("seq_no") - 1
    )


def as_messages(records: DataFrame, group_size: int = DEFAULT_GROUP_SIZE) -> DataFrame:
    """Build a keyed JSON message from each record's `seq_no` and string game fields."""
    if group_size < 1:
        raise ValueError("group_size must be at least 1")
    return records.select(
        "seq_no",
        message_key(col("seq_no"), group_size).alias("message_key"),
        encode_json_message(GAME_FIELDS).alias("message_value"),
    )


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    group_size: int = DEFAULT_GROUP_SIZE,
) -> None:
    """Publish one message per record in a catalogue CSV file or directory."""
    topic.publish(as_messages(read_text_csv(spark, csv_path, GAME_FIELDS), group_size))


def describe_published(messages: DataFrame) -> DataFrame:
    """Return each message's key and value as strings, with its main fields and null field count."""
    return decode(messages).select(
        col("message_key").cast("string"),
        col("message_value").cast("string"),
        "casino",
        "game",
        "rtp",
        sum(isnull(name).cast("int") for name in GAME_FIELDS).alias("null_fields"),
    )


def catalog_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload for each catalogue row."""
    value = encode_json_message(GAME_FIELDS).cast("string").alias("message_value")
    return read_table(spark, data_dir, GAME_CATALOG).select("row_no", value)


def catalog_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's message key, for tracing messages back to source rows."""
    key = (
        message_key(col("seq_no"), DEFAULT_GROUP_SIZE)
        .cast("string")
        .alias("message_key")
    )
    return with_sequence_numbers(read_table(spark, data_dir, GAME_CATALOG)).select(
        "row_no", key
    )


def catalog_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalogue to a folder topic and return each listing's partition and offset."""
    topic = FolderTopic(f"{output or create_scratch_dir(spark, 'feed')}/topic")
    topic.publish(
        as_messages(with_sequence_numbers(read_table(spark, data_dir, GAME_CATALOG)))
    )
    published = decode(topic.read(spark), ["casino", "game"])
    return published.select(
        *POSITION_COLUMNS, col("message_key").cast("string"), "casino", "game"
    )
