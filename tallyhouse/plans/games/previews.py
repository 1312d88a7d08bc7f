"""Dry-run each stage of the feed against the archived topic, without writing any output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, lit

from tallyhouse.operators.frames import prepend_constants
from tallyhouse.plans.games.messages import (
    MEASURED_FIELDS,
    POSITION_COLUMNS,
    get_accepted_messages,
    category_measures,
    decode,
    details,
)
from tallyhouse.plans.games.sinks import with_audit_columns
from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.sources.tables import read_table


def decode_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, valid JSON objects and non-null casinos per Kafka partition."""
    return (
        decode(read_table(spark, data_dir, GAME_MESSAGES), ["casino"])
        .groupBy("kafka_partition")
        .agg(
            count("*").alias("messages"),
            count_if("is_object").alias("objects"),
            count("casino").alias("with_casino"),
        )
    )


def message_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's casino, game and provider with its partition, offset and timestamp."""
    fields = ["casino", "game", "provider"]
    decoded = decode(read_table(spark, data_dir, GAME_MESSAGES), fields)
    return decoded.select(*fields, *POSITION_COLUMNS, "sent_at")


def messages_with_casino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the message index by the feed's first validation rule: `casino` is not null."""
    return message_index(spark, data_dir).filter(isnotnull("casino"))


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows that the feed would write."""
    return details(read_table(spark, data_dir, GAME_MESSAGES))


def detail_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and load timestamp that a folder sink would assign to each accepted message."""
    return with_audit_columns(
        get_accepted_messages(
            read_table(spark, data_dir, GAME_MESSAGES), POSITION_COLUMNS
        )
    )


def accepted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the detail table."""
    messages = read_table(spark, data_dir, GAME_MESSAGES)
    return get_accepted_messages(messages, POSITION_COLUMNS).agg(
        count("*").alias("events")
    )


def accepted_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the detail table per risk tier."""
    tiers = get_accepted_messages(
        read_table(spark, data_dir, GAME_MESSAGES), ["risk_tier"]
    )
    return tiers.groupBy("risk_tier").agg(count("*").alias("events"))


def category_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean RTP and mean maximum win of accepted messages per category."""
    accepted = get_accepted_messages(
        read_table(spark, data_dir, GAME_MESSAGES), MEASURED_FIELDS
    )
    return accepted.groupBy("game_category").agg(*category_measures())


def single_batch_aggregates(
    spark: SparkSession, data_dir: str, batch_id: int = 0
) -> DataFrame:
    """Return the aggregates that the feed would write if the whole archive were one batch."""
    return prepend_constants(
        category_averages(spark, data_dir), batch_id=lit(batch_id).cast("long")
    )
