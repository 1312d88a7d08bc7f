"""Streaming tables of the latest record per listing and of all distinct feed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, sha2, unhex

from tallyhouse.operators.ranking import get_latest_rows, deduplicate_within_batches
from tallyhouse.plans.games.catalog import LISTING_KEY
from tallyhouse.plans.games.messages import (
    POSITION_COLUMNS,
    SENDING_ORDER,
    get_accepted_messages,
)
from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.sources.batch_tables import BATCH_ID, BatchTable, UpsertTable
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    replay_table,
    run_stream,
    resolve_stream_dir,
)


def keep_current_listings(
    messages: DataFrame, location: str, follow: bool = False
) -> UpsertTable:
    """Upsert the latest accepted message for each casino and game.

    The table ranks each listing's rows by send order, so a late-arriving message never overwrites
    a newer one and the stream itself is stateless.
    """
    listings = get_accepted_messages(
        messages,
        [*LISTING_KEY, "provider", "game_category", "rtp", "risk_tier", *SENDING_ORDER],
    ).filter(isnotnull("game"))
    folder = f"{location}/current_listings"
    table = UpsertTable(
        messages.sparkSession, folder, listings.schema, LISTING_KEY, SENDING_ORDER
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_rows(batch_df, LISTING_KEY, SENDING_ORDER), batch_id)

    run_stream(listings, upsert_batch, folder, follow)
    return table


def keep_distinct_payloads(
    messages: DataFrame, location: str, follow: bool = False
) -> BatchTable:
    """Append each accepted payload once, regardless of how far apart its duplicates arrive.

    The state store holds one SHA-256 digest per distinct payload. Each task deduplicates locally
    before the shuffle, so that a heavily repeated payload does not overload a single task.
    """
    payloads = get_accepted_messages(
        messages, ["message_value", *LISTING_KEY, *POSITION_COLUMNS]
    )
    payloads = payloads.withColumn("digest", unhex(sha2("message_value", 256)))
    distinct_payloads = (
        deduplicate_within_batches(payloads, "digest", "kafka_offset")
        .dropDuplicates(["digest"])
        .select(
            col("message_value").cast("string").alias("payload"),
            *LISTING_KEY,
            *POSITION_COLUMNS,
        )
    )
    folder = f"{location}/distinct_payloads"
    table = BatchTable(messages.sparkSession, folder, distinct_payloads.schema)
    run_stream(distinct_payloads, table.write, folder, follow)
    return table


def stream_current_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the archived topic into the current listings table."""
    messages = replay_table(spark, data_dir, GAME_MESSAGES, files_per_batch)
    return keep_current_listings(messages, resolve_stream_dir(spark, output)).read()


def stream_distinct_payloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archived topic into the distinct payloads table."""
    messages = replay_table(
        spark, data_dir, GAME_MESSAGES, files_per_batch, state_partitions
    )
    return (
        keep_distinct_payloads(messages, resolve_stream_dir(spark, output))
        .read()
        .drop(BATCH_ID)
    )
