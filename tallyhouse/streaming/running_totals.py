"""Running aggregates over the whole stream, held in Spark's state store and upserted on change.

No watermark is set, so late messages are never dropped. This is affordable because state grows
with the number of categories or time periods, not with message volume. Partial aggregation in
each task reduces a hot key to a few rows before it reaches the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from tallyhouse.operators import moments
from tallyhouse.plans.games.messages import (
    MEASURED_FIELDS,
    get_accepted_messages,
    category_measures,
)
from tallyhouse.schemas import ARRAY_VALUES, GAME_MESSAGES
from tallyhouse.sources.batch_tables import UpsertTable
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    replay_table,
    run_stream,
    resolve_stream_dir,
)

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame, key_columns: Sequence[str], location: str, follow: bool
) -> UpsertTable:
    table = UpsertTable(
        aggregate_df.sparkSession, location, aggregate_df.schema, key_columns
    )
    run_stream(aggregate_df, table.upsert, location, follow, "update")
    return table


def keep_category_totals(
    messages: DataFrame, location: str, follow: bool = False
) -> UpsertTable:
    """Maintain running counts and means of accepted messages per category."""
    totals = (
        get_accepted_messages(messages, MEASURED_FIELDS)
        .groupBy("game_category")
        .agg(*category_measures(), count("max_win").alias("max_win_count"))
    )
    return _upsert_streaming_aggregate(
        totals, ["game_category"], f"{location}/category_totals", follow
    )


def keep_tier_windows(
    messages: DataFrame, location: str, follow: bool = False
) -> UpsertTable:
    """Maintain accepted message counts per risk tier in sliding windows over `sent_at`."""
    counts = (
        get_accepted_messages(messages, ["sent_at", "risk_tier"])
        .groupBy(window("sent_at", WINDOW_LENGTH, WINDOW_SLIDE), "risk_tier")
        .agg(count("*").alias("events"))
        .select(col("window.start").alias("window_start"), "risk_tier", "events")
    )
    return _upsert_streaming_aggregate(
        counts, ["window_start", "risk_tier"], f"{location}/tier_windows", follow
    )


def keep_daily_statistics(
    values: DataFrame, location: str, follow: bool = False
) -> UpsertTable:
    """Maintain exact statistics per load date as values arrive."""
    statistics = moments.statistics(moments.states(values, "x", ["load_date"]))
    return _upsert_streaming_aggregate(
        statistics, ["load_date"], f"{location}/daily_statistics", follow
    )


def stream_category_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archived topic and return cumulative totals per category."""
    stream_df = replay_table(
        spark, data_dir, GAME_MESSAGES, files_per_batch, state_partitions
    )
    return keep_category_totals(stream_df, resolve_stream_dir(spark, output)).read()


def stream_tier_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the archived topic into one-hour windows that slide every 15 minutes."""
    stream_df = replay_table(
        spark, data_dir, GAME_MESSAGES, files_per_batch, state_partitions
    )
    return keep_tier_windows(stream_df, resolve_stream_dir(spark, output)).read()


def stream_array_moments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the array values and return statistics per load date."""
    stream_df = replay_table(
        spark, data_dir, ARRAY_VALUES, files_per_batch, state_partitions
    )
    return keep_daily_statistics(stream_df, resolve_stream_dir(spark, output)).read()
