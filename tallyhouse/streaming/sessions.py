"""Sessionize each casino's messages to detect gaps in its feed.

Spark's session windows either drop late messages at a watermark or re-emit every session after
each batch, and they shuffle all of a casino's messages to one task. This stream pre-aggregates
messages into 30-minute slots instead. A slot is no longer than the session gap, so it never spans
two sessions, and sessions can be derived from at most 48 rows per casino per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lag, lit, window

from tallyhouse.plans.games.messages import decode
from tallyhouse.schemas import TIMESTAMP_NTZ, GAME_MESSAGES, LONG, TEXT, columns
from tallyhouse.sources.batch_tables import BATCH_ID, COMPACT_AFTER, BatchTable, before
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    replay_table,
    run_stream,
    resolve_stream_dir,
)

SESSION_GAP = "30 minutes"
SLOT_COLUMNS = columns(
    casino=TEXT,
    slot=TIMESTAMP_NTZ,
    first_sent=TIMESTAMP_NTZ,
    last_sent=TIMESTAMP_NTZ,
    messages=LONG,
)


def _merge_intervals(
    intervals: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    return intervals.groupBy("casino", group_column).agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("messages").alias("messages"),
        *extra_aggs,
    )


class CasinoSessions:
    """Tracks casino sessions, storing slot aggregates and the checkpoint under `location`."""

    def __init__(
        self, spark: SparkSession, location: str, compact_after: int = COMPACT_AFTER
    ):
        self._compact_after = compact_after
        self._folder = f"{location}/casino_activity"
        self._slots = BatchTable(spark, self._folder, SLOT_COLUMNS)

    def consume(self, messages: DataFrame, follow: bool = False) -> None:
        """Ingest every message with a non-null casino, including those the feed rejects."""
        intervals = (
            decode(messages, ["casino"])
            .filter(isnotnull("casino"))
            .select(
                "casino",
                window("sent_at", SESSION_GAP)["start"].alias("slot"),
                col("sent_at").alias("first_sent"),
                col("sent_at").alias("last_sent"),
                lit(1).alias("messages"),
            )
        )
        run_stream(intervals, self._write_slots, self._folder, follow)

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones, split at gaps longer than `SESSION_GAP`."""
        casino_window = Window.partitionBy("casino").orderBy("slot")
        session_expiry = lag("last_sent").over(casino_window) + expr(
            f"INTERVAL {SESSION_GAP}"
        )
        sessionized = (
            _merge_intervals(self._slots.read(), "slot")
            .withColumn("after_silence", col("first_sent") > session_expiry)
            .withColumn("session", count_if("after_silence").over(casino_window))
        )
        return _merge_intervals(sessionized, "session").drop("session")

    def _write_slots(self, intervals: DataFrame, batch_id: int) -> None:
        def merge_slots(slots: DataFrame) -> DataFrame:
            return _merge_intervals(slots, "slot", F.max(BATCH_ID).alias(BATCH_ID))

        self._slots.compact(merge_slots, before(batch_id), at_least=self._compact_after)
        self._slots.write(_merge_intervals(intervals, "slot"), batch_id)


def stream_casino_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the archived topic and return each casino's sessions."""
    sessionizer = CasinoSessions(spark, resolve_stream_dir(spark, output))
    sessionizer.consume(replay_table(spark, data_dir, GAME_MESSAGES, files_per_batch))
    return sessionizer.sessions()
