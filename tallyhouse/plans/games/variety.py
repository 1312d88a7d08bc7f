"""Estimate distinct games per casino from mergeable daily HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from tallyhouse.operators.sketches import distinct_sketch, merge_bucket_key
from tallyhouse.plans.games.messages import get_accepted_messages
from tallyhouse.schemas import BYTES, DATE, GAME_MESSAGES, LONG, TEXT, columns
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import create_scratch_dir

SUMMARY_COLUMNS = columns(casino=TEXT, day=DATE, events=LONG, games=BYTES)


class DailyGameSketches:
    """Accepted message counts and game sketches per casino and day, stored under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(
            spark, f"{location}/game_sketches", SUMMARY_COLUMNS, "day"
        )

    def refresh(self, messages: DataFrame) -> None:
        """Overwrite the partition for each day in `messages`, which must contain complete days."""
        summaries = (
            get_accepted_messages(messages, ["casino", "game", "sent_at"])
            .select(
                "casino",
                "game",
                col("sent_at").cast("date").alias("day"),
                merge_bucket_key(),
            )
            .groupBy("casino", "day", "_lane")
            .agg(
                count("*").alias("events"), distinct_sketch(col("game")).alias("games")
            )
            .groupBy("casino", "day")
            .agg(F.sum("events").alias("events"), hll_union_agg("games").alias("games"))
        )
        self._table.replace_partitions(summaries.hint("rebalance", "day"))

    def per_casino(self) -> DataFrame:
        """Return each casino's exact message and active-day totals and estimated distinct games."""
        return (
            self._table.read()
            .groupBy("casino")
            .agg(
                F.sum("events").alias("events"),
                count("*").alias("active_days"),
                hll_sketch_estimate(hll_union_agg("games")).alias("games_estimate"),
            )
        )


def approx_games_per_casino(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily sketches from the archived topic and estimate distinct games per casino."""
    sketches = DailyGameSketches(spark, output or create_scratch_dir(spark, "sketches"))
    sketches.refresh(read_table(spark, data_dir, GAME_MESSAGES))
    return sketches.per_casino()
