"""Folder and database sinks for the feed's detail and per-batch aggregate tables.

All writes are idempotent, so a stream that fails between the detail and aggregate writes can
safely replay the whole batch on restart.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.messages import message_id
from tallyhouse.plans.games.messages import (
    AGGREGATE_COLUMNS,
    DETAIL_COLUMNS,
    POSITION_COLUMNS,
    category_measures,
)
from tallyhouse.schemas import TIMESTAMP, LONG, columns
from tallyhouse.sources.batch_tables import BATCH_ID, BatchTable
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.profiles import Profile

DETAIL_TABLE = "game_details"
AGGREGATE_TABLE = "category_batches"


class FeedSink(Protocol):
    def create_if_absent(self) -> None: ...

    def write_details(self, details: DataFrame, batch_id: int) -> None: ...

    def write_aggregates(self, aggregates: DataFrame, batch_id: int) -> None: ...

    def details(self) -> DataFrame:
        """Read the detail table: a unique `id`, `DETAIL_COLUMNS`, then `processed_at`."""

    def aggregates(self) -> DataFrame:
        """Read the aggregate table: `batch_id`, `AGGREGATE_COLUMNS`, then `created_at`."""

    def recent_aggregates(self, min_rows: int) -> DataFrame:
        """Return a subset of `aggregates` that includes at least the latest `min_rows` rows."""


def store_batch(sink: FeedSink, details: DataFrame, batch_id: int) -> None:
    """Write one batch's detail rows and then its aggregates, skipping empty batches."""
    details.persist()
    try:
        if not details.isEmpty():
            sink.write_details(details, batch_id)
            aggregates = details.groupBy("game_category").agg(*category_measures())
            sink.write_aggregates(aggregates, batch_id)
    finally:
        details.unpersist()


def with_audit_columns(details: DataFrame) -> DataFrame:
    """Prepend an `id` that is stable across replays and append a `processed_at` timestamp."""
    row_id = message_id(*map(col, POSITION_COLUMNS)).alias("id")
    return details.select(row_id, "*", current_timestamp().alias("processed_at"))


def with_write_time(aggregates: DataFrame) -> DataFrame:
    return aggregates.withColumn("created_at", current_timestamp())


class FolderSink:
    """Sink that stores the detail and aggregate tables as Parquet under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.detail_table = BatchTable(
            spark,
            f"{location}/{DETAIL_TABLE}",
            StructType(
                [*columns(id=LONG), *DETAIL_COLUMNS, *columns(processed_at=TIMESTAMP)]
            ),
        )
        self.aggregate_table = BatchTable(
            spark,
            f"{location}/{AGGREGATE_TABLE}",
            StructType([*AGGREGATE_COLUMNS, *columns(created_at=TIMESTAMP)]),
        )

    def create_if_absent(self) -> None:
        self.detail_table.create_if_absent()
        self.aggregate_table.create_if_absent()

    def write_details(self, details: DataFrame, batch_id: int) -> None:
        self.detail_table.write(with_audit_columns(details), batch_id)

    def write_aggregates(self, aggregates: DataFrame, batch_id: int) -> None:
        self.aggregate_table.write(with_write_time(aggregates), batch_id)

    def details(self) -> DataFrame:
        return self.detail_table.read().drop(BATCH_ID)

    def aggregates(self) -> DataFrame:
        return self.aggregate_table.read()

    def recent_aggregates(self, min_rows: int) -> DataFrame:
        return self.aggregate_table.newest(min_rows)


class DatabaseSink:
    """Sink that stores both tables in a profile's database, which generates ids and timestamps."""

    def __init__(self, spark: SparkSession, profile: Profile):
        self.detail_table = DatabaseTable(
            spark,
            profile,
            DETAIL_TABLE,
            DETAIL_COLUMNS,
            key=POSITION_COLUMNS,
            id_column="id",
            time_column="processed_at",
        )
        self.aggregate_table = DatabaseTable(
            spark,
            profile,
            AGGREGATE_TABLE,
            StructType([*columns(batch_id=LONG), *AGGREGATE_COLUMNS]),
            key=(BATCH_ID, "game_category"),
            time_column="created_at",
        )

    def create_if_absent(self) -> None:
        self.detail_table.create_if_absent()
        self.aggregate_table.create_if_absent()

    def write_details(self, details: DataFrame, batch_id: int) -> None:
        self.detail_table.append_once(details)

    def write_aggregates(self, aggregates: DataFrame, batch_id: int) -> None:
        self.aggregate_table.append_once(aggregates.withColumn(BATCH_ID, lit(batch_id)))

    def details(self) -> DataFrame:
        return self.detail_table.read(split_on="id")

    def aggregates(self) -> DataFrame:
        return self.aggregate_table.read(split_on=BATCH_ID)

    def recent_aggregates(self, min_rows: int) -> DataFrame:
        return self.aggregates()
