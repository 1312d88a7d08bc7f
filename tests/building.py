"""Helpers for building test data and overriding Spark settings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import TableSpec

START_TIME = datetime(2025, 9, 1)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    table_or_ddl: TableSpec | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(
    path: Path | str, table: TableSpec, rows: Iterable[Mapping | Sequence]
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def deal(
    opportunity_id: str | None, stage: str | None = "Won", value=None, **other
) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "sales_agent": "Ada",
        "product": "Gear",
        "account": "Acme",
        "deal_stage": stage,
        "close_value": None if value is None else Decimal(value),
        **other,
    }


def make_change(change_id: int, minute: float, *deal_args, **other) -> dict:
    changed_at = START_TIME + timedelta(minutes=minute)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        **deal(*deal_args, **other),
    }


def payload(**overrides) -> bytes:
    """Build a JSON message payload, applying `overrides` to defaults that the feed accepts."""
    defaults = {
        "casino": "Ruby",
        "game": "Reels",
        "rtp": "96.5",
        "game_category": "slots",
    }
    return json.dumps({**defaults, **overrides}, ensure_ascii=False).encode()


def make_message(
    offset: int, value: bytes | None, minute: float = 0, partition: int = 0
) -> dict:
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "sent_at": START_TIME + timedelta(minutes=minute),
        "message_value": value,
    }
