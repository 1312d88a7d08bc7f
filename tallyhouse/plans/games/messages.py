"""Decode, cast, validate and classify feed messages.

All transformations are stateless and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, octet_length, when

from tallyhouse.functions.numbers import any_double, lenient_double, lenient_int
from tallyhouse.functions.risk import risk_tier
from tallyhouse.functions.text import flag
from tallyhouse.operators.json_objects import with_json_object
from tallyhouse.schemas import (
    BOOLEAN,
    DOUBLE,
    GAME_FIELDS,
    GAME_MESSAGES,
    INT,
    LONG,
    TEXT,
    columns,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir

# Minimum return to player (RTP), in percent, that the feed accepts.
MINIMUM_RTP = 96.0

POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
SENDING_ORDER = ("sent_at", *POSITION_COLUMNS)
MEASURED_FIELDS = ("game_category", "rtp", "max_win")
QUARANTINE_TABLE = "rejected_messages"

# Parsers for the feed's non-string fields. The catalogue parsers accept more numeric formats.
_NUMBER_FIELDS = ("rtp", "min_bet", "max_win", "max_multiplier")
FIELD_PARSERS = {
    **dict.fromkeys(_NUMBER_FIELDS, lenient_double),
    "release_year": lenient_int,
    "mobile_compatible": flag,
}
CATALOG_PARSERS = FIELD_PARSERS | dict.fromkeys(_NUMBER_FIELDS, any_double)

DETAIL_COLUMNS = columns(
    casino=TEXT,
    game=TEXT,
    provider=TEXT,
    rtp=DOUBLE,
    volatility=TEXT,
    jackpot=TEXT,
    game_type=TEXT,
    game_category=TEXT,
    min_bet=DOUBLE,
    max_win=DOUBLE,
    release_year=INT,
    mobile_compatible=BOOLEAN,
    max_multiplier=DOUBLE,
    risk_tier=TEXT,
    kafka_offset=LONG,
    kafka_partition=INT,
)

AGGREGATE_COLUMNS = columns(
    game_category=TEXT, event_count=LONG, avg_rtp=DOUBLE, avg_max_win=DOUBLE
)


def decode(messages: DataFrame, fields: Sequence[str] = GAME_FIELDS) -> DataFrame:
    """Add `is_object` and the given JSON fields as strings; fewer fields parse faster.

    If the payload is not a single JSON object, every field is null.
    """
    schema = columns(**dict.fromkeys(fields, TEXT))
    return with_json_object(messages, "message_value", schema, "record").select(
        *messages.columns, isnotnull("record").alias("is_object"), "record.*"
    )


def cast_fields(
    listings: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]] = FIELD_PARSERS,
) -> DataFrame:
    """Cast the numeric and boolean fields that are present; unparseable values become null."""
    applicable_parsers = {
        name: parse for name, parse in parsers.items() if name in listings.columns
    }
    return listings.withColumns(
        {name: parse(col(name)) for name, parse in applicable_parsers.items()}
    )


def get_rejection_reason() -> Column:
    """Return a typed listing's rejection reason, or null if valid. NaN passes the RTP check."""
    return (
        when(isnull("casino"), "no_casino")
        .when(isnull("rtp"), "no_rtp")
        .when(col("rtp") < MINIMUM_RTP, "low_rtp")
        .when(isnull("game_category"), "no_category")
    )


def _decode_for_validation(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    required_fields = dict.fromkeys(["casino", "rtp", "game_category", *fields])
    return cast_fields(decode(messages, list(required_fields)))


def get_accepted_messages(
    messages: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Select `output_columns` (typed fields, envelope or `risk_tier`) from accepted messages."""
    fields = [name for name in output_columns if name in GAME_FIELDS]
    needs_risk_tier = "risk_tier" in output_columns
    accepted = _decode_for_validation(
        messages, fields + ["volatility"] * needs_risk_tier
    ).filter(get_rejection_reason().isNull())
    if needs_risk_tier:
        accepted = accepted.withColumn(
            "risk_tier", risk_tier(col("rtp"), col("volatility"))
        )
    return accepted.select(*output_columns)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return rejected messages unchanged, with the first failed check as `reason`."""
    reason = (
        when(isnull("message_value"), "no_value")
        .when(~col("is_object"), "not_an_object")
        .otherwise(get_rejection_reason())
    )
    validation_results = _decode_for_validation(messages, []).select(
        *messages.columns, reason.alias("reason")
    )
    return validation_results.filter(isnotnull("reason"))


def details(messages: DataFrame) -> DataFrame:
    """Return one detail row per accepted message."""
    return get_accepted_messages(messages, DETAIL_COLUMNS.fieldNames())


def category_measures() -> list[Column]:
    """Return per-category aggregates of `MEASURED_FIELDS`. Means skip nulls; the count doesn't."""
    return [
        count("*").alias("event_count"),
        avg("rtp").alias("avg_rtp"),
        avg("max_win").alias("avg_max_win"),
    ]


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer: each message's partition, offset and 20 declared string fields."""
    return decode(read_table(spark, data_dir, GAME_MESSAGES)).select(
        *POSITION_COLUMNS, *GAME_FIELDS
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected messages with their raw payloads, and list their rejection reasons."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "quarantine"))
    warehouse.replace(
        QUARANTINE_TABLE,
        get_rejected_messages(read_table(spark, data_dir, GAME_MESSAGES)),
        None,
    )
    payload_size = octet_length("message_value").alias("value_bytes")
    return warehouse.scan(QUARANTINE_TABLE).select(
        *POSITION_COLUMNS, "reason", payload_size
    )
