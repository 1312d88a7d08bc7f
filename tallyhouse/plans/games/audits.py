"""Audits of the archived Kafka topic: missing and late messages, schema drift and RTP changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    element_at,
    inline,
    isnull,
    map_entries,
    map_keys,
    reverse,
    size,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType

from tallyhouse.functions.numbers import finite_double
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.json_objects import with_json_object
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    preceding_max,
    lag_value,
    sample_for_range_bounds,
)
from tallyhouse.operators.ranking import get_latest_rows
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.plans.games.catalog import LISTING_KEY, filter_named_listings
from tallyhouse.plans.games.messages import (
    CATALOG_PARSERS,
    POSITION_COLUMNS,
    SENDING_ORDER,
    decode,
    cast_fields,
)
from tallyhouse.schemas import GAME_CATALOG, GAME_FIELDS, GAME_MESSAGES, TEXT
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.workspace import materialize

RECONCILED_FIELDS = ("rtp", "max_win", "release_year")


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report missing offsets and messages with out-of-order timestamps per Kafka partition."""
    positions = messages.select(*POSITION_COLUMNS, "sent_at")
    offset = col("kafka_offset")
    sent_at = col("sent_at")
    windowed = RangePartitionedWindow(
        sample_for_range_bounds(positions), ["kafka_partition"], [offset]
    ).scan(
        positions, offset_before=lag_value(offset), newest_before=preceding_max(sent_at)
    )
    prev_max_sent_at = col("newest_before")
    lateness = when(
        sent_at < prev_max_sent_at, seconds_between(sent_at, prev_max_sent_at)
    )
    return windowed.groupBy("kafka_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset > col("offset_before") + 1).alias("gaps"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count(lateness).alias("late_messages"),
        zeroifnull(F.max(lateness) * 1000).cast("long").alias("max_lateness_ms"),
    )


def _deduplicate_json_entries(record: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value of any duplicate key."""
    keys = map_keys(record)
    entries = map_entries(record)
    distinct_keys = array_distinct(keys)
    last_entries = transform(
        distinct_keys,
        lambda key: element_at(
            entries, -array_position(reverse(keys), key).cast("int")
        ),
    )
    return when(size(distinct_keys) == size(keys), entries).otherwise(last_entries)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level field: message, null and empty counts, and first and last seen times."""
    fields = inline(_deduplicate_json_entries(col("record"))).alias(
        "field_name", "value"
    )
    return (
        with_json_object(messages, "message_value", MapType(TEXT, TEXT), "record")
        .select("sent_at", fields)
        .groupBy("field_name")
        .agg(
            col("field_name").isin(*GAME_FIELDS).alias("declared"),
            count("*").alias("messages"),
            count_if(isnull("value")).alias("null_values"),
            count_if(col("value") == "").alias("empty_values"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def find_rtp_changes(messages: DataFrame) -> DataFrame:
    """Find messages where a listing's return to player (RTP) differs from its previous value."""
    rtp = finite_double(col("rtp")).alias("new_rtp")
    decoded = decode(messages, [*LISTING_KEY, "rtp"])
    rtp_history = materialize(
        decoded.select(*LISTING_KEY, *SENDING_ORDER, rtp).dropna()
    )
    return (
        RangePartitionedWindow(
            sample_for_range_bounds(rtp_history), LISTING_KEY, SENDING_ORDER
        )
        .scan(rtp_history, old_rtp=lag_value("new_rtp"))
        .filter(col("old_rtp") != col("new_rtp"))
        .select(*POSITION_COLUMNS, *LISTING_KEY, "sent_at", "old_rtp", "new_rtp")
    )


def compare_catalog_with_feed(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each listing's latest catalogue row with its latest message, even if rejected."""

    def get_latest_listings(df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
        listings = filter_named_listings(df).select(
            *LISTING_KEY, *RECONCILED_FIELDS, *order_by
        )
        return cast_fields(
            get_latest_rows(listings, LISTING_KEY, order_by).drop(*order_by),
            CATALOG_PARSERS,
        )

    feed_listings = get_latest_listings(
        decode(messages, [*LISTING_KEY, *RECONCILED_FIELDS]), SENDING_ORDER
    )
    outcome_labels = {"only_left": "only_catalog", "only_right": "only_feed"}
    return (
        reconcile(get_latest_listings(catalog, ("row_no",)), feed_listings, LISTING_KEY)
        .replace(outcome_labels, subset="outcome")
        .select(
            *LISTING_KEY,
            "outcome",
            col("left.rtp").alias("catalog_rtp"),
            col("right.rtp").alias("feed_rtp"),
        )
    )


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and late messages in each topic partition."""
    return audit_offsets(read_table(spark, data_dir, GAME_MESSAGES))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields present in the messages to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, GAME_MESSAGES))


def rtp_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every RTP change for each casino's listing of a game."""
    return find_rtp_changes(read_table(spark, data_dir, GAME_MESSAGES))


def catalog_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with the feed to find discrepancies."""
    return compare_catalog_with_feed(
        *read_tables(spark, data_dir, GAME_CATALOG, GAME_MESSAGES)
    )
