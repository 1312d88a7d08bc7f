"""Repair and redrive quarantined messages that were rejected only for formatting errors."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import MapType

from tallyhouse.operators.json_objects import with_json_object
from tallyhouse.plans.games.messages import (
    DETAIL_COLUMNS,
    POSITION_COLUMNS,
    QUARANTINE_TABLE,
    get_accepted_messages,
    category_measures,
    get_rejected_messages,
)
from tallyhouse.plans.games.sinks import FolderSink, with_audit_columns, with_write_time
from tallyhouse.plans.games.stored_feed import (
    ALL_HOURS,
    backfill_absent_aggregates,
    backfill_absent_details,
)
from tallyhouse.schemas import GAME_FIELDS, GAME_MESSAGES, TEXT
from tallyhouse.sources.batch_tables import BATCH_ID, before
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import materialize_with_metrics, create_scratch_dir

RECOVERED_TABLE = "recovered_messages"
# Redrive batch ids count down from below the hourly range to avoid stream and backfill ids.
REDRIVE_BATCHES = before(ALL_HOURS.start)

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Fix three known formatting errors; unparseable payloads become null.

    Unwrap arrays containing a single object. Lowercase ASCII letters in field names, keeping the
    last value if names collide. In `rtp`, strip a trailing percent sign and replace commas with
    decimal points.
    """
    payload = col("message_value").cast("string")
    unwrapped = when(
        is_valid_utf8(payload), regexp_replace(payload, _JSON_ARRAY_PATTERN, "$1")
    )
    parsed = with_json_object(
        messages.withColumn("message_value", unwrapped),
        "message_value",
        MapType(TEXT, TEXT),
        "map",
    )

    def lowercase_ascii(name: Column) -> Column:
        return translate(name, string.ascii_uppercase, string.ascii_lowercase)

    reversed_entries = parsed.withColumns(
        {
            "names": reverse(transform(map_keys("map"), lowercase_ascii)),
            "values": reverse(map_values("map")),
        }
    )
    fields = {
        name: get("values", array_position("names", name).cast("int") - 1)
        for name in GAME_FIELDS
    }
    fields["rtp"] = translate(regexp_replace(fields["rtp"], r"%\z", ""), ",", ".")
    json_value = to_json(struct(*[field.alias(name) for name, field in fields.items()]))
    repaired = explode(array(when(isnotnull("names"), json_value.cast("binary"))))
    return reversed_entries.withColumn("message_value", repaired).select(
        *messages.columns
    )


def redrive(quarantine: Warehouse, sink: FolderSink) -> None:
    """Repair quarantined messages and move the valid ones to both sink tables as a new batch.

    `RECOVERED_TABLE` records their original rejection reasons. The batch is committed once its
    aggregates are written, and the quarantine is updated last. An interrupted run is therefore
    safe to retry: the next run either rewrites the same batch or has nothing to add.
    """
    quarantined = quarantine.scan(QUARANTINE_TABLE)
    output_columns = [*DETAIL_COLUMNS.fieldNames(), "reason"]
    recovered, metrics = materialize_with_metrics(
        get_accepted_messages(repair_messages(quarantined), output_columns),
        rows=count("*"),
    )
    if not metrics.get("rows") and quarantine.exists(RECOVERED_TABLE):
        return
    _write_to_sink(recovered.drop("reason"), sink)
    recovery_log = recovered.select(*POSITION_COLUMNS, "reason")
    if quarantine.exists(RECOVERED_TABLE):
        recovery_log = recovery_log.union(quarantine.scan(RECOVERED_TABLE)).distinct()
    quarantine.replace(RECOVERED_TABLE, recovery_log, None)
    remaining = quarantined.join(
        recovered.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
    )
    quarantine.replace(QUARANTINE_TABLE, remaining.select(*quarantined.columns), None)


def _write_to_sink(details: DataFrame, sink: FolderSink) -> None:
    min_batch_id = (
        sink.aggregate_table.read(REDRIVE_BATCHES).agg(F.min(BATCH_ID)).first()[0]
    )
    committed_batches = range(
        min_batch_id or REDRIVE_BATCHES.stop, REDRIVE_BATCHES.stop
    )
    next_batch = range(committed_batches.start - 1, committed_batches.start)
    new_details = details.join(
        sink.detail_table.read(committed_batches), list(POSITION_COLUMNS), "left_anti"
    )
    new_details = new_details.withColumn(BATCH_ID, lit(next_batch.start))
    sink.detail_table.rewrite(with_audit_columns(new_details), next_batch)
    aggregates = new_details.groupBy(BATCH_ID, "game_category").agg(
        *category_measures()
    )
    sink.aggregate_table.rewrite(with_write_time(aggregates), next_batch)


def feed_redrive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and redrive quarantined messages, and return the detail rows recovered so far."""
    location = output or create_scratch_dir(spark, "feed")
    messages = read_table(spark, data_dir, GAME_MESSAGES)
    sink = FolderSink(spark, location)
    quarantine = Warehouse(spark, location)
    backfill_absent_details(messages, sink)
    backfill_absent_aggregates(messages, sink)
    if not quarantine.exists(QUARANTINE_TABLE):
        quarantine.replace(QUARANTINE_TABLE, get_rejected_messages(messages), None)
    redrive(quarantine, sink)
    report_columns = ["casino", "game", "game_category", "rtp", "max_win", "risk_tier"]
    details = sink.detail_table.read(REDRIVE_BATCHES).select(
        *POSITION_COLUMNS, *report_columns
    )
    return quarantine.scan(RECOVERED_TABLE).join(details, list(POSITION_COLUMNS))
