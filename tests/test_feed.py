"""Tests for game feed ingestion from the topic into the detail and aggregate tables."""

import logging
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.equivalent_sql import load_sql
from tallyhouse.plans.games.messages import (
    POSITION_COLUMNS,
    QUARANTINE_TABLE,
    decode,
    details,
    feed_quarantine,
    get_rejected_messages,
)
from tallyhouse.plans.games.previews import detail_ids
from tallyhouse.plans.games.publishing import describe_published, publish_csv
from tallyhouse.plans.games.sinks import FolderSink
from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, open_topic
from tallyhouse.streaming import ingest
from tallyhouse.streaming.monitor import LagMonitor, run_feed_lag_monitor
from tallyhouse.streaming.recovery import FaultInjectingSink
from tests.building import START_TIME, make_df, make_message, payload, write_parquet
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    query_duckdb,
    collect_tuples,
)

FIRST_HOUR = int((START_TIME - datetime(1970, 1, 1)).total_seconds()) // 3600


def read_sink_rows(sink):
    return [
        sorted(map(repr, collect_tuples(df)))
        for df in (sink.details(), sink.aggregates())
    ]


def test_feed_writes_details_and_aggregates(spark, data_dir, folder, in_three_files):
    archive_dir = in_three_files(data_dir)
    details_df = ingest.run_feed_ingest(spark, archive_dir, folder, files_per_batch=1)
    assert_matches_sql(details_df.drop("id", "processed_at"), data_dir, "detail_rows")
    assert (
        details_df.dropna(subset="processed_at").select("id").distinct().count()
        == details_df.count()
    )

    expected = query_duckdb(data_dir, load_sql("category_averages")).drop_columns(
        "avg_max_win"
    )
    rollup_df = ingest.run_feed_aggregate_rollup(spark, archive_dir, folder)
    assert_rows(rollup_df.drop("batches"), collect_tuples(expected))
    assert rollup_df.agg(F.max("batches")).first()[0] == 3

    keys = [
        row[:2]
        for row in collect_tuples(
            ingest.run_feed_batch_aggregates(spark, archive_dir, folder)
        )
    ]
    latest_keys = [
        row[:2]
        for row in collect_tuples(
            ingest.run_feed_latest_aggregates(spark, archive_dir, folder)
        )
    ]
    assert len(set(keys)) == len(keys)
    assert latest_keys == sorted(keys, key=lambda key: (-key[0], key[1]))[:10]


def test_compaction_preserves_data_and_reduces_file_count(
    spark, data_dir, folder, in_three_files
):
    archive_dir = in_three_files(data_dir)
    rows_before = collect_tuples(
        ingest.run_feed_ingest(spark, archive_dir, folder, files_per_batch=1)
    )
    report_df = ingest.run_feed_sink_compaction(spark, archive_dir, folder)
    totals_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(totals_df, data_dir, "category_control_totals")
    assert (
        report_df.filter("files_after BETWEEN 1 AND files_before").count()
        == report_df.count()
    )
    assert report_df.filter("files_after < files_before").count() > 0
    assert_rows(FolderSink(spark, folder).details(), rows_before)


def test_every_message_is_either_stored_or_rejected(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, GAME_MESSAGES)
    combined_df = (
        details(messages_df)
        .select(*POSITION_COLUMNS)
        .union(get_rejected_messages(messages_df).select(*POSITION_COLUMNS))
    )
    assert_rows(combined_df, collect_tuples(messages_df.select(*POSITION_COLUMNS)))
    assert (
        get_rejected_messages(messages_df).drop("reason").exceptAll(messages_df).count()
        == 0
    )


def test_injected_fault_occurs_between_detail_and_aggregate_writes(
    spark, awkward_dir, folder, in_three_files
):
    feed = ingest.ArchivedFeed(
        spark, in_three_files(awkward_dir), folder, files_per_batch=1
    )
    with pytest.raises(StreamingQueryException):
        feed.start(FaultInjectingSink(spark, folder, stop_at=1)).awaitTermination()
    assert feed.sink.detail_table.loose_batches() == [0, 1]
    assert feed.sink.aggregate_table.loose_batches() == [0]
    recovered_rows = read_sink_rows(feed.run())
    assert read_sink_rows(feed.run()) == recovered_rows


def test_detail_rows_have_stable_ids_and_processing_timestamp(spark, data_dir):
    started_at = datetime.now(timezone.utc)
    details_table = detail_ids(spark, data_dir).toArrow()
    assert_matches_sql(
        details_table.drop_columns("processed_at"), data_dir, "message_ids"
    )
    (processed_at,) = set(details_table["processed_at"].to_pylist())
    assert started_at <= processed_at <= datetime.now(timezone.utc)


def test_decode_preserves_formatting_of_unquoted_numbers(spark):
    numbers = ["96.50", "12500000.5", "2e3", "0.0005", "-0", "1.10"]
    values = [
        rf'{{"game": "a\": 1.0", "rtp" : {n}, "release_year":{n}}}'
        for n in [*numbers, "01"]
    ]
    messages_df = make_df(
        spark, GAME_MESSAGES, [make_message(0, value.encode()) for value in values]
    )
    expected = [('a": 1.0', number, number) for number in numbers] + [
        (None, None, None)
    ]
    assert_rows(decode(messages_df).select("game", "rtp", "release_year"), expected)


def test_streaming_feed_aggregates_per_batch_and_skips_empty_batches(spark, tmp_path):
    batches = [
        [payload(rtp="96", max_win="10"), payload(rtp="98")],
        [payload(rtp="95"), None],
        [payload(rtp="99")],
    ]
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"))
    sink = FolderSink(spark, str(tmp_path))
    query = ingest.start_feed(
        spark, topic, sink, str(tmp_path / "checkpoint"), follow=True
    )
    try:
        for batch_id, values in enumerate(batches):
            messages = [
                make_message(10 * batch_id + index, value)
                for index, value in enumerate(values)
            ]
            make_df(spark, GAME_MESSAGES, messages).coalesce(1).write.parquet(
                topic.path, "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(0, "slots", 2, 97.0, 10.0), (2, "slots", 1, 99.0, None)]
    assert_rows(sink.aggregates().drop("created_at"), expected)


def test_archive_is_streamed_in_place_with_configured_batch_size(spark, tmp_path):
    for offset in range(4):
        path = tmp_path / "game_messages.parquet" / f"{offset}.parquet"
        write_parquet(path, GAME_MESSAGES, [make_message(offset, payload())])
    feed = ingest.ArchivedFeed(spark, str(tmp_path), None, files_per_batch=3)
    assert feed.topic.path == str(tmp_path / "game_messages.parquet")
    assert_rows(
        feed.run().aggregates().select("batch_id", "event_count"), [(0, 3), (1, 1)]
    )


def test_missing_checkpoint_raises(spark, folder):
    with pytest.raises(ValueError, match="checkpoint"):
        ingest.start_feed(spark, FolderTopic(folder), FolderSink(spark, folder), "")


def test_republishing_reuses_keys_with_new_offsets(spark, tmp_path):
    (tmp_path / "games.csv").write_text(
        'casino,game,rtp\nA,"x, ""y""",96\nB,,97\nC, ,98\n'
    )
    topic = FolderTopic(str(tmp_path / "topic"), partitions=2)
    for _ in range(2):
        publish_csv(spark, str(tmp_path / "games.csv"), topic, group_size=2)
    expected_per_run = [
        ("0-0", "A", 'x, "y"', "96", 17),
        ("0-1", "B", None, "97", 18),
        ("1-0", "C", " ", "98", 17),
    ]
    assert_rows(
        describe_published(topic.read(spark)).drop("message_value"),
        expected_per_run * 2,
    )
    assert topic.read(spark).select(*POSITION_COLUMNS).distinct().count() == 6


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = open_topic(
        "kafka://one.example.com:9092,two.example.com:9092/games", batch_limit=500
    )
    assert topic == KafkaTopic(
        "one.example.com:9092,two.example.com:9092", "games", 500
    )
    expected_options = {
        "subscribe": "games",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= topic.read_options().items()
    assert {
        "kafka.acks": "all",
        "kafka.retries": "5",
    }.items() <= topic.write_options().items()
    records_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 3 AS partition, 4L AS offset, "
        "timestamp_seconds(60) AS timestamp"
    )
    assert_rows(
        topic.as_messages(records_df),
        [(4, 3, datetime(1970, 1, 1, 0, 1), b"\x01", b"\x02")],
    )
    with pytest.raises(ValueError, match="topic"):
        open_topic("kafka://one.example.com:9092")


def test_monitor_tracks_lag_until_caught_up(spark, awkward_dir, in_three_files):
    metrics_df = run_feed_lag_monitor(
        spark, in_three_files(awkward_dir), files_per_batch=1
    )
    batches = metrics_df.orderBy("batch_id").collect()
    expected_lag = read_table(spark, awkward_dir, GAME_MESSAGES).count()
    assert [batch.batch_id for batch in batches] == [0, 1, 2]
    for batch in batches:
        expected_lag -= batch.input_rows
        assert batch.messages_behind == expected_lag
        assert batch.started_at and batch.rows_per_second > 0
    assert expected_lag == 0


def test_monitor_warns_on_increasing_or_high_lag(spark, folder, caplog):
    def make_progress(batch_id, latest_offset):
        offsets = {
            "endOffset": {"games": {"0": 100}},
            "latestOffset": {"games": {"0": latest_offset}},
        }
        return {
            "batchId": batch_id,
            "numInputRows": 10,
            "timestamp": "2025-09-01T00:00:00.000Z",
            "durationMs": {"triggerExecution": 1000},
            "sources": [offsets],
        }

    topic = KafkaTopic("one.example.com:9092", "games")
    with caplog.at_level(logging.WARNING):
        for batch_id, latest_offset in [(0, 900), (1, 150), (1, 150), (2, 160)]:
            LagMonitor(spark, topic, folder).record(
                make_progress(batch_id, latest_offset)
            )
    metrics_df = LagMonitor(spark, topic, folder).metrics()
    expected = [(0, 800, True), (1, 50, False), (2, 60, True)]
    assert_rows(
        metrics_df.select("batch_id", "messages_behind", "falling_behind"), expected
    )
    assert caplog.text.count("messages behind") == 2
