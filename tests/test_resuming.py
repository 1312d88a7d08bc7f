"""Checkpoint recovery tests: each job restarts per input batch, with late data in later batches."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import chain, repeat
from pathlib import Path

import pytest

from tallyhouse.equivalent_sql import load_sql
from tallyhouse.schemas import (
    ACCOUNTS,
    ARRAY_VALUES,
    DEAL_CHANGES,
    DEALS,
    GAME_MESSAGES,
)
from tallyhouse.streaming import listings, running_totals
from tallyhouse.streaming.live_funnel import LiveFunnel
from tallyhouse.streaming.sessions import CasinoSessions
from tests.building import (
    START_TIME,
    make_change,
    deal,
    make_df,
    make_message,
    payload,
    write_parquet,
)
from tests.comparing import assert_rows, query_duckdb, collect_tuples


def at(minute):
    return START_TIME + timedelta(minutes=minute)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job after each input batch, then replay the last to simulate a crash before commit."""

    def run_batches(table, batches, job):
        def start_job():
            stream_df = spark.readStream.schema(table.schema).parquet(
                str(tmp_path / "input")
            )
            return job(stream_df, str(tmp_path / "job"))

        for batch_id, rows in enumerate(batches):
            write_parquet(tmp_path / "input" / f"{batch_id}.parquet", table, rows)
            start_job()
        (commits_dir,) = Path(tmp_path / "job").glob("*/checkpoint/commits")
        last_batch_id = len(batches) - 1
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return start_job()

    return run_batches


def test_category_totals_average_over_messages_not_batches(deliver):
    batches = [
        [
            make_message(0, payload(rtp="96", max_win="8")),
            make_message(1, payload(rtp="96")),
        ],
        [
            make_message(2, payload(rtp="99")),
            make_message(3, payload(game_category="")),
        ],
    ]
    table = deliver(GAME_MESSAGES, batches, running_totals.keep_category_totals)
    assert_rows(table.read(), [("slots", 3, 97.0, 8.0, 1), ("", 1, 96.5, None, 0)])


def test_state_partitions_are_configurable_without_changing_session_conf(
    spark, awkward_dir, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "500")
    running_totals.stream_category_totals(
        spark, awkward_dir, str(tmp_path), state_partitions=3
    )
    assert len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_message_updates_stored_windows(deliver):
    batches = [
        [make_message(0, payload(), minute=0), make_message(1, payload(), minute=6000)],
        [make_message(2, payload(), minute=15)],
    ]
    table = deliver(GAME_MESSAGES, batches, running_totals.keep_tier_windows)
    event_counts = {
        -45: 1,
        -30: 2,
        -15: 2,
        0: 2,
        15: 1,
        5955: 1,
        5970: 1,
        5985: 1,
        6000: 1,
    }
    assert_rows(
        table.read(),
        [(at(minute), "medium", count) for minute, count in event_counts.items()],
    )


def test_late_values_update_daily_statistics(deliver):
    day1, day2 = date(2025, 8, 1), date(2025, 8, 9)
    batches = [[(1, 1, day1, 10**9), (2, 1, day2, None)], [(3, 2, day1, 10**9 + 2)]]
    table = deliver(ARRAY_VALUES, batches, running_totals.keep_daily_statistics)
    day1_stats = (day1, 2, 2 * 10**9 + 2, 1e9 + 1, 1.0, 10**9, 10**9 + 2)
    assert_rows(table.read(), [day1_stats, (day2, 0, None, None, None, None, None)])


def test_late_or_rejected_message_does_not_overwrite_listing(deliver):
    batches = [
        [
            make_message(0, payload(rtp="97"), minute=10),
            make_message(1, payload(game="Dice"), minute=10),
        ],
        [
            make_message(2, payload(rtp="98"), minute=5),
            make_message(3, payload(rtp="50"), minute=20),
            make_message(4, payload(game="Dice", rtp="99"), minute=10),
        ],
    ]
    table = deliver(GAME_MESSAGES, batches, listings.keep_current_listings)
    assert_rows(table.read().select("game", "rtp"), [("Reels", 97.0), ("Dice", 99.0)])


def test_deduplicates_across_restarts_without_growing_state(spark, deliver, tmp_path):
    padded_payload = payload() + b" "
    batches = [
        [make_message(offset, payload()) for offset in range(40)],
        [
            make_message(40, payload(), minute=10**6, partition=3),
            make_message(41, padded_payload),
        ],
    ]
    table = deliver(GAME_MESSAGES, batches, listings.keep_distinct_payloads)
    expected = [(0, payload().decode()), (1, padded_payload.decode())]
    assert_rows(table.read().select("batch_id", "payload"), expected)
    checkpoint = tmp_path / "job" / "distinct_payloads" / "checkpoint"
    assert [path.name for path in (checkpoint / "state").iterdir()] == ["0"]
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 2


def test_each_distinct_payload_matches_a_source_message(spark, data_dir):
    source_rows = set(
        collect_tuples(query_duckdb(data_dir, load_sql("accepted_payloads")))
    )
    stored_rows = collect_tuples(listings.stream_distinct_payloads(spark, data_dir))
    assert set(stored_rows) <= source_rows
    assert sorted(row[0] for row in stored_rows) == sorted(
        {row[0] for row in source_rows}
    )


@pytest.mark.parametrize("compact_after", [1, 50])
def test_late_message_merges_two_sessions(spark, deliver, compact_after):
    def run_job(stream_df, location):
        sessionizer = CasinoSessions(spark, location, compact_after)
        sessionizer.consume(stream_df)
        return sessionizer.sessions()

    just_past_gap = 90 + 1 / 60_000_000
    batches = [
        [
            make_message(offset, payload(), minute)
            for offset, minute in enumerate([0, 60, just_past_gap])
        ],
        [make_message(3, payload(rtp="1"), minute=30)],
    ]
    expected = [
        ("Ruby", at(0), at(60), 3),
        ("Ruby", at(just_past_gap), at(just_past_gap), 1),
    ]
    assert_rows(deliver(GAME_MESSAGES, batches, run_job), expected)


def test_live_funnel_retracts_deals_from_previous_stage(spark, deliver):
    deals_df = make_df(
        spark, DEALS, [deal("A", "Engaging"), deal("B", "Lost", 0), deal("C", "Lost")]
    )
    accounts_df = make_df(spark, ACCOUNTS, [{"account": "Acme"}])

    # Only the first run may read the deals snapshot; reading it after a restart raises an error.
    snapshots = chain(
        [deals_df], repeat(deals_df.filter("raise_error('read again') IS NULL"))
    )

    def run_job(stream_df, location):
        funnel = LiveFunnel(next(snapshots), accounts_df, location)
        funnel.consume(stream_df)
        return funnel.read()

    batches = [
        [make_change(1, 10, "A", "Won", 5), make_change(2, 10, "New", "Won", 7)],
        [
            make_change(3, 5, "A", "Prospecting"),
            make_change(4, 20, "B", "Won", 1),
            make_change(5, 20, "New", "Won", 7, account="Unknown"),
            make_change(1, 10, "A", "Won", 5),
        ],
    ]
    assert_rows(
        deliver(DEAL_CHANGES, batches, run_job),
        [("Won", 2, Decimal(6)), ("Lost", 1, None)],
    )
