"""Test jobs on small inputs against manually calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.tables import table_path
from tests.building import (
    START_TIME,
    make_change,
    deal,
    make_message,
    payload,
    write_parquet,
)
from tests.comparing import assert_rows

JOBS = discover_jobs()
DIMENSIONS = {
    "accounts": [
        ("Acme", "retail", 1999, Decimal("9.50"), 20, "Nordia", None),
        ("Sub", "", None, Decimal("10.00"), 3, None, "Acme"),
    ],
    "products": [("Gear", "G", 100), ("Cog", "G", 50), ("Gift", "Free", 0)],
    "sales_teams": [
        ("Ada", "Max", "East"),
        ("Bo", "Max", "West"),
        ("Cy", "Max", "East"),
    ],
}


def at(minute):
    return START_TIME + timedelta(minutes=minute)


def day(day_of_month, month=1):
    return date(2024, month, day_of_month)


def make_listing(row_no, casino="Ruby", game="Reels", **fields):
    return {"row_no": row_no, "casino": casino, "game": game, **fields}


@pytest.fixture
def run(spark, folder):
    """Run a job on the given tables. Omitted tables are empty unless defined in DIMENSIONS."""

    def run_job(job_name, **tables):
        for table in INPUT_TABLES:
            write_parquet(
                table_path(folder, table),
                table,
                (DIMENSIONS | tables).get(table.name, []),
            )
        return JOBS[job_name](spark, folder)

    return run_job


def test_deal_history(run):
    changes = [
        make_change(1, 0, "A", "Engaging"),
        make_change(1, 0, "A", "Engaging"),
        make_change(2, 5, "A", "Engaging"),
        make_change(4, 20, "A", "Won", 7),
        make_change(3, 20, "A", "Lost"),
        make_change(5, 10, "A", "Engaging", account=None),
        make_change(6, 30, "A", None),
    ]
    history_df = run("deal_history", deal_changes=changes)
    expected = [
        (1, "Engaging", "Acme", at(0), at(10)),
        (2, "Engaging", None, at(10), at(20)),
        (3, "Won", "Acme", at(20), None),
    ]
    columns = ["version_no", "deal_stage", "account", "valid_from", "valid_to"]
    assert_rows(history_df.select(columns), expected)


def test_stage_transitions(run):
    changes = [
        make_change(2, 4, "A", "Engaging"),
        make_change(3, 10, "A", "Won"),
        make_change(9, 0, "A", "Engaging"),
        make_change(4, 1, "B", "Engaging"),
        make_change(5, 1, "B", "Won"),
        make_change(5, 1, "B", "Won"),
        make_change(6, 2, "B", "won"),
        make_change(7, 3, "B", "Lost", product=None),
        make_change(8, 0, "C", "Lost"),
    ]
    expected = [("Engaging", "Won", 2, 2, 300.0), ("Won", "won", 1, 1, 60.0)]
    assert_rows(run("stage_transitions", deal_changes=changes), expected)


def test_feed_offset_audit(run):
    minute_by_offset = {5: 10, 6: 10, 9: 7, 10: 9, 12: 11}
    messages = [
        make_message(offset, None, minute)
        for offset, minute in minute_by_offset.items()
    ]
    messages.append(make_message(2**40, b"", partition=3))
    expected = [(0, 5, 5, 12, 2, 3, 2, 180_000), (3, 1, 2**40, 2**40, 0, 0, 0, 0)]
    assert_rows(run("feed_offset_audit", game_messages=messages), expected)


def test_feed_field_profile(run):
    messages = [
        make_message(0, b'{"rtp": "", "RTP": 1}', 5),
        make_message(1, b'{"rtp": "96", "rtp": null}', 2),
        make_message(2, b'[{"rtp": "96"}]', 9),
    ]
    expected = [
        ("rtp", True, 2, 1, 1, at(2), at(5)),
        ("RTP", False, 1, 0, 0, at(5), at(5)),
    ]
    assert_rows(run("feed_field_profile", game_messages=messages), expected)


def test_rtp_change_log(run):
    messages = [
        make_message(0, payload(rtp="96"), 1),
        make_message(1, payload(rtp="96.0"), 2),
        make_message(2, payload(rtp="NaN"), 3),
        make_message(0, payload(rtp="98"), 4, partition=1),
        make_message(3, payload(rtp="50"), 4),
        make_message(4, payload(rtp="97"), 0),
        make_message(5, payload(rtp="1", game="reels"), 3),
    ]
    expected = [
        (0, 0, "Ruby", "Reels", at(1), 97.0, 96.0),
        (0, 3, "Ruby", "Reels", at(4), 96.0, 50.0),
        (1, 0, "Ruby", "Reels", at(4), 50.0, 98.0),
    ]
    assert_rows(run("rtp_change_log", game_messages=messages), expected)


def test_catalog_feed_reconcile(run):
    catalog = [
        make_listing(2, rtp="0x1.8p6", release_year="2019.9"),
        make_listing(1, rtp="1"),
        make_listing(3, game="Dice", rtp="n/a"),
        make_listing(4, game="Listed", rtp="90f"),
        make_listing(5, game=""),
    ]
    messages = [
        make_message(0, payload(rtp="96", release_year=2019), 5),
        make_message(1, payload(rtp="10"), 4),
        make_message(2, payload(game="Dice", rtp="3")),
        make_message(3, payload(game="Sent", rtp=None)),
    ]
    expected = [
        ("Ruby", "Reels", "same", 96.0, 96.0),
        ("Ruby", "Dice", "different", None, 3.0),
        ("Ruby", "Listed", "only_catalog", 90.0, None),
        ("Ruby", "Sent", "only_feed", None, None),
    ]
    reconciled_df = run(
        "catalog_feed_reconcile", game_catalog=catalog, game_messages=messages
    )
    assert_rows(reconciled_df, expected)


def test_country_risk_mix(run):
    catalog = [
        make_listing(
            1, rtp="97", volatility=" LOW\xa0", country_availability="de, DE,,fr"
        ),
        make_listing(2, rtp="NaN", volatility="low", country_availability="DE"),
        make_listing(3, rtp="NaN", country_availability="DE"),
        make_listing(4, rtp="96,5", country_availability="fr"),
        make_listing(5, rtp="1"),
    ]
    expected = [
        ("DE", "low", 1, Decimal("33.33")),
        ("DE", "medium", 2, Decimal("66.67")),
        ("FR", "low", 1, 50),
        ("FR", "unknown", 1, 50),
    ]
    assert_rows(run("country_risk_mix", game_catalog=catalog), expected)


def test_orphan_references(run):
    deals = [
        deal("A", value=1, account=None, product="gear"),
        deal("B", value=2, account=None),
        deal("C", account="", sales_agent="Ada "),
        deal("D", value=4),
    ]
    expected = [
        ("account", None, 2, 3),
        ("account", "", 1, None),
        ("product", "gear", 1, 1),
        ("sales_agent", "Ada ", 1, None),
    ]
    assert_rows(run("orphan_references", deals=deals), expected)


def test_join_movement_estimate(spark, run):
    segment_key_pairs = (
        spark.range(50).selectExpr("pmod(hash(string(id)), 4)", "string(id)").collect()
    )
    seg0_key, seg1_key, seg2_key, _ = (
        key for _, key in sorted(dict(segment_key_pairs).items())
    )
    tables = {
        "deals": [
            deal(seg0_key, account=seg1_key, product=seg0_key, sales_agent=seg2_key),
            deal(seg1_key, account=None, product=seg2_key, sales_agent=seg2_key),
        ],
        "accounts": [{"account": seg1_key, "sector": seg0_key}],
        "products": [],
        "sales_teams": [(seg2_key, "Max", seg2_key)],
    }
    expected = [
        ("initial", "accounts", 1, 0, 3, "move"),
        ("initial", "products", 1, 0, 0, "copy"),
        ("initial", "sales_teams", 2, 0, 3, "move"),
        ("changed", "accounts", 0, 1, 3, "move"),
        ("changed", "products", 1, 0, 0, "copy"),
        ("changed", "sales_teams", 1, 0, 3, "move"),
    ]
    assert_rows(run("join_movement_estimate", **tables), expected)


def test_distribution_key_advisor(spark, run):
    key_by_segment = dict(
        spark.range(50).selectExpr("pmod(hash(string(id)), 4)", "string(id)").collect()
    )
    accounts = [None, None, key_by_segment[2], key_by_segment[0]]
    deals = [
        deal(key_by_segment[segment], account=account)
        for segment, account in enumerate(accounts)
    ]
    expected = [
        ("opportunity_id", 4, 0, 1, 1, 1),
        ("account", 2, 2, 2, 3, 2),
        ("close_date", 0, 4, 4, 4, 3),
        ("close_value", 0, 4, 4, 4, 4),
        ("deal_stage", 1, 0, 4, 4, 5),
        ("engage_date", 0, 4, 4, 4, 6),
        ("product", 1, 0, 4, 4, 7),
        ("sales_agent", 1, 0, 4, 4, 8),
    ]
    assert_rows(run("distribution_key_advisor", deals=deals), expected)


def test_account_deal_shares(run):
    deals = [
        deal(str(n), account=name)
        for n, name in enumerate([None, "b", "Z", "x", "x", "x"])
    ]
    single_deal_pct = Decimal("16.67")
    expected = [
        ("x", 3, 50, 50),
        ("Z", 1, single_deal_pct, Decimal("66.67")),
        ("b", 1, single_deal_pct, Decimal("83.33")),
        (None, 1, single_deal_pct, 100),
    ]
    assert_rows(run("account_deal_shares", deals=deals), expected)


def test_deals_star_table(run):
    deals = [
        deal("A", "odd", account="Sub", sales_agent="Bo"),
        deal("B", value=1),
        deal("C", account=None),
        deal("D", product="gear"),
    ]
    denormalized_df = run("deals_star_table", deals=deals)
    expected = [
        ("A", None, "", None, "Acme", "G", 100, "Max", "West"),
        ("B", 1, "retail", "Nordia", "Acme", "G", 100, "Max", "East"),
    ]
    assert_rows(
        denormalized_df.select("opportunity_id", *denormalized_df.columns[7:]), expected
    )


def test_analyze_tables(run):
    stats_df = run(
        "analyze_tables", deals=[deal("é", close_date=day(9)), deal("Z", value=-1)]
    )
    expected = [
        ("deals", "opportunity_id", 2, 0, "Z", "é"),
        ("deals", "engage_date", 2, 2, None, None),
        ("deals", "close_date", 2, 1, "2024-01-09", "2024-01-09"),
        ("accounts", "sector", 2, 0, "", "retail"),
        ("accounts", "revenue", 2, 0, "9.50", "10.00"),
        ("accounts", "employees", 2, 0, "3", "20"),
    ]
    assert stats_df.count() == 21
    assert_rows(
        stats_df.filter(stats_df.column_name.isin([row[1] for row in expected])),
        expected,
    )


def test_catalog_game_master(run):
    catalog = [
        make_listing(1, "A", rtp="99", provider="Outdated"),
        make_listing(2, "A", rtp="96", provider="", volatility=" LOW"),
        make_listing(
            3, "B", rtp="96.0", provider="Z", volatility="low", release_year="999"
        ),
        make_listing(4, "C", rtp="9e1", provider="a", release_year="2019.9"),
        make_listing(5, "D", rtp="NaN"),
        make_listing(6, "", rtp="1"),
        make_listing(7, "A", "Dice"),
    ]
    expected = [
        ("Reels", 4, "a", None, "low", 2019, 96.0, 3, 1),
        ("Dice", 1, None, None, None, None, None, 0, 0),
    ]
    assert_rows(run("catalog_game_master", game_catalog=catalog), expected)


def test_deal_close_curves(run):
    deals = [
        deal("A", "Won", engage_date=day(1), close_date=day(3)),
        deal("B", "Lost", engage_date=day(2), close_date=day(4), product="Cog"),
        deal("C", "Engaging", engage_date=day(17), close_date=day(17)),
        deal("D", "Won", engage_date=day(1), close_date=day(11)),
        deal("E", "Engaging", engage_date=day(10)),
        deal("reversed", "Won", engage_date=day(9), close_date=day(8)),
        deal("latest", "won", close_date=day(20)),
    ]
    expected = [("G", 2, 5, 1, 1, 0.6, 0.2), ("G", 10, 2, 1, 0, 0.3, 0.5)]
    assert_rows(run("deal_close_curves", deals=deals), expected)
