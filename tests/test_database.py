import math
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.crm.loading import compute_control_totals, load_warehouse
from tallyhouse.plans.games.sinks import DatabaseSink
from tallyhouse.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, MONEY, TEXT, columns
from tallyhouse.sources.profiles import Profile, load_profile, save_profile
from tallyhouse.sources.tables import read_table
from tests.building import make_df

SCHEMA = columns(
    part=INT, place=LONG, text=TEXT, rate=DOUBLE, day=DATE, amount=MONEY, yes=BOOLEAN
)
ROWS = [
    (0, 1, "Won ", math.nan, date(2024, 2, 29), Decimal("-0.01"), True),
    (0, 2**40, "Won", -math.inf, date(1970, 1, 1), Decimal("999999999999.99"), False),
    (1, 1, "", 0.1 + 0.2, None, None, None),
    (2, 1, "é😀'\"\n" * 9000, None, date(2025, 1, 1), Decimal("0.00"), None),
    (2, 2, None, 1e-300, None, None, None),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA.toDDL(), ROWS)


def test_postgresql_ddl_uses_native_types_and_constraints(spark):
    profile = Profile("jdbc:postgresql:games", tables={"category_batches": "feed.sums"})
    ddl = DatabaseSink(spark, profile).aggregate_table.definition()
    assert ddl.startswith("CREATE TABLE feed.sums (")
    assert '"game_category" TEXT NOT NULL' in ddl
    assert '"avg_rtp" DOUBLE PRECISION' in ddl
    assert 'UNIQUE ("batch_id", "game_category")' in ddl


def test_profile_loads_by_name_and_hides_password_in_repr(spark):
    # The URL and password are dummy test values.
    options = {"user": "loader", "password": "made-up"}
    profile = Profile(
        "jdbc:postgresql://db.example.com/crm", options, {"deals": "sales.deals"}
    )
    save_profile(spark, "example", profile)
    assert load_profile(spark, "example") == profile
    assert "made-up" not in repr(profile)
    with pytest.raises(LookupError, match="absent"):
        load_profile(spark, "absent")
