"""Tests that the live funnel's memory usage stays bounded as the number of deals grows."""

import json
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd
import pytest

from tallyhouse.schemas import ACCOUNTS, DEAL_CHANGES, DEALS
from tallyhouse.session import with_shuffle_partitions
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import live_funnel
from tests.building import make_change, deal, write_parquet
from tests.comparing import assert_rows

NEW_DEAL_COUNT = 3000
EXPECTED_FUNNEL = [
    ("On\nhold", 1, None),
    ("Won", NEW_DEAL_COUNT, Decimal(NEW_DEAL_COUNT)),
]


@pytest.fixture
def many_new_deals(tmp_path):
    """Create a data directory with one existing deal and many inserts, each delivered twice."""
    data_dir = str(tmp_path / "data")
    write_parquet(table_path(data_dir, DEALS), DEALS, [deal("Old", "On\nhold")])
    write_parquet(table_path(data_dir, ACCOUNTS), ACCOUNTS, [{"account": "Acme"}])
    changes = [make_change(i, 0, f"New {i}", "Won", 1) for i in range(NEW_DEAL_COUNT)]
    for part in range(2):
        write_parquet(
            f"{table_path(data_dir, DEAL_CHANGES)}/{part}.parquet",
            DEAL_CHANGES,
            changes,
        )
    return data_dir


def test_state_function_receives_bounded_arrow_batches(
    spark, many_new_deals, monkeypatch
):
    original_advance = live_funnel._advance

    def advance_with_size_check(key, batches, state):
        batches = list(batches)
        if max(map(len, batches)) > 512:
            raise ValueError("the Arrow batch is too long")
        return original_advance(key, batches, state)

    monkeypatch.setattr(live_funnel, "_advance", advance_with_size_check)
    # Use a single state group so that Arrow batches are not split across groups.
    monkeypatch.setattr(live_funnel, "_DEALS_PER_GROUP", 2 * NEW_DEAL_COUNT)
    original_conf = spark.conf.getAll
    assert_rows(live_funnel.stream_live_funnel(spark, many_new_deals), EXPECTED_FUNNEL)
    assert spark.conf.getAll == original_conf


def test_group_with_only_late_changes_emits_zero_delta():
    state = SimpleNamespace(exists=True, get=(json.dumps({"A": "2 {}"}),))
    late_changes = pd.DataFrame({"deal": ["A", "A"], "version": ["1 {}", "2 {}"]})
    outputs = live_funnel._advance((0,), [late_changes], state)
    assert [output["sign"].tolist() for output in outputs] == [[0]]


def test_new_deals_are_stored_in_small_off_heap_state_groups(
    spark, many_new_deals, tmp_path
):
    session = with_shuffle_partitions(spark, 1)
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    funnel_df = live_funnel.stream_live_funnel(
        session, many_new_deals, str(tmp_path), files_per_batch=1
    )
    assert_rows(funnel_df, EXPECTED_FUNNEL)
    checkpoint = tmp_path / "live_funnel" / "checkpoint"
    assert list(checkpoint.glob("state/0/0/*.changelog"))
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert state_df.count() == 2 * NEW_DEAL_COUNT // 512 + 1
