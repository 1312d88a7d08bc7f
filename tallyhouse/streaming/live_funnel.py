"""Incrementally maintain the sales funnel from a stream of deal changes.

The state store holds the current version of every deal, hashed by deal ID into small groups. It is
bootstrapped once from a snapshot of the deals, unioned into the stream as the oldest versions. A
micro-batch loads only the affected groups and emits only deltas: it retracts each superseded
version and adds its replacement. Batch cost therefore scales with the number of changes rather
than the total number of deals.

Group state is transferred to and from Python in Arrow batches, which Spark limits only by row
count. To bound memory, the Arrow batch size is kept small and every group emits at least one row.
A worker then holds at most a few hundred states, however many groups its task processes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_format,
    from_json,
    inline,
    isnotnull,
    lit,
    lpad,
    pmod,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from tallyhouse.operators.ranking import deduplicate_within_batches
from tallyhouse.plans.crm.changes import is_complete
from tallyhouse.plans.crm.reports import money_sum
from tallyhouse.schemas import (
    ACCOUNTS,
    DEAL_CHANGES,
    DEALS,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    columns,
)
from tallyhouse.session import with_large_state_config
from tallyhouse.sources.batch_tables import UpsertTable, before
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.versions import Version, VersionStore
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    replay_table,
    run_stream,
    resolve_stream_dir,
)

# `valued_deals` distinguishes a stage whose values sum to 0 from one with no non-null values.
STAGE_COLUMNS = columns(
    deal_stage=TEXT, deals=LONG, valued_deals=LONG, total_value=MONEY_SUM
)
_FUNNEL_INPUT_COLUMNS = columns(account=TEXT, deal_stage=TEXT, close_value=MONEY)
_VERSION_COLUMNS = columns(deal=TEXT, version=TEXT)
_DEALS_PER_GROUP = 512
_ARROW_BATCH_SIZE = 512
_ZERO_DELTA = (0, None)


class LiveFunnel:
    """A sales funnel stored under `location`. `accounts` must not change during its lifetime.

    The first run snapshots the required columns of `deals` and permanently fixes the number of
    state groups, based on the greater of the current deal count and `expected_deals`. Set
    `expected_deals` if the changes will add many deals.
    """

    def __init__(
        self,
        deals: DataFrame,
        accounts: DataFrame,
        location: str,
        expected_deals: int = 0,
    ):
        self._deals = deals
        self._accounts = accounts
        self._expected_deals = expected_deals
        self._folder = f"{location}/live_funnel"
        self._stages = UpsertTable(
            deals.sparkSession, f"{self._folder}/stages", STAGE_COLUMNS, ["deal_stage"]
        )

    def consume(self, changes: DataFrame, follow: bool = False) -> None:
        """Apply a stream of changes, which may arrive out of order."""
        snapshot = self._opening_versions()
        session = with_large_state_config(changes.sparkSession, _ARROW_BATCH_SIZE)
        # A union uses the SparkSession of its left-hand DataFrame.
        deals = session.readStream.schema(_VERSION_COLUMNS).parquet(snapshot.folder)
        versions = deals.union(
            _encode_versions(changes.where(is_complete()), _build_change_sort_key())
        )
        group_key = pmod(xxhash64("deal"), lit(snapshot.facts["groups"]))
        groups = (
            deduplicate_within_batches(versions, "deal", "version")
            .withColumn("group", group_key)
            .groupBy("group")
        )
        deltas = groups.applyInPandasWithState(
            _advance,
            "sign long, version string",
            "versions string",
            "append",
            "NoTimeout",
        )
        run_stream(deltas.where(col("sign") != 0), self._apply, self._folder, follow)

    def read(self) -> DataFrame:
        """Return the deal count and total value per stage, as of the latest batch."""
        value = when(col("valued_deals") > 0, col("total_value")).alias("total_value")
        return (
            self._stages.read()
            .where(col("deals") > 0)
            .select("deal_stage", "deals", value)
        )

    def _opening_versions(self) -> Version:
        snapshot_store = VersionStore(
            self._deals.sparkSession, f"{self._folder}/opening"
        )
        if snapshot_store.current() is None:
            folder = snapshot_store.new_folder()
            _encode_versions(self._deals, lit("")).write.parquet(folder, "append")
            deal_count = max(self._deals.count(), self._expected_deals)
            snapshot_store.publish(
                Version(folder, {"groups": deal_count // _DEALS_PER_GROUP + 1})
            )
        return snapshot_store.current()

    def _apply(self, deltas: DataFrame, batch_id: int) -> None:
        sign = col("sign")
        deal = from_json(split("version", " ", 2)[1], _FUNNEL_INPUT_COLUMNS)
        metric_deltas = deltas.select(sign, inline(array(deal))).select(
            "account",
            "deal_stage",
            sign.alias("deals"),
            (sign * isnotnull("close_value").cast("int")).alias("valued_deals"),
            (sign.cast("int") * col("close_value")).alias("total_value"),
        )
        account_deltas = _sum_deal_metrics(metric_deltas, "account", "deal_stage")
        matched_deltas = account_deltas.join(
            self._accounts, "account", "left_semi"
        ).drop("account")
        stages = matched_deltas.unionByName(self._stages.read(before(batch_id)))
        self._stages.upsert(_sum_deal_metrics(stages, "deal_stage"), batch_id)


def _encode_versions(deals: DataFrame, sort_key: Column) -> DataFrame:
    """Encode each row as a deal ID and a `<sort_key> <JSON>` string that sorts chronologically."""
    version = concat_ws(
        " ", sort_key, to_json(struct(*_FUNNEL_INPUT_COLUMNS.fieldNames()))
    )
    return deals.select(col(DEALS.key).alias("deal"), version.alias("version"))


def _build_change_sort_key() -> Column:
    unsigned_id = col("change_id").bitwiseXOR(-(2**63))
    timestamp = date_format("changed_at", "yyyyMMddHHmmss.SSSSSS")
    return concat(timestamp, lpad(F.hex(unsigned_id), 16, "0"))


def _advance(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a group's state, emitting `sign` -1 for superseded versions and 1 for new ones.

    An unchanged group emits a single row with `sign` 0.
    """
    current_versions = json.loads(state.get[0]) if state.exists else {}
    superseded = {}
    for pdf in arrivals:
        for deal_id, version in zip(pdf["deal"].tolist(), pdf["version"].tolist()):
            if version > current_versions.get(deal_id, ""):
                superseded.setdefault(deal_id, current_versions.get(deal_id))
                current_versions[deal_id] = version
    if superseded:
        state.update((json.dumps(current_versions),))
    retractions = [(-1, version) for version in superseded.values() if version]
    additions = [(1, current_versions[deal_id]) for deal_id in superseded]
    yield pd.DataFrame(
        retractions + additions or [_ZERO_DELTA], columns=["sign", "version"]
    )


def _sum_deal_metrics(rows: DataFrame, *group_cols: str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.sum("deals").alias("deals"),
        F.sum("valued_deals").alias("valued_deals"),
        money_sum("total_value").alias("total_value"),
    )


def stream_live_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the staged changes on top of the deals table and return the final funnel."""
    deals, accounts = read_tables(spark, data_dir, DEALS, ACCOUNTS)
    # With this estimate, groups reach at most twice their target size even if every change adds a deal.
    expected_deals = read_table(spark, data_dir, DEAL_CHANGES).count()
    funnel = LiveFunnel(
        deals, accounts, resolve_stream_dir(spark, output), expected_deals
    )
    funnel.consume(
        replay_table(spark, data_dir, DEAL_CHANGES, files_per_batch, state_partitions)
    )
    return funnel.read()
