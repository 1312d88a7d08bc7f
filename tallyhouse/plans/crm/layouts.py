"""Write the CRM tables with different distribution keys and redistribute between layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tallyhouse.functions.segments import (
    DEFAULT_SEGMENTS,
    segment_for_key,
    stored_segment,
)
from tallyhouse.operators.frames import prepend_constants, union_all
from tallyhouse.plans.crm.loading import build_warehouse_reports
from tallyhouse.plans.crm.reports import is_won, money_sum
from tallyhouse.schemas import ACCOUNTS, CRM_TABLES, DEALS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir

# A layout maps each table to its distribution key.
INITIAL_LAYOUT = {table.name: table.key for table in CRM_TABLES}
CHANGED_KEYS = {
    "deals": "account",
    "accounts": "sector",
    "sales_teams": "regional_office",
}
RESTORED_KEYS = {name: INITIAL_LAYOUT[name] for name in CHANGED_KEYS}
LAYOUTS = {"initial": INITIAL_LAYOUT, "changed": {**INITIAL_LAYOUT, **CHANGED_KEYS}}
COLOCATED_KEYS = {"deals": "account", "accounts": "account"}
ACCOUNT_TOTALS_TABLE = "account_totals"


def create_warehouse_with_layout(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, str],
    output: str | None = None,
    segments: int | None = None,
) -> Warehouse:
    """Create a warehouse from the input tables in `keys`, each distributed by its given key."""
    warehouse = Warehouse(
        spark, output or create_scratch_dir(spark, "warehouse"), segments
    )
    run_concurrently(
        spark,
        lambda table: warehouse.replace(
            table.name, read_table(spark, data_dir, table), keys[table.name]
        ),
        [table for table in CRM_TABLES if table.name in keys],
    )
    return warehouse


def rekey(warehouse: Warehouse, keys: Mapping[str, str]) -> DataFrame:
    """Redistribute tables by new keys and report each segment's size and the rows moved into it."""

    def get_current_segment(name: str) -> Column:
        key = warehouse.distribution_key(name)
        return segment_for_key(key, warehouse.segments(name)) if key else lit(None)

    previous_segments = {name: get_current_segment(name) for name in keys}
    warehouse.redistribute(keys)

    def compute_segment_stats(name: str) -> DataFrame:
        df = warehouse.scan(name).withColumn("segment", stored_segment())
        segment_stats = df.groupBy("segment").agg(
            lit(keys[name]).alias("distribution_key"),
            count("*").alias("rows_cnt"),
            count_distinct(keys[name]).alias("distinct_keys"),
            count_if(~previous_segments[name].eqNullSafe(col("segment"))).alias(
                "moved_in"
            ),
        )
        return prepend_constants(segment_stats, table_name=name)

    return union_all(map(compute_segment_stats, keys))


def aggregate_by_account(deals: DataFrame) -> DataFrame:
    """Aggregate deal count, won deal count and won value by account name."""
    return deals.groupBy("account").agg(
        count("*").alias("deals"),
        count_if(is_won()).alias("won_deals"),
        money_sum(when(is_won(), col("close_value"))).alias("won_value"),
    )


def build_account_summary(warehouse: Warehouse) -> DataFrame:
    """Return totals for each known account that has deals, from tables distributed by `account`.

    Aggregation parallelism scales with the size of the deals table, so a hot account is split
    across tasks. The totals are then written colocated with the accounts, so the join needs no
    shuffle at any size. The merge hint prevents Spark from broadcasting a small table instead.
    """
    totals = aggregate_by_account(warehouse.scan(DEALS.name))
    colocated_warehouse = Warehouse(
        warehouse.spark, warehouse.location, warehouse.segments(ACCOUNTS.name)
    )
    colocated_warehouse.replace(ACCOUNT_TOTALS_TABLE, totals, "account")
    accounts = warehouse.table(ACCOUNTS.name).select("account", "sector")
    return accounts.hint("merge").join(warehouse.table(ACCOUNT_TOTALS_TABLE), "account")


def warehouse_rekey(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redistribute three stored tables from their primary keys to `CHANGED_KEYS`."""
    return rekey(
        create_warehouse_with_layout(spark, data_dir, RESTORED_KEYS, output),
        CHANGED_KEYS,
    )


def warehouse_restore_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an interrupted restore of the initial layout, resume it and return the deals.

    At the interruption, one table is restored, one is staged but not yet published, and one is
    unchanged. Each deal is returned with the segment it is physically stored in.
    """
    warehouse = create_warehouse_with_layout(spark, data_dir, CHANGED_KEYS, output)
    warehouse.redistribute({"sales_teams": RESTORED_KEYS["sales_teams"]})
    warehouse.stage(ACCOUNTS.name, warehouse.scan(ACCOUNTS.name), ACCOUNTS.key)

    reopened = Warehouse(spark, warehouse.location)
    reopened.redistribute(RESTORED_KEYS)
    return reopened.scan(DEALS.name).withColumn("segment", stored_segment())


def reports_across_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the three reports before and after redistribution, from each layout's own files."""
    warehouse = create_warehouse_with_layout(spark, data_dir, INITIAL_LAYOUT, output)
    before = build_warehouse_reports(warehouse)
    warehouse.redistribute(CHANGED_KEYS)
    after = build_warehouse_reports(warehouse)
    return prepend_constants(before, layout="initial").unionByName(
        prepend_constants(after, layout="changed")
    )


def colocated_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Write deals and accounts distributed by their join key, then join them without a shuffle."""
    return build_account_summary(
        create_warehouse_with_layout(spark, data_dir, COLOCATED_KEYS, output, segments)
    )


def sector_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Report accounts with deals, deal count and won value per sector, using a colocated join."""
    return (
        colocated_join(spark, data_dir, output, segments)
        .groupBy("sector")
        .agg(
            count("*").alias("accounts"),
            F.sum("deals").alias("deals"),
            money_sum("won_value").alias("won_value"),
        )
    )
