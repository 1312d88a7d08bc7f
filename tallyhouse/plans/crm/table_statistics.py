"""Column statistics for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import prepend_constants, union_all
from tallyhouse.operators.profiling import estimate_distinct_counts
from tallyhouse.plans.crm.changes import merge_changes
from tallyhouse.plans.crm.layouts import CHANGED_KEYS
from tallyhouse.plans.crm.loading import copy_tables
from tallyhouse.schemas import CRM_TABLES, DEAL_CHANGES, DEALS
from tallyhouse.sources.tables import read_crm, read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir


def read_stored_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored column statistics of the CRM tables at `location` without scanning data."""
    warehouse = Warehouse(spark, location)
    table_stats = []
    for table in CRM_TABLES:
        stats = warehouse.statistics(table.name)
        declared_column_stats = stats.filter(stats.column_name.isin(table.columns))
        table_stats.append(
            prepend_constants(declared_column_stats, table_name=table.name)
        )
    return union_all(table_stats)


def analyze_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse and return each column's stored row count, null count, min and max."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    copy_tables(read_crm(spark, data_dir), warehouse)
    return read_stored_statistics(spark, warehouse.location)


def warehouse_statistics_upkeep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load, merge and redistribute a warehouse, rereading its stored statistics after each step."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))

    def read_phase_stats(phase: str) -> DataFrame:
        return prepend_constants(
            read_stored_statistics(spark, warehouse.location), phase=phase
        )

    copy_tables(read_crm(spark, data_dir), warehouse)
    stats_after_load = read_phase_stats("loaded")
    merge_changes(warehouse, read_table(spark, data_dir, DEAL_CHANGES))
    stats_after_merge = read_phase_stats("merged")
    warehouse.redistribute({DEALS.name: CHANGED_KEYS[DEALS.name]})
    return union_all([stats_after_load, stats_after_merge, read_phase_stats("rekeyed")])


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    tables = read_crm(spark, data_dir).items()
    return union_all(
        prepend_constants(estimate_distinct_counts(df), table_name=name)
        for name, df in tables
    )
