"""Load the warehouse from source tables and run the end-to-end pipeline from CSV to reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, length, lit, zeroifnull

from tallyhouse.operators.frames import prepend_constants, union_all
from tallyhouse.plans.crm.imports import describe_rejected_files, load_csv
from tallyhouse.plans.crm.reports import all_reports, money_sum
from tallyhouse.schemas import (
    CRM_CSV_LINES,
    CRM_TABLES,
    DIMENSIONS,
    MONEY,
    TEXT,
    TableSpec,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.external import declare_source_table
from tallyhouse.sources.profiles import Profile
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir

log = logging.getLogger(__name__)

FILE_REPORT_TABLE = "csv_load_report"


def read_warehouse_crm(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four CRM tables from a warehouse, keyed by table name."""
    return {table.name: warehouse.scan(table.name) for table in CRM_TABLES}


def build_warehouse_reports(warehouse: Warehouse) -> DataFrame:
    """Build the three reports, using stored table statistics to decide what to broadcast."""
    sizes = {table.key: warehouse.data_bytes(table.name) for table in DIMENSIONS}
    return all_reports(read_warehouse_crm(warehouse), sizes)


def copy_tables(crm: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Replace the four CRM tables, distributing by primary key and matching columns by position."""

    def copy_table(table: TableSpec) -> None:
        warehouse.replace(table.name, crm[table.name], table.key, table.schema)

    run_concurrently(warehouse.spark, copy_table, CRM_TABLES)


def load_warehouse(
    spark: SparkSession, source: Profile, location: str, segments: int | None = None
) -> Warehouse:
    """Load the warehouse at `location` from the source tables of a connection profile."""
    warehouse = Warehouse(spark, location, segments)
    external_tables = {
        table.name: declare_source_table(spark, source, table) for table in CRM_TABLES
    }
    copy_tables(external_tables, warehouse)
    return warehouse


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-table totals of rows, keys, nulls, characters and amounts to detect data loss."""

    def compute_table_totals(table: TableSpec) -> DataFrame:
        key = warehouse.distribution_key(table.name)
        nulls_per_row = sum(isnull(name).cast("long") for name in table.columns)
        text_lengths = [
            length(f.name).cast("long") for f in table.schema if f.dataType == TEXT
        ]
        money_columns = [
            field.name for field in table.schema if field.dataType == MONEY
        ]
        amount = money_columns[0] if money_columns else lit(None).cast(MONEY)
        totals = warehouse.scan(table.name).agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            zeroifnull(F.sum(nulls_per_row)).alias("null_cells"),
            zeroifnull(F.sum(sum(map(zeroifnull, text_lengths)))).alias("text_chars"),
            money_sum(amount).alias("amount"),
        )
        return prepend_constants(totals, table_name=table.name, distribution_key=key)

    return union_all(map(compute_table_totals, CRM_TABLES))


def run_crm_pipeline(
    lines: DataFrame, location: str, segments: int | None = None
) -> DataFrame:
    """Load CSV records into validated source tables, then build the warehouse and three reports.

    The stages write their tables to `source` and `warehouse` under `location`. Each table is
    replaced atomically, so rerunning after a failure at any stage gives the same result.
    """
    spark = lines.sparkSession
    source = Warehouse(spark, f"{location}/source")
    source.replace(FILE_REPORT_TABLE, load_csv(lines, source), None)
    if rejection_summary := describe_rejected_files(source.scan(FILE_REPORT_TABLE)):
        log.warning(
            "%s; the table %s in %s lists all",
            rejection_summary,
            FILE_REPORT_TABLE,
            source.location,
        )
    warehouse = Warehouse(spark, f"{location}/warehouse", segments)
    copy_tables(read_warehouse_crm(source), warehouse)
    return build_warehouse_reports(warehouse)


def warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse twice and return control totals showing that the load is idempotent."""
    source = Profile(str(data_dir))
    location = output or create_scratch_dir(spark, "warehouse")
    load_warehouse(spark, source, location)
    return compute_control_totals(load_warehouse(spark, source, location))


def crm_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full warehouse pipeline on the CSV records and return its three reports."""
    lines = read_table(spark, data_dir, CRM_CSV_LINES)
    return run_crm_pipeline(lines, output or create_scratch_dir(spark, "crm"))
