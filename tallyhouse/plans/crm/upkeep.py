"""Maintenance of individual warehouse tables: load, reload, copy, redistribute and inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.functions.segments import stored_segment
from tallyhouse.operators.frames import prepend_constants, union_all
from tallyhouse.plans.crm.layouts import (
    CHANGED_KEYS,
    LAYOUTS,
    create_warehouse_with_layout,
)
from tallyhouse.schemas import ACCOUNTS, DEALS, TableSpec
from tallyhouse.sources.external import declare_source_table
from tallyhouse.sources.profiles import Profile
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir

ACCOUNTS_BY_PARENT = "accounts_by_parent"

_DEALS_SKEW_SQL = """
WITH per_segment AS (
    SELECT count(*) AS held FROM deals GROUP BY pmod(hash({key}), {segments})
)
SELECT max(held) AS max_rows, min(held) AS min_rows, try_divide(max(held), min(held)) AS skew_ratio
FROM per_segment
"""


def read_with_segments(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table, adding the `segment` that each row is physically stored in."""
    return warehouse.scan(name).withColumn("segment", stored_segment())


def measure_deals_skew(warehouse: Warehouse) -> DataFrame:
    """Compare the largest and smallest segments of the stored deals under their current key."""
    layout = {
        "key": warehouse.distribution_key("deals"),
        "segments": warehouse.segments("deals"),
    }
    return warehouse.sql(_DEALS_SKEW_SQL.format(**layout))


def inspect_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Report the physical row distribution and skew of every table at `location` (read-only).

    Returns one row per table and segment, including empty segments. A table without a
    distribution key counts as a single segment.
    """
    warehouse = Warehouse(spark, location)
    names = warehouse.table_names()
    if not names:
        raise LookupError(f"no table is stored in {location}")

    def read_segment_rows(name: str) -> DataFrame:
        key = warehouse.distribution_key(name)
        df = warehouse.scan(name)
        row_segments = df.select(stored_segment() if key else lit(0), lit(1))
        all_segments = spark.range(
            warehouse.segments(name) if key else 1, numPartitions=1
        )
        zero_filled = row_segments.union(all_segments.selectExpr("int(id)", "0")).toDF(
            "segment", "rows"
        )
        return prepend_constants(
            zero_filled, table_name=name, distribution_key=lit(key).cast("string")
        )

    grouped = union_all(map(read_segment_rows, names)).groupBy(
        "table_name", "segment", "distribution_key"
    )
    # Each window partition has only one row per segment.
    table_window = Window.partitionBy("table_name")
    row_count = col("rows_cnt")
    skew = ratio(
        F.max(row_count).over(table_window),
        F.min(when(row_count > 0, row_count)).over(table_window),
    )
    return (
        grouped.agg(F.sum("rows").alias("rows_cnt"))
        .withColumns(
            {
                "pct": percent(row_count, F.sum(row_count).over(table_window)),
                "skew_ratio": skew,
            }
        )
        .orderBy("table_name", "segment")
    )


def warehouse_inspect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inspect a warehouse's segments and skew, loading the tables first only if it has none."""
    location = output or create_scratch_dir(spark, "warehouse")
    if not Warehouse(spark, location).table_names():
        create_warehouse_with_layout(spark, data_dir, LAYOUTS["changed"], location)
    return inspect_warehouse(spark, location)


def _store_table(
    spark: SparkSession, data_dir: str, table: TableSpec, output: str | None
) -> Warehouse:
    return create_warehouse_with_layout(
        spark, data_dir, {table.name: table.key}, output
    )


def store_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deals distributed by id and return each with its segment."""
    return read_with_segments(_store_table(spark, data_dir, DEALS, output), DEALS.name)


def deals_skew(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deals distributed by id and measure the resulting skew."""
    return measure_deals_skew(_store_table(spark, data_dir, DEALS, output))


def append_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the source accounts to the warehouse table, creating it if it does not exist."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    warehouse.create(ACCOUNTS.name, ACCOUNTS.schema, ACCOUNTS.key, if_absent=True)
    warehouse.insert(
        ACCOUNTS.name, declare_source_table(spark, Profile(str(data_dir)), ACCOUNTS)
    )
    return warehouse.scan(ACCOUNTS.name)


def reload_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop, recreate and reload the accounts table, so that the reload adds no duplicates."""
    warehouse = _store_table(spark, data_dir, ACCOUNTS, output)
    warehouse.create(ACCOUNTS.name, ACCOUNTS.schema, ACCOUNTS.key)
    warehouse.insert(ACCOUNTS.name, read_table(spark, data_dir, ACCOUNTS))
    return warehouse.scan(ACCOUNTS.name)


def accounts_by_parent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the accounts distributed by parent company to colocate its subsidiaries."""
    warehouse = _store_table(spark, data_dir, ACCOUNTS, output)
    warehouse.create_like(ACCOUNTS_BY_PARENT, ACCOUNTS.name, key="subsidiary_of")
    warehouse.insert(ACCOUNTS_BY_PARENT, warehouse.scan(ACCOUNTS.name))
    return read_with_segments(warehouse, ACCOUNTS_BY_PARENT)


def accounts_by_sector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redistribute the stored accounts by sector and return each with its new segment."""
    warehouse = _store_table(spark, data_dir, ACCOUNTS, output)
    warehouse.redistribute({ACCOUNTS.name: CHANGED_KEYS[ACCOUNTS.name]})
    return read_with_segments(warehouse, ACCOUNTS.name)


def account_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each stored account's name, sector and country; other columns are pruned on read."""
    accounts = _store_table(spark, data_dir, ACCOUNTS, output).table(ACCOUNTS.name)
    return accounts.select("account", "sector", "office_location")


def analyze_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Analyse the stored accounts and return each column's row count, null count, min and max."""
    warehouse = _store_table(spark, data_dir, ACCOUNTS, output)
    warehouse.analyze(ACCOUNTS.name)
    return warehouse.statistics(ACCOUNTS.name)
