"""Readers for input tables, each stored as one Parquet file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import CRM_TABLES, TableSpec


def table_path(data_dir: str, table: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema. No Spark job runs until an action is called."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_crm(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the deals table and its three dimension tables, keyed by table name."""
    return {table.name: read_table(spark, data_dir, table) for table in CRM_TABLES}
