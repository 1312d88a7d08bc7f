"""Full extracts of the deals table for analysts and downstream systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    row_number,
    sample_for_range_bounds,
)
from tallyhouse.plans.crm.reports import company_group
from tallyhouse.schemas import ACCOUNTS, DEALS, PRODUCTS, SALES_TEAMS
from tallyhouse.sources.tables import read_crm, read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.workspace import create_scratch_dir

WIDE_TABLE = "deals_wide"


def denormalise_deals(crm: Mapping[str, DataFrame]) -> DataFrame:
    """Join deals to the account, product and sales team dimensions, dropping unmatched deals."""
    accounts = crm[ACCOUNTS.name].select(
        "account", "sector", "office_location", company_group()
    )
    df, dimension_cols = crm[DEALS.name], []
    for dimension in (accounts, crm[PRODUCTS.name], crm[SALES_TEAMS.name]):
        join_key, *attributes = dimension.columns
        df = join_lookup(df, dimension, [join_key])
        dimension_cols += attributes
    return df.select(*DEALS.columns, *dimension_cols)


def export_by_close_date(deals: DataFrame, path: str) -> DataFrame:
    """Write deals to a new directory, globally sorted by close date in file name order.

    Open deals come last. `seq_no` numbers the rows from 1. Sorting, numbering and writing share
    one shuffle.
    """
    order_by = [isnull("close_date"), col("close_date"), col(DEALS.key)]
    numbered = RangePartitionedWindow(
        sample_for_range_bounds(deals), [], order_by
    ).scan(deals, seq_no=row_number())
    sorted_deals = numbered.sortWithinPartitions("seq_no").select(
        "seq_no", *deals.columns
    )
    sorted_deals.write.parquet(path)
    return deals.sparkSession.read.schema(sorted_deals.schema).parquet(path)


def deals_star_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deals joined to all three dimensions as one wide table, and return it."""
    warehouse = Warehouse(spark, output or create_scratch_dir(spark, "warehouse"))
    warehouse.replace(
        WIDE_TABLE, denormalise_deals(read_crm(spark, data_dir)), DEALS.key
    )
    return warehouse.scan(WIDE_TABLE)


def deals_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all deals sorted by close date, and return the exported data."""
    path = f"{output or create_scratch_dir(spark, 'export')}/deals_by_close_date"
    return export_by_close_date(read_table(spark, data_dir, DEALS), path)
