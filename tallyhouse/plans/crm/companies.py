"""Company ownership hierarchies of any depth. The standard report covers only direct parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.hierarchy import resolve_ancestor_chains, subtree_sums
from tallyhouse.plans.crm.reports import aggregate_deals, is_won
from tallyhouse.schemas import ACCOUNTS, DEALS, MONEY_SUM
from tallyhouse.sources.tables import read_table, read_tables


def find_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Find each account's ultimate parent, or the cycle or unknown parent that ends its chain."""
    edges = accounts.select("account", "subsidiary_of").toDF("node", "parent")
    return resolve_ancestor_chains(edges).select(
        col("node").alias("account"),
        col("top").alias("ultimate_parent"),
        col("depth").cast("int"),
        "chain_end",
    )


def roll_up_revenue(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up member count, won deals and revenue over each account and all its subsidiaries."""
    won_totals = aggregate_deals(deals.filter(is_won()), "account")
    edges = accounts.join(won_totals, "account", "left").select(
        col("account").alias("node"),
        col("subsidiary_of").alias("parent"),
        lit(1).cast("long").alias("members"),
        coalesce("deals", lit(0)).alias("won_deals"),
        col("total_value").cast("decimal(38,2)").alias("revenue"),
    )
    return subtree_sums(edges, ["members", "won_deals", "revenue"]).select(
        col("node").alias("account"),
        "members",
        "won_deals",
        col("revenue").cast(MONEY_SUM),
    )


def company_ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ultimate parent."""
    return find_ultimate_parents(read_table(spark, data_dir, ACCOUNTS))


def company_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals and revenue for each company, including all its subsidiaries."""
    return roll_up_revenue(*read_tables(spark, data_dir, DEALS, ACCOUNTS))
