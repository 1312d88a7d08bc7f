"""The three standard sales reports.

Each report scans the deals once and shuffles only aggregates. Join keys must match exactly, so
deals with a null, misspelt or unknown key are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_distinct, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import largest
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.schemas import ACCOUNTS, DEALS, MONEY_SUM, PRODUCTS, SALES_TEAMS
from tallyhouse.sources.tables import read_tables

# Deal stage values, spelt exactly as the reports expect them.
OPEN_STAGES = ("Prospecting", "Engaging")
WON = "Won"
LOST = "Lost"

TOP_GROUPS_LIMIT = 20

# Maps each dimension's key column to the table's size in bytes, if stored statistics are available.
TableSizes = Mapping[str, int] | None


def is_won() -> Column:
    return col("deal_stage") == WON


def money_sum(amount: Column | str) -> Column:
    """Sum an amount exactly, casting to `MONEY_SUM` so that re-aggregating keeps the same type."""
    return F.sum(amount).cast(MONEY_SUM)


def company_group() -> Column:
    """Return an account's direct parent, or the account itself if it has none."""
    return coalesce("subsidiary_of", "account").alias("group_name")


def aggregate_deals(deals: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the deal count (`deals`) and `total_value` by the given keys."""
    return deals.groupBy(*keys).agg(
        count("*").alias("deals"), money_sum("close_value").alias("total_value")
    )


def join_deal_totals(
    deals: DataFrame,
    dimensions: Sequence[DataFrame],
    *extra_columns: str,
    sizes: TableSizes = None,
) -> DataFrame:
    """Join deals to each dimension on its first column, with additive `deals` and `total_value`.

    The dimensions are broadcast if all are within the broadcast threshold. Otherwise the deals are
    pre-aggregated by the join keys and `extra_columns`, so that a hot account does not skew the
    join.
    """
    join_keys = [dimension.columns[0] for dimension in dimensions]
    if all(map(fits_broadcast, dimensions, map((sizes or {}).get, join_keys))):
        df = deals.selectExpr(
            *join_keys, *extra_columns, "1 AS deals", "close_value AS total_value"
        )
        dimensions = [broadcast(dimension) for dimension in dimensions]
    else:
        df = aggregate_deals(deals, *join_keys, *extra_columns)
    for key, dimension in zip(join_keys, dimensions):
        df = df.join(dimension, key)
    return df


def funnel(
    deals: DataFrame, accounts: DataFrame, sizes: TableSizes = None
) -> DataFrame:
    """Return deal count and total value per stage, for deals with a matching account."""
    return (
        join_deal_totals(deals, [accounts.select("account")], "deal_stage", sizes=sizes)
        .groupBy("deal_stage")
        .agg(
            F.sum("deals").alias("deals"), money_sum("total_value").alias("total_value")
        )
    )


def count_by_office_and_series(
    deals: DataFrame,
    products: DataFrame,
    sales_teams: DataFrame,
    sizes: TableSizes = None,
) -> DataFrame:
    """Count deals in all stages per regional office and product series."""
    return (
        join_deal_totals(deals, [products, sales_teams], sizes=sizes)
        .groupBy("regional_office", "series")
        .agg(F.sum("deals").alias("deals"))
    )


def top_groups(
    deals: DataFrame,
    accounts: DataFrame,
    limit: int = TOP_GROUPS_LIMIT,
    ids_repeat: bool = False,
    sizes: TableSizes = None,
) -> DataFrame:
    """Return the top company groups by descending won revenue, with distinct won deal counts.

    `opportunity_id` is the primary key, so the row count equals the distinct deal count. If the
    table was loaded without validation, set `ids_repeat` to count distinct ids at the cost of a
    shuffle.
    """
    extra_columns = [DEALS.key] if ids_repeat else []
    deal_count = count_distinct(DEALS.key) if ids_repeat else F.sum("deals")
    account_groups = accounts.select("account", company_group())
    groups = (
        join_deal_totals(
            deals.filter(is_won()), [account_groups], *extra_columns, sizes=sizes
        )
        .groupBy("group_name")
        .agg(deal_count.alias("deals"), money_sum("total_value").alias("revenue"))
    )
    return largest(groups, "revenue", "group_name", limit)


def all_reports(crm: Mapping[str, DataFrame], sizes: TableSizes = None) -> DataFrame:
    """Union the three reports into one schema: `report`, `label`, `sub_label`, `deals`, `amount`."""
    deals = crm[DEALS.name]
    accounts = crm[ACCOUNTS.name]
    stages = funnel(deals, accounts, sizes)
    offices = count_by_office_and_series(
        deals, crm[PRODUCTS.name], crm[SALES_TEAMS.name], sizes
    )
    groups = top_groups(deals, accounts, sizes=sizes)
    empty_label = lit("")
    null_amount = lit(None).cast(MONEY_SUM)
    reports = {
        "funnel": stages.select("deal_stage", empty_label, "deals", "total_value"),
        "office_series": offices.select(
            "regional_office", "series", "deals", null_amount
        ),
        "top_groups": groups.select("group_name", empty_label, "deals", "revenue"),
    }
    return union_all(
        df.select(lit(name), "*").toDF(
            "report", "label", "sub_label", "deals", "amount"
        )
        for name, df in reports.items()
    )


def sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count and total value per stage."""
    return funnel(*read_tables(spark, data_dir, DEALS, ACCOUNTS))


def deals_by_office_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per regional office and product series."""
    return count_by_office_and_series(
        *read_tables(spark, data_dir, DEALS, PRODUCTS, SALES_TEAMS)
    )


def top_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 company groups by won revenue."""
    return top_groups(*read_tables(spark, data_dir, DEALS, ACCOUNTS))
