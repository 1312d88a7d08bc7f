"""Common listing and aggregation queries on deals and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, count_if

from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.operators.joins import join_lookup, shuffle_lookup
from tallyhouse.operators.ranking import largest
from tallyhouse.plans.crm.reports import (
    LOST,
    WON,
    company_group,
    aggregate_deals,
    is_won,
    money_sum,
)
from tallyhouse.schemas import ACCOUNTS, DEAL_CHANGES, DEALS, PRODUCTS, SALES_TEAMS
from tallyhouse.sources.tables import read_table, read_tables

LARGEST_DEALS_LIMIT = 20


def won_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals whose stage is exactly 'Won'."""
    return read_table(spark, data_dir, DEALS).filter(is_won())


def largest_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 deals by value, in descending order with nulls last."""
    return largest(
        read_table(spark, data_dir, DEALS),
        "close_value",
        DEALS.key,
        LARGEST_DEALS_LIMIT,
    )


def deals_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account's sector to each deal, dropping deals with no matching account."""
    deals, accounts = read_tables(spark, data_dir, DEALS, ACCOUNTS)
    sectors = accounts.select("account", "sector")
    return join_lookup(deals, sectors, ["account"]).select(*DEALS.columns, "sector")


def deals_with_account_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join deals to their full account rows without broadcasting the accounts."""
    deals, accounts = read_tables(spark, data_dir, DEALS, ACCOUNTS)
    joined = shuffle_lookup(deals, accounts, ["account"])
    return joined.select(*DEALS.columns, *ACCOUNTS.columns[1:])


def deals_with_series_and_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add series and regional office to each deal, dropping unmatched products and agents."""
    deals, products, teams = read_tables(spark, data_dir, DEALS, PRODUCTS, SALES_TEAMS)
    joined = join_lookup(
        join_lookup(deals, products, ["product"]), teams, ["sales_agent"]
    )
    return joined.select(*DEALS.columns, "series", "regional_office")


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count and total value per account name, including unknown accounts."""
    return aggregate_deals(read_table(spark, data_dir, DEALS), "account")


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per sales agent and stage."""
    deals = read_table(spark, data_dir, DEALS)
    return aggregate_deals(deals, "sales_agent", "deal_stage").drop("total_value")


def stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's share of all deals, counting spelling variants separately."""
    deals = read_table(spark, data_dir, DEALS)
    share = percent(col("deals"), deals.agg(count("*")).scalar()).alias("pct")
    return aggregate_deals(deals, "deal_stage").select("deal_stage", "deals", share)


def product_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each product's closed deals that were won; null if none closed."""
    closed_count = count_if(col("deal_stage").isin(WON, LOST))
    return (
        read_table(spark, data_dir, DEALS)
        .groupBy("product")
        .agg(
            closed_count.alias("decided"),
            percent(count_if(is_won()), closed_count).alias("won_pct"),
        )
    )


def staging_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of staged changes and distinct deals, with a control total of values."""
    return (
        read_table(spark, data_dir, DEAL_CHANGES)
        .groupBy(col("changed_at").cast("date").alias("day"))
        .agg(
            count("*").alias("changes"),
            count_distinct(DEALS.key).alias("deals"),
            money_sum("close_value").alias("total_value"),
        )
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company group that each account is reported under."""
    return read_table(spark, data_dir, ACCOUNTS).select("account", company_group())


def accounts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts sorted by year established, oldest first with nulls last."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return accounts.orderBy(asc_nulls_last("year_established"), "account")


def revenue_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's annual revenue per employee in millions; null if it has no employees."""
    per_employee = ratio(col("revenue"), col("employees")).alias("revenue_per_employee")
    return read_table(spark, data_dir, ACCOUNTS).select(
        "account", "sector", per_employee
    )
