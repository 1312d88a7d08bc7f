"""Data quality checks for deals: orphan references, likely misspellings and value outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, lower, trim

from tallyhouse.operators.frames import inline_records, prepend_constants, union_all
from tallyhouse.operators.near_matches import match_within_one_edit
from tallyhouse.operators.outliers import find_z_score_outliers
from tallyhouse.plans.crm.reports import aggregate_deals, is_won
from tallyhouse.schemas import ACCOUNTS, DEALS, DIMENSIONS
from tallyhouse.sources.tables import read_crm, read_table, read_tables
from tallyhouse.workspace import materialize

Z_SCORE_THRESHOLD = 3


def find_unmatched_names(crm: Mapping[str, DataFrame]) -> DataFrame:
    """Find join keys missing from their dimension, with totals of the deals inner joins drop."""
    key_records = (
        {"column_name": table.key, "missing_value": col(table.key)}
        for table in DIMENSIONS
    )
    referenced_keys = crm[DEALS.name].select(inline_records(key_records), "close_value")
    known_keys = union_all(
        prepend_constants(
            crm[table.name].select(table.key).toDF("missing_value"),
            column_name=table.key,
        )
        for table in DIMENSIONS
    )
    return aggregate_deals(referenced_keys, *known_keys.columns).join(
        known_keys, known_keys.columns, "left_anti"
    )


def suggest_accounts(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Suggest accounts within edit distance 1 of each unmatched name, ignoring case and padding."""
    normalized_name = lower(trim("account")).alias("text")
    unmatched = materialize(
        aggregate_deals(deals.filter(col("account").isNotNull()), "account")
        .join(accounts, "account", "left_anti")
        .select("account", "deals", normalized_name)
    )
    matches = match_within_one_edit(
        unmatched, accounts.select(normalized_name, col("account").alias("name"))
    )
    return unmatched.join(matches, "text", "left").select(
        "account",
        "deals",
        col("name").alias("suggested_account"),
        "distance",
        coalesce("candidates", lit(0)).alias("candidates"),
    )


def find_value_outliers(
    deals: DataFrame, z_threshold: int = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Find won deals whose value is a z-score outlier among won deals of the same product."""
    won_values = deals.filter(is_won() & col("close_value").isNotNull()).select(
        DEALS.key, "product", "close_value", expr("bigint(close_value * 100) AS cents")
    )
    return find_z_score_outliers(won_values, "cents", ["product"], z_threshold).select(
        DEALS.key,
        "product",
        "close_value",
        (col("mean") / 100).alias("product_mean"),
        "z_score",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, products and agents referenced by deals but missing from their dimensions."""
    return find_unmatched_names(read_crm(spark, data_dir))


def account_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt account names."""
    return suggest_accounts(*read_tables(spark, data_dir, DEALS, ACCOUNTS))


def deal_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find won deals more than three standard deviations from their product's mean value."""
    return find_value_outliers(read_table(spark, data_dir, DEALS))
