"""Survival analysis of time to close, treating open deals as right-censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lag,
    product,
    unix_date,
    when,
)

from tallyhouse.plans.crm.reports import LOST, WON, is_won
from tallyhouse.schemas import DEALS, PRODUCTS
from tallyhouse.sources.tables import read_tables

ENGAGING = "Engaging"


def estimate_survival_curves(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate open and cumulative won shares per series, at each age in days when a deal closed.

    Uses the Kaplan-Meier and Aalen-Johansen estimators. Engaging deals are censored at the latest
    date across all deals. Deals are pre-aggregated by product and age before the join, and each
    window partition has one row per age.
    """
    stage = col("deal_stage")
    engage_day = unix_date("engage_date")
    close_day = unix_date("close_date")
    censor_day = deals.agg(F.max(greatest(engage_day, close_day))).first()[0]
    age = when(stage == ENGAGING, censor_day).otherwise(close_day) - engage_day
    outcomes = dict(
        deals=F.count("*"), won=count_if(is_won()), lost=count_if(stage == LOST)
    )
    counts_by_age = (
        deals.filter(stage.isin(ENGAGING, WON, LOST) & (age >= 0))
        .groupBy("product", age.alias("age_days"))
        .agg(*[count.alias(name) for name, count in outcomes.items()])
        .join(products.select("product", "series"), "product")
        .groupBy("series", "age_days")
        .agg(*[F.sum(name).alias(name) for name in outcomes])
    )
    series_window = Window.partitionBy("series")
    won = col("won")
    at_risk = col("at_risk")
    age_window = series_window.orderBy("age_days")
    closed_count = won + col("lost")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("deals").over(series_window.orderBy(desc("age_days")))
        )
        .filter(closed_count > 0)
        .withColumn("open_share", product(1 - closed_count / at_risk).over(age_window))
        .withColumn("open_before", lag("open_share", default=1.0).over(age_window))
        .withColumn(
            "won_share", F.sum(won / at_risk * col("open_before")).over(age_window)
        )
        .select(
            "series", "age_days", "at_risk", "won", "lost", "open_share", "won_share"
        )
    )


def deal_close_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shares of deals won and still open, by product series and deal age in days."""
    return estimate_survival_curves(*read_tables(spark, data_dir, DEALS, PRODUCTS))
