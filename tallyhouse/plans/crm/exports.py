"""Reports that query CSV exports of archived deals in place, without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.plans.crm.reports import money_sum
from tallyhouse.schemas import DEALS
from tallyhouse.sources.csv_files import validate_typed_csv


def export_report(path: str, accounts: DataFrame) -> DataFrame:
    """Summarise the CSV exports under `path` by file and deal stage.

    Reports deal count, deals with a known account, total value and total account name length. A
    file that would fail as an external table yields a single row instead, with `error_line` set to
    the start of its first malformed record. All files are read in one pass. Deals are
    pre-aggregated by account before joining to `accounts`, so a hot account cannot skew the join.
    """
    records = validate_typed_csv(accounts.sparkSession, path, DEALS.schema)
    valid_row = when(isnull("fault"), col("row"))
    account_totals = records.groupBy(
        "file_name",
        valid_row["deal_stage"].alias("deal_stage"),
        valid_row["account"].alias("account"),
    ).agg(
        count("*").alias("deals"),
        money_sum("row.close_value").alias("total_value"),
        F.min(when(isnotnull("fault"), col("line_no"))).alias("error_line"),
    )
    joined = account_totals.join(
        accounts.select("account", lit(1).alias("known")), "account", "left"
    )
    metrics = {
        "deals": F.sum("deals"),
        "known_deals": F.sum(col("deals") * zeroifnull("known")),
        "total_value": money_sum("total_value"),
        "account_chars": F.sum(col("deals") * zeroifnull(length("account"))),
    }
    stage_totals = joined.groupBy("file_name", "deal_stage").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.min("error_line").alias("error_line"),
    )
    # Each window partition holds only one row per stage.
    first_error = F.min("error_line").over(Window.partitionBy("file_name"))
    output_cols = [
        when(isnull("error_line"), col(n)).alias(n) for n in ["deal_stage", *metrics]
    ]
    return (
        stage_totals.withColumn("first_error", first_error)
        .filter(col("error_line").eqNullSafe(col("first_error")))
        .select("file_name", *output_cols, "error_line")
    )
