"""Metrics for choosing distribution keys, computed without writing or redistributing any table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.segments import DEFAULT_SEGMENTS
from tallyhouse.operators import distribution
from tallyhouse.operators.frames import inline_records, prepend_constants, union_all
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    group_sum,
    running_sum,
    sample_for_range_bounds,
)
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.plans.crm.layouts import LAYOUTS
from tallyhouse.schemas import ACCOUNTS, DEALS, DIMENSIONS, TableSpec
from tallyhouse.sources.tables import read_crm, read_table
from tallyhouse.workspace import materialize

JOIN_KEYS = tuple(table.key for table in DIMENSIONS)
HOT_KEY_SHARE = 0.01

Layouts = Mapping[str, Mapping[str, str]]


def compute_layout_skew(
    crm: Mapping[str, DataFrame],
    layouts: Layouts = LAYOUTS,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Compute the skew of every distribution key in `layouts`, scanning each table once."""

    def compute_table_skew(name: str) -> DataFrame:
        keys = list(dict.fromkeys(layout[name] for layout in layouts.values()))
        return prepend_constants(
            distribution.compute_skew(crm[name], keys, segments), table_name=name
        )

    return union_all(map(compute_table_skew, crm))


def estimate_join_movement(
    crm: Mapping[str, DataFrame],
    layouts: Layouts = LAYOUTS,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Estimate the rows moved by a shuffle join and a broadcast join, per layout and dimension."""

    def build_movement_record(
        layout: str, dimension: TableSpec, side: TableSpec
    ) -> dict[str, Column | str]:
        rows_moved = distribution.count_rows_moved(
            layouts[layout][side.name], dimension.key, segments
        )
        return {"layout": layout, "dimension": dimension.name, "moved": rows_moved}

    def estimate_dimension_movement(table: TableSpec) -> DataFrame:
        broadcast_cost = {"copied_rows": count("*") * (segments - 1)}
        records = (
            build_movement_record(name, table, table) | broadcast_cost
            for name in layouts
        )
        return crm[table.name].select(inline_records(records))

    fact_records = (
        build_movement_record(name, table, DEALS)
        for name in layouts
        for table in DIMENSIONS
    )
    fact_side = crm[DEALS.name].select(inline_records(fact_records))
    dimension_side = union_all(map(estimate_dimension_movement, DIMENSIONS))
    shuffle_cost = col("fact_rows_moved") + col("dimension_rows_moved")
    return (
        fact_side.withColumnRenamed("moved", "fact_rows_moved")
        .join(dimension_side, ["layout", "dimension"])
        .withColumnRenamed("moved", "dimension_rows_moved")
        .withColumn(
            "cheaper", when(col("copied_rows") < shuffle_cost, "copy").otherwise("move")
        )
    )


def compute_account_shares(deals: DataFrame) -> DataFrame:
    """Compute each account's share of deals and the cumulative share by descending deal count."""
    counts = materialize(deals.groupBy("account").agg(count("*").alias("deals")))
    sort_keys = [-col("deals"), isnull("account"), col("account")]
    ranked = RangePartitionedWindow(
        sample_for_range_bounds(counts), [], sort_keys
    ).scan(counts, so_far=running_sum("deals"), all_deals=group_sum("deals"))
    return ranked.select(
        "account",
        "deals",
        percent(col("deals"), col("all_deals")).alias("pct"),
        percent(col("so_far"), col("all_deals")).alias("cumulative_pct"),
    )


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and share per segment for deals and accounts distributed by primary key."""
    return union_all(
        prepend_constants(
            distribution.segment_shares(read_table(spark, data_dir, table), table.key),
            table_name=table.name,
        )
        for table in (DEALS, ACCOUNTS)
    ).orderBy("table_name", "segment")


def join_key_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per segment, using each join key as a candidate distribution key."""
    return distribution.segment_counts(read_table(spark, data_dir, DEALS), JOIN_KEYS)


def skew_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of largest to smallest segment for every warehouse distribution key."""
    return compute_layout_skew(read_crm(spark, data_dir))


def join_movement_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rows that each star join moves between segments under each layout."""
    return estimate_join_movement(read_crm(spark, data_dir))


def distribution_key_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every column of the deals table as a candidate distribution key."""
    return distribution.rank_keys(read_table(spark, data_dir, DEALS))


def account_deal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deal concentration by account."""
    return compute_account_shares(read_table(spark, data_dir, DEALS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join key values that occur in at least 1% of deals and would overload a segment."""
    return find_frequent_values(
        read_table(spark, data_dir, DEALS), JOIN_KEYS, HOT_KEY_SHARE
    )
