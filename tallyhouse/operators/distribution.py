"""Measure distribution key skew across segments without redistributing the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, row_number, when

from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.functions.segments import DEFAULT_SEGMENTS, segment_for_key
from tallyhouse.operators.frames import inline_records, constant_rows


def segment_counts(
    df: DataFrame, keys: Sequence[str], segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return `rows_cnt` per `distribution_key` and non-empty `segment`, using a single scan."""
    assignments = (
        {"distribution_key": key, "segment": segment_for_key(key, segments)}
        for key in keys
    )
    return (
        df.select(inline_records(assignments))
        .groupBy("distribution_key", "segment")
        .agg(count("*").alias("rows_cnt"))
    )


def segment_shares(
    df: DataFrame, key: str, segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return `rows_cnt` and its percentage of all rows (`pct`) per non-empty `segment`."""
    total_rows = F.sum("rows_cnt").over(Window.partitionBy("distribution_key"))
    return segment_counts(df, [key], segments).select(
        "segment", "rows_cnt", percent(col("rows_cnt"), total_rows).alias("pct")
    )


def compute_skew(
    df: DataFrame, keys: Sequence[str], segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return each key's max and min non-empty segment size, skew ratio and empty segment count."""
    all_keys = constant_rows(
        df.sparkSession, [{"distribution_key": key} for key in keys]
    )
    return (
        segment_counts(df, keys, segments)
        .unionByName(all_keys, allowMissingColumns=True)
        .groupBy("distribution_key")
        .agg(
            F.max("rows_cnt").alias("max_rows"),
            F.min("rows_cnt").alias("min_rows"),
            ratio(F.max("rows_cnt"), F.min("rows_cnt")).alias("skew_ratio"),
            (segments - count("segment")).cast("int").alias("empty_segments"),
        )
    )


def rank_keys(df: DataFrame, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Rank every column as a candidate distribution key by the size of its largest segment."""
    column_records = (
        {
            "column_name": name,
            "segment": segment_for_key(name, segments),
            "value": col(name).cast("string"),
        }
        for name in df.columns
    )
    segment_stats = (
        df.select(inline_records(column_records))
        .groupBy("column_name", "segment", "value")
        .agg(count("*").alias("copies"))
        .groupBy("column_name", "segment")
        .agg(
            count("value").alias("distinct_values"),
            F.sum(when(isnull("value"), col("copies"))).alias("null_rows"),
            F.max("copies").alias("top_value_rows"),
            F.sum("copies").alias("segment_rows"),
        )
    )
    all_columns = constant_rows(
        df.sparkSession, [{"column_name": n} for n in df.columns]
    )
    column_stats = (
        segment_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("distinct_values").alias("distinct_values"),
            F.sum("null_rows").alias("null_rows"),
            F.max("top_value_rows").alias("top_value_rows"),
            F.max("segment_rows").alias("fullest_segment_rows"),
        )
        .fillna(0)
    )
    # A single-partition window is safe here: it holds only one row per column.
    rank_window = Window.partitionBy(lit(0)).orderBy(
        "fullest_segment_rows", "column_name"
    )
    return column_stats.withColumn("key_rank", row_number().over(rank_window))


def count_rows_moved(
    dist_key: str, join_key: str, segments: int = DEFAULT_SEGMENTS
) -> Column:
    """Return an aggregate counting the rows that a join on `join_key` moves to another segment."""
    changes_segment = segment_for_key(dist_key, segments) != segment_for_key(
        join_key, segments
    )
    return count_if(col(join_key).isNotNull() & changes_segment)
