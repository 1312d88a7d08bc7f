"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    group_sum,
    running_sum,
    sample_for_range_bounds,
)


def compute_exact_quantiles(
    df: DataFrame, column: str, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's value count `n` and a `p<percentile>` column per percentile.

    A quantile is the smallest value with at least that fraction of the group's values at or below
    it, so it is never interpolated. Nulls are ignored. Duplicate values are pre-aggregated before
    the shuffle, and a skewed group is ranked across multiple partitions.
    """
    value_counts = df.groupBy(*group_cols, column).agg(count(column).alias("_copies"))
    ranked = RangePartitionedWindow(
        sample_for_range_bounds(df), group_cols, [column]
    ).scan(value_counts, _rank=running_sum("_copies"), _values=group_sum("_copies"))

    def build_quantile(percentile: int):
        meets_rank = col("_rank") * 100 >= col("_values") * percentile
        return F.min(when(meets_rank, col(column))).alias(f"p{percentile}")

    return ranked.groupBy(*group_cols).agg(
        F.sum("_copies").alias("n"), *map(build_quantile, percentiles)
    )
