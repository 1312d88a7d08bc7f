"""Value distributions: exact quantiles per array and a histogram of the whole column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quantiles import compute_exact_quantiles
from tallyhouse.operators.sketches import compute_equal_depth_bounds
from tallyhouse.schemas import ARRAY_VALUES
from tallyhouse.sources.tables import read_table

REPORTED_PERCENTS = (25, 50, 75, 99)
HISTOGRAM_BUCKETS = 100


def array_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of each array, regardless of its size."""
    values = read_table(spark, data_dir, ARRAY_VALUES)
    return compute_exact_quantiles(values, "x", ["array_id"], REPORTED_PERCENTS)


def approx_array_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds of a 100-bucket equal-depth histogram of all values in a single scan."""
    return compute_equal_depth_bounds(
        read_table(spark, data_dir, ARRAY_VALUES), "x", HISTOGRAM_BUCKETS
    )
