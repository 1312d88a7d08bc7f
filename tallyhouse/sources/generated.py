"""Reproducible synthetic input for the statistics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

# The default range of generated values; the upper bound is exclusive.
DEFAULT_LOW = -100_000
DEFAULT_HIGH_EXCLUSIVE = 100_000
DEFAULT_SEED = 42
_ROWS_PER_TASK = 2**24


def generate_uniform_integers(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    low: int = DEFAULT_LOW,
    high: int = DEFAULT_HIGH_EXCLUSIVE,
) -> DataFrame:
    """Generate `size` rows with a zero-based `seq_no` and `x` uniformly distributed in [low, high).

    `x` is a hash of the seed and `seq_no`. Unlike `rand`, it doesn't depend on the partitioning,
    so each `seq_no` gets the same value across task retries, clusters and dataset sizes.
    """
    if size < 0 or low >= high:
        raise ValueError("size must not be negative, and low must be below high")
    num_partitions = max(spark.sparkContext.defaultParallelism, size // _ROWS_PER_TASK)
    random_value = pmod(xxhash64(lit(seed).cast("long"), "id"), lit(high - low)) + low
    ids_df = spark.range(size, numPartitions=num_partitions)
    return ids_df.select(col("id").alias("seq_no"), random_value.alias("x"))
