"""Sum, mean, population variance, min and max, with results independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
)

from tallyhouse.operators import moments
from tallyhouse.operators.frames import prepend_constants
from tallyhouse.operators.reconcile import list_mismatched_fields
from tallyhouse.schemas import ARRAY_VALUES
from tallyhouse.sources.generated import generate_uniform_integers
from tallyhouse.sources.tables import read_table


def _assert_non_empty(states: DataFrame, column: str) -> DataFrame:
    error_message = f"the column {column} has no values"
    return states.filter(assert_true(col("n") > 0, error_message).isNull())


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Compute one row of column statistics in a single scan. Fails if the column has no values."""
    return moments.statistics(_assert_non_empty(moments.states(df, column), column))


def describe_groups(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute a column's statistics for each group."""
    return moments.statistics(moments.states(df, column, group_cols))


def describe_and_verify(df: DataFrame, column: str, parallelism: int) -> DataFrame:
    """Like `describe_column`, but fail unless a second, differently partitioned run matches.

    The first run uses the input partitioning. The second hashes the values into `parallelism`
    buckets and merges their partial aggregates. Neither run shuffles the raw rows.
    """
    if parallelism < 1:
        raise ValueError("parallelism must be at least 1")
    bucketed = df.select(pmod(F.hash(column), lit(parallelism)).alias("_chunk"), column)
    first_run = prepend_constants(moments.states(df, column), run=1)
    second_run = prepend_constants(
        moments.merge(moments.states(bucketed, column, ["_chunk"])), run=2
    )
    stats = struct(*moments.STATISTICS)
    paired_stats = moments.statistics(
        _assert_non_empty(first_run.unionByName(second_run), column)
    ).agg(min_by(stats, "run").alias("left"), max_by(stats, "run").alias("right"))
    mismatches = list_mismatched_fields(paired_stats.schema["left"].dataType)
    error_message = concat(lit("differently split runs disagree on "), mismatches)
    return paired_stats.filter(
        assert_true(mismatches == "", error_message).isNull()
    ).select("left.*")


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and verify statistics over the values of all arrays combined."""
    values = read_table(spark, data_dir, ARRAY_VALUES)
    return describe_and_verify(values, "x", spark.sparkContext.defaultParallelism)


def single_scan_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over all values in a single scan, without the verification run."""
    return describe_column(read_table(spark, data_dir, ARRAY_VALUES), "x")


def array_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each array."""
    return describe_groups(read_table(spark, data_dir, ARRAY_VALUES), "x", ["array_id"])


def seeded_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible uniform integers, one per stored row, for capacity testing."""
    return generate_uniform_integers(
        spark, read_table(spark, data_dir, ARRAY_VALUES).count()
    )
