"""Exact partial aggregates (states) per array and load date, and statistics derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit

from tallyhouse.operators import moments
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.plans.arrays.statistics import describe_groups
from tallyhouse.schemas import ARRAY_VALUES, DATE, LONG, WIDE_INTEGER, columns
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import create_scratch_dir

STATE_COLUMNS = columns(
    array_id=LONG,
    load_date=DATE,
    n=LONG,
    total_sum=WIDE_INTEGER,
    sum_squares=WIDE_INTEGER,
    minimum=LONG,
    maximum=LONG,
)


class DailyStateTable:
    """The aggregate state table stored under `location`, partitioned by load date."""

    def __init__(self, spark: SparkSession, location: str):
        path = f"{location}/daily_states"
        self._table = PartitionedTable(spark, path, STATE_COLUMNS, "load_date")

    def refresh(self, values: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite only the partitions for `days`, which defaults to all days in `values`."""
        if days is not None:
            values = values.filter(col("load_date").isin(list(days)))
        states = moments.to_storage_format(
            moments.states(values, "x", ["array_id", "load_date"])
        )
        self._table.replace_partitions(
            states.hint("rebalance", "load_date"), also=days or ()
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def per_array(self) -> DataFrame:
        """Return statistics for each array across all days."""
        return moments.statistics(
            moments.merge(moments.from_storage_format(self.read()), ["array_id"])
        )

    def as_of_each_day(self) -> DataFrame:
        """Return cumulative statistics for all values loaded up to and including each day."""
        daily_states = moments.merge(
            moments.from_storage_format(self.read()), ["load_date"]
        )
        # The single window partition holds only one row per calendar day.
        cumulative_window = Window.partitionBy(lit(0)).orderBy("load_date")
        return moments.statistics(
            moments.merge_over_window(daily_states, cumulative_window)
        )


def _refresh_daily_states(
    spark: SparkSession, data_dir: str, output: str | None
) -> DailyStateTable:
    state_table = DailyStateTable(spark, output or create_scratch_dir(spark, "states"))
    state_table.refresh(read_table(spark, data_dir, ARRAY_VALUES))
    return state_table


def partial_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the aggregate state for each array and load date, and return the stored table."""
    return _refresh_daily_states(spark, data_dir, output).read()


def merge_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the stored states into cumulative statistics for the whole column as of each day."""
    return _refresh_daily_states(spark, data_dir, output).as_of_each_day()


def verify_daily_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile per-array statistics from the stored states with those from the raw values."""
    merged_stats = _refresh_daily_states(spark, data_dir, output).per_array()
    direct_stats = describe_groups(
        read_table(spark, data_dir, ARRAY_VALUES), "x", ["array_id"]
    )
    return reconcile(direct_stats, merged_stats, ["array_id"]).drop("left", "right")
