"""Join group-level aggregates back to each row, handling skewed groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.llm.salting import join_salted
from tallyhouse.llm.staging import Staging


def with_group_aggregates(
    df: DataFrame,
    group_col: str,
    aggregates: Sequence[Column],
    staging: Staging,
    only: Column | bool = True,
) -> DataFrame:
    """Add each group's `aggregates` to its rows, keeping the groups that match the `only` filter.

    Large groups use partial aggregation, and the join is salted by `node` to avoid skew.
    """
    group_stats = staging.keep(df.groupBy(group_col).agg(*aggregates).filter(lit(only)))
    return join_salted(df, group_stats.hint("merge"), [group_col], spread_by=["node"])
