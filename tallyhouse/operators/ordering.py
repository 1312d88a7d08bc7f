"""Window functions for groups that may be too large for one task.

A standard window sends each group to a single task. `RangePartitionedWindow` first splits hot
groups into contiguous ranges of roughly equal size. The window is evaluated within each range, and
one summary row per range propagates results across range boundaries. Rows are shuffled once, and
if no group is hot, the query plan is that of a standard window.

Sampling only determines the range bounds. Every row is processed, and the bounds never affect the
results.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.numbers import add_known
from tallyhouse.operators.sizing import sample_rows
from tallyhouse.session import get_shuffle_partitions

_SAMPLE_ROWS_PER_RANGE = 40
_RANGES_PER_TASK = 4
_MAX_RANGES = 2**15
_RANGE_ID_COLUMN = "_piece"
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function decomposed so that it can be evaluated per range.

    `inside` computes the local value within a range, `summary` aggregates a range (given the rows'
    sort key), `across` derives a range's carry-in value from the summaries of its group, and
    `combine` merges the local and carry-in values.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_offset_function(
    value: Column | str, shift: Callable, boundary_agg: Callable
) -> SplitWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct((col(value) if isinstance(value, str) else value).alias("value"))
    return SplitWindowFunction(
        inside=lambda window: shift(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: shift(summary).over(window),
        combine=lambda local, carry_in: coalesce(local, carry_in)["value"],
    )


def lag_value(value: Column | str) -> SplitWindowFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _build_offset_function(value, lag, max_by)


def lead_value(value: Column | str) -> SplitWindowFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _build_offset_function(value, lead, min_by)


def running_sum(value: Column | str) -> SplitWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return SplitWindowFunction(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=add_known,
    )


def row_number() -> SplitWindowFunction:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> SplitWindowFunction:
    """Return the sum over the whole group."""
    return SplitWindowFunction(
        inside=lambda window: F.sum(value).over(_with_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _with_unbounded_frame(window)
        ),
        combine=lambda local, carry_in: coalesce(carry_in, local),
    )


def preceding_max(value: Column | str) -> SplitWindowFunction:
    """Return the maximum over all preceding rows, excluding the current row."""
    return SplitWindowFunction(
        inside=lambda window: F.max(value).over(_before(window)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_before(window)),
        combine=greatest,
    )


def sample_for_range_bounds(rows: DataFrame) -> DataFrame:
    """Take a sample for `RangePartitionedWindow`, sized by shuffle partitions, not data volume."""
    num_ranges = min(
        get_shuffle_partitions(rows.sparkSession) * _RANGES_PER_TASK, _MAX_RANGES
    )
    return sample_rows(rows, num_ranges * _SAMPLE_ROWS_PER_RANGE)


class RangePartitionedWindow:
    """A window partitioned by `keys` that splits the hot groups found in `sample` into ranges.

    `order_by` sorts ascending with nulls first and must have no ties within a group. Without keys,
    all rows form one group.
    """

    def __init__(
        self, sample: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._order = [
            col(expr) if isinstance(expr, str) else expr for expr in order_by
        ]
        self._group = xxhash64(*keys) if keys else lit(0)
        self._position = struct(
            self._group.alias("group"),
            *[expr.alias(f"term_{index}") for index, expr in enumerate(self._order)],
        )
        sort_keys = sample.select(self._position.alias("position"))
        self._cuts_type = ArrayType(sort_keys.schema[0].dataType)
        self._cuts = _choose_range_bounds(sort_keys)
        if not keys:
            # These ranges are partitioned by ID, not by hash, so one per task is balanced enough.
            stride = len(self._cuts) // get_shuffle_partitions(sample.sparkSession) or 1
            self._cuts = self._cuts[stride - 1 :: stride]

    def scan(self, rows: DataFrame, **window_funcs: SplitWindowFunction) -> DataFrame:
        """Add one column to `rows` per window function, named after its keyword argument.

        Without keys, the output partitions follow the global sort order.
        """
        ranged = self._with_piece(rows)
        window = Window.partitionBy(*self._keys, _RANGE_ID_COLUMN).orderBy(*self._order)
        partitioned = (
            ranged
            if self._keys
            else ranged.repartitionById(len(self._cuts) + 1, _RANGE_ID_COLUMN)
        )
        local_results = partitioned.withColumns(
            {
                f"_inside_{name}": func.inside(window)
                for name, func in window_funcs.items()
            }
        )
        # Safe to broadcast: only hot groups have carry-in values, so there are at most two rows
        # per range bound, regardless of data volume.
        carry_in = broadcast(
            self._inherited(ranged.filter(self._is_hot()), window_funcs)
        )
        join_condition = struct(*self._keys, _RANGE_ID_COLUMN) == col("_heir")
        return local_results.join(carry_in, join_condition, "left").select(
            *rows.columns,
            *[
                func.combine(col(f"_inside_{name}"), col(f"_inherited_{name}")).alias(
                    name
                )
                for name, func in window_funcs.items()
            ],
        )

    def _is_hot(self) -> Column:
        hot_groups = sorted({bound["group"] for bound in self._cuts})
        return self._group.isin(hot_groups) if hot_groups else lit(False)

    def _with_piece(self, rows: DataFrame) -> DataFrame:
        """Add a range ID: the number of bounds at or before the row in hot groups, otherwise 0.

        This is a binary search that stays in generated code: each projection computes one more bit
        of the ID and holds only the bounds needed for that bit.
        """
        df = rows.withColumn(_RANGE_ID_COLUMN, lit(0))
        range_id = col(_RANGE_ID_COLUMN)
        if not self._cuts:
            return df
        df = df.withColumn("_position", when(self._is_hot(), self._position))
        for bit in reversed(range(len(self._cuts).bit_length())):
            bounds_json = json.dumps(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            bound = get(
                from_json(
                    lit(bounds_json), self._cuts_type, _MICROSECOND_FORMAT_OPTIONS
                ),
                range_id,
            )
            bit_value = when(bound <= col("_position"), 1).otherwise(0)
            df = df.withColumn(_RANGE_ID_COLUMN, range_id * 2 + bit_value)
        # The generator stops the optimizer from inlining the projections into one exponentially
        # large expression.
        return df.select(
            *rows.columns, explode(array(range_id)).alias(_RANGE_ID_COLUMN)
        )

    def _inherited(
        self, hot_rows: DataFrame, window_funcs: dict[str, SplitWindowFunction]
    ) -> DataFrame:
        summaries = hot_rows.groupBy(*self._keys, _RANGE_ID_COLUMN).agg(
            *[
                func.summary(struct(*self._order)).alias(f"_summary_{name}")
                for name, func in window_funcs.items()
            ]
        )
        window = Window.partitionBy(*self._keys or [self._group]).orderBy(
            _RANGE_ID_COLUMN
        )
        return summaries.select(
            struct(*self._keys, _RANGE_ID_COLUMN).alias("_heir"),
            *[
                func.across(col(f"_summary_{name}"), window).alias(f"_inherited_{name}")
                for name, func in window_funcs.items()
            ],
        )


def _choose_range_bounds(sort_keys: DataFrame) -> list[dict]:
    """Pick evenly spaced sampled sort keys, keeping those whose group fills the preceding range."""
    step = _SAMPLE_ROWS_PER_RANGE
    ordered = col("ordered")

    def is_range_bound(sort_key: Column, index: Column) -> Column:
        return (index % step == 0) & (
            get(ordered, index - step)["group"] == sort_key["group"]
        )

    sorted_sample = sort_keys.agg(sort_array(collect_list("position")).alias("ordered"))
    bounds_json = to_json(
        F.filter(ordered, is_range_bound), _MICROSECOND_FORMAT_OPTIONS
    )
    return json.loads(sorted_sample.select(bounds_json).first()[0])
