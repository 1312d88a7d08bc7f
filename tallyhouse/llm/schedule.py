"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel.

At any slot, only a source's most recently released block can still be pending. The backlog size
depends only on the weights, and which blocks are pending follows from the minimum backlog since
each was released. Each task can therefore start mid-period and still match a sequential pass.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    call_function,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.expressions import constant, let
from tallyhouse.session import get_shuffle_partitions


def schedule_slots(spark: SparkSession, weights: Sequence[int]) -> DataFrame:
    """Return (turn, slot) rows for one period, where `turn` indexes the blocks in source order.

    Weights must be positive. Deadline ties go to the earlier source. Each slot costs one pass over
    the weights.
    """
    period = sum(weights)
    weights_col = constant(list(weights), "array<long>")
    turn_offsets = constant(list(accumulate(weights, initial=0)), "array<long>")
    # Appending copies the array, so each task builds `chunk_size` chunks of `chunk_size` slots.
    chunk_size = math.isqrt(period // get_shuffle_partitions(spark)) + 1
    starts = range(0, period, chunk_size**2)
    steps = sequence(lit(0), lit(chunk_size - 1))

    def make_state(served: Column, turns: Column) -> Column:
        return struct(served.alias("served"), turns.alias("turns"))

    def fill_slot(acc: Column, slot: Column) -> Column:
        def deadline_if_released(block: Column, weight: Column) -> Column:
            return when(
                release(block, weight, period) <= slot, deadline(block, weight, period)
            )

        def schedule_block(source: Column) -> Column:
            served = transform(
                acc["served"], lambda n, i: n + (i == source).cast("long")
            )
            turn = get(turn_offsets, source) + get(acc["served"], source)
            return make_state(served, concat(acc["turns"], array(turn)))

        deadlines = zip_with(acc["served"], weights_col, deadline_if_released)
        next_source = let(
            deadlines, lambda arr: array_position(arr, array_min(arr)) - 1
        )
        return let(next_source.cast("int"), schedule_block)

    def fill_chunk(acc: Column, chunk_idx: Column) -> Column:
        slots = transform(
            steps, lambda step: col("start") + chunk_idx * chunk_size + step
        )
        chunk_state = aggregate(
            slots, make_state(acc["served"], constant([], "array<long>")), fill_slot
        )
        return let(
            chunk_state,
            lambda state: make_state(
                state["served"], concat(acc["turns"], array(state["turns"]))
            ),
        )

    spans_df = _create_round_robin_df(
        spark,
        start=pa.array(starts, pa.int64()),
        served=pa.array(
            _count_scheduled_before(spark, weights, starts), pa.list_(pa.int64())
        ),
    )
    final_state = aggregate(
        steps, make_state(col("served"), constant([], "array<array<long>>")), fill_chunk
    )
    turns_df = spans_df.select(
        "start", posexplode(flatten(final_state["turns"])).alias("step", "turn")
    )
    slots_df = turns_df.select("turn", (col("start") + col("step")).alias("slot"))
    return slots_df.filter(col("slot") < period)


def release(block: Column, weight: Column, period: int) -> Column:
    return div(_widen_for_product(block, period) * period, weight)


def deadline(block: Column, weight: Column, period: int) -> Column:
    return div(_widen_for_product(block + 1, period) * period + weight - 1, weight)


def div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _widen_for_product(factor: Column, period: int) -> Column:
    """Cast `factor` to a type that won't overflow when multiplied by a value up to `period`."""
    return factor.cast("long" if period < 2**31 else "decimal(19, 0)")


def _count_scheduled_before(
    spark: SparkSession, weights: Sequence[int], starts: range
) -> list[list[int]]:
    """Count the blocks scheduled per source before each slot in `starts`.

    The pending blocks are those with the latest deadlines, provided the backlog has had capacity
    for them at every slot since their release.
    """
    period = sum(weights)

    def get_active_blocks(start: int) -> list[tuple[int, int, int]]:
        return [
            (-(-(block + 1) * period // weight), source, block * period // weight)
            for source, weight in enumerate(weights)
            for block, remainder in [divmod(weight * start, period)]
            if remainder
        ]

    bounds = sorted(
        {
            *starts,
            *(
                release_slot
                for start in starts
                for *_, release_slot in get_active_blocks(start)
            ),
        }
    )
    backlogs = _min_backlogs(spark, weights, bounds)
    states = []
    for start in starts:
        served = [-(-weight * start // period) for weight in weights]
        capacity = np.minimum.accumulate(backlogs[: bisect_left(bounds, start)][::-1])[
            ::-1
        ]
        free_positions = list(range(sum(served) - start))
        for _, source, release_slot in sorted(get_active_blocks(start), reverse=True):
            if num_free := bisect_left(
                free_positions, capacity[bisect_left(bounds, release_slot)]
            ):
                del free_positions[num_free - 1]
                served[source] -= 1
        states.append(served)
    return states


def _min_backlogs(
    spark: SparkSession, weights: Sequence[int], bounds: list[int]
) -> np.ndarray:
    """Return the minimum number of pending blocks after any slot between consecutive `bounds`."""
    period = sum(weights)
    num_filled = col("filled")
    edges = pa.array(bounds, pa.int64())
    ranges_df = _create_round_robin_df(spark, low=edges[:-1], high=edges[1:])
    slots_df = ranges_df.select(
        "low", explode(sequence(col("low") + 1, "high")).alias("filled")
    )
    backlog = aggregate(
        constant(list(weights), "array<long>"),
        -num_filled,
        lambda acc, weight: acc
        + div(_widen_for_product(num_filled, period) * weight + period - 1, period),
    )
    min_backlogs = (
        slots_df.groupBy("low").agg(F.min(backlog).alias("backlog")).toArrow()
    )
    return min_backlogs.sort_by("low")["backlog"].to_numpy()


def _create_round_robin_df(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a DataFrame from `columns`, distributing its rows round-robin across partitions."""
    table = pa.table(columns)
    indexed_table = table.append_column(
        "number", pa.array(range(len(table)), pa.int32())
    )
    return spark.createDataFrame(indexed_table).repartitionById(
        get_shuffle_partitions(spark), "number"
    )
