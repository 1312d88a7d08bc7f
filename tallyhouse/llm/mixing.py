"""Interleave sources so that every prefix of the training stream matches the target mix.

Uses proportionate-fair (Pfair) scheduling. Block j of a source with share w is scheduled at or
after its release, slot floor(j / w), and before its deadline, slot ceil((j + 1) / w). Each slot is
assigned to the released block with the earliest deadline. After any t slots, each source's block
count differs from w * t by less than one.

With integer weights, the schedule repeats with a period equal to their sum. One period is computed
from the weights alone, and each document's position is derived from its rank within its source.

When weights are a DataFrame, sources of equal weight form a tier, which is scheduled with their
total weight and serves them round-robin. Each tier block falls between the release and deadline of
the source block it represents, so the guarantee holds for any number of sources. Only the tiers
are collected to the driver, and there are fewer than sqrt(2 * period) of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import constant, let
from tallyhouse.llm.rows import pack_rows, row_hash, unpack_rows
from tallyhouse.llm.schedule import deadline, div, schedule_slots, release
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.workspace import materialize

# Key for the weight shared by the null source and all sources without an explicit weight.
OTHER_SOURCES = None
MAX_PERIOD = 100_000

Weights = Mapping[str | None, int] | DataFrame


def mix(
    docs: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return a stream of `length` documents, sampling each `source` in proportion to `weights`.

    Weights are integers, given as a mapping or a DataFrame of any size with one (source, weight)
    row per source. Each source is sampled in a seeded random order, in blocks of `block_rows`. An
    exhausted source restarts in its next `epoch`. If `length` is omitted, the stream ends just
    before the first restart. Adds `position` (contiguous from 0), `target_share`, `block`,
    `release`, `deadline` and `epoch`; sort by `position` to get the stream order.

    Unweighted sources are dropped, and the share of an empty source is redistributed. With a
    mapping, deadline ties are broken by key order, and null falls under `OTHER_SOURCES`. With a
    DataFrame, null is a regular source. Null, empty, very long and duplicate texts get no special
    handling. Empty input yields an empty stream. Other columns pass through unless an added column
    replaces them.
    """
    if block_rows < 1:
        raise ValueError("blocks must not be empty")
    queued, queues = _assign_queues(docs, weights, seed)
    queues, tier_weights = _assign_tiers(queues, seed)
    slots = materialize(schedule_slots(docs.sparkSession, tier_weights))
    period = max(sum(tier_weights), 1)
    weight = col("weight")
    size = col("size")
    block = col("block")

    def with_position(df: DataFrame, offset: Column) -> DataFrame:
        turn = col("first_turn") + block % weight * col("members")
        with_turns = df.withColumn("block", div(offset, block_rows)).withColumn(
            "turn", turn
        )
        position = (
            div(block, weight) * period + col("slot")
        ) * block_rows + offset % block_rows
        return with_turns.join(slots, "turn").withColumn("position", position)

    if length is None:
        length = with_position(queues, size).agg(F.min("position")).first()[0] or 0

    ranked = _rank_within_groups(
        join_lookup(queued, queues, ["queue"]), queues, "queue", "size"
    )
    max_offset = div(weight.cast("decimal(19, 0)") * length, period) + block_rows
    exploded = ranked.withColumn(
        "epoch", explode(sequence(lit(0), div(max_offset, size)))
    )
    offset = col("epoch") * size + col("rank")
    return unpack_rows(
        with_position(exploded.filter(offset <= max_offset), offset).filter(
            col("position") < length
        ),
        position=col("position"),
        target_share=weight / period,
        block=block,
        release=release(block, weight, period),
        deadline=deadline(block, weight, period),
        epoch=col("epoch"),
    )


def schedule_period(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period under earliest-deadline-first scheduling."""
    period = sum(weights)
    slots = [[] for _ in weights]
    waiting = [(0, source) for source, weight in enumerate(weights) if weight]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            waiting, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 1.5
) -> DataFrame:
    """Return (source, weight) for temperature sampling, proportional to size ** `exponent`.

    `exponent` is at most 1. Each source is capped at `max_boost` times its original share, so a
    small source doesn't end the mix early. Every source, including null, is weighted separately.
    Its weight is the number of documents it contributes per period, rounded up, so no weight is 0
    and no source is exhausted in the first period.
    """
    sizes = materialize(docs.groupBy("source").agg(F.count("*").alias("size")))
    # Safe to collect: there are fewer than sqrt(2 * document count) distinct sizes.
    counts = sorted(sizes.groupBy("size").count().collect())

    # The smallest sources are boosted most. Weight above the cap is redistributed to larger ones.
    remaining = sum(size * count for size, count in counts) / max_boost
    scale = 0.0
    cum_weights = list(
        accumulate(count * size**exponent for size, count in reversed(counts))
    )
    for size, count in counts:
        scale = max(
            scale, remaining / cum_weights.pop(), counts[0][0] ** (1 - exponent)
        )
        remaining -= size * count
    tempered = ceil(F.round(scale * F.pow("size", lit(exponent)), 6))
    return sizes.select("source", least("size", tempered).alias("weight"))


def _assign_queues(
    docs: DataFrame, weights: Weights, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return packed documents with a `queue`, and (queue, tier, weight, size) per active queue."""
    source = col("source")
    source_key = coalesce(concat(lit("="), source), lit(""))
    if isinstance(weights, DataFrame):
        queue = source_key
        weights_df = weights.withColumn("tier", col("weight").cast("long"))
    else:
        if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
            raise ValueError(
                f"weights must be 0 or more, and at most {MAX_PERIOD} in all"
            )
        source_names = [name for name in weights if name is not OTHER_SOURCES]
        # With no named sources, a bare `when` would be constant-folded and cause a cross join.
        queue = let(
            source, lambda name: when(name.isin(source_names), source_key).otherwise("")
        )
        rows = [
            dict(tier=i, source=name, weight=weights[name])
            for i, name in enumerate(weights)
        ]
        weights_df = _create_literal_df(
            docs, rows, "tier long, source string, weight long"
        )
    queued = pack_rows(docs, queue=queue).withColumn("order", row_hash(seed))
    queues = weights_df.select(
        source_key.alias("queue"), "tier", col("weight").cast("long")
    )
    sizes = queued.groupBy("queue").agg(F.count("*").alias("size"))
    return queued, materialize(queues.filter(col("weight") > 0).join(sizes, "queue"))


def _assign_tiers(queues: DataFrame, seed: int) -> tuple[DataFrame, list[int]]:
    """Return the queues with `first_turn` and tier size (`members`), and each tier's weight."""
    totals = sorted(queues.groupBy("tier").agg(F.count("*"), F.sum("weight")).collect())
    tier_weights = [weight for *_, weight in totals]
    rows = [
        dict(tier=tier, members=num_members, first=offset)
        for (tier, num_members, _), offset in zip(
            totals, accumulate(tier_weights, initial=0)
        )
    ]
    tiers = _create_literal_df(queues, rows, "tier long, members long, first long")
    hashed = queues.withColumn("order", xxhash64(lit(seed), "queue"))
    ranked = _rank_within_groups(
        hashed.join(broadcast(tiers), "tier"), tiers, "tier", "members"
    )
    first_turn = (col("first") + col("rank")).alias("first_turn")
    return (
        materialize(ranked.select("queue", "weight", "size", "members", first_turn)),
        tier_weights,
    )


def _rank_within_groups(
    df: DataFrame, groups: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Add a zero-based `rank` within each group, splitting large groups to avoid skew.

    Both DataFrames must have `key` and `size_col`. `order` is a uniform hash, so equal ranges of it
    divide a large group into even splits. Splits are assigned to partitions round-robin, and their
    ranks are offset by the row counts of the preceding splits. Small groups share extra splits.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    split_size = (groups.agg(F.sum(size_col)).first()[0] or 0) // num_partitions + 1
    is_large = col(size_col) > split_size
    num_splits = div(col(size_col) - 1, split_size) + 1
    large_groups = dict(
        sorted(groups.filter(is_large).select(key, num_splits).collect())
    )
    bounds = list(accumulate(large_groups.values(), initial=0))
    first_split = constant(dict(zip(large_groups, bounds)), "map<string, int>")[
        col(key).cast("string")
    ]
    scaled_hash = (shiftright("order", 32) + 2**31) * num_splits
    shared_split = bounds[-1] + pmod(xxhash64(key), lit(num_partitions))
    split_id = when(is_large, first_split + shiftright(scaled_hash, 32)).otherwise(
        shared_split
    )
    split_df = df.withColumn("piece", split_id.cast("int"))
    counts = dict(split_df.groupBy("piece").count().collect())
    offsets = []
    for start, stop in zip(bounds, bounds[1:]):
        offsets += [
            0,
            *accumulate(counts.get(split_id, 0) for split_id in range(start, stop)),
        ][:-1]
    local_rank = (
        row_number().over(Window.partitionBy("piece", key).orderBy("order")) - 1
    )
    partitioned = split_df.repartitionById(
        min(bounds[-1] + num_partitions, 2 * num_partitions), "piece"
    )
    return partitioned.withColumn(
        "rank", _lookup_by_index(offsets + [0] * num_partitions, "piece") + local_rank
    )


def _create_literal_df(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    literal = constant(rows, f"array<struct<{schema}>>")
    return df.sparkSession.range(1, numPartitions=1).select(inline(literal))


def _lookup_by_index(values: Iterable[int], index: Column | str) -> Column:
    return get(constant(list(values), "array<long>"), index)
