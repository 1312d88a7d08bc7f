"""Shuffle rows into shards: permute locally, exchange using a sampled matrix, and permute again.

Senders are hash buckets of the input and receivers are slot ranges within shards. There are about
sqrt(row count) / 4 of each, so the matrix stays much smaller than the data and no shard has to
pass through a single task. A row's sender and both random sort keys derive from its content, so
the result is independent of file layout, cluster size and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import constant
from tallyhouse.llm.rows import pack_rows, row_hash, unpack_rows
from tallyhouse.llm.sharding.matrix import communication_matrix


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous zero-based index per shard.

    Every permutation is equally likely. Shard sizes differ by at most one row, with larger shards
    first. Any schema is accepted: rows with nulls, texts of any length and duplicate rows all get
    their own slot. Shards beyond the row count are empty, so empty input leaves all shards empty.
    Existing `shard` and `slot` columns are overwritten; no other column names are reserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = df.count()
    # With a single sender the join key would be constant, turning the join into a cross join.
    num_senders = _next_power_of_two(max(math.isqrt(num_rows) // 4, 2))
    packed_df = pack_rows(df).withColumn("order", row_hash(seed))
    packed_df = packed_df.withColumn(
        "sender", pmod("order", lit(num_senders)).cast("int")
    )
    sender_totals = dict(packed_df.groupBy("sender").count().collect())

    receivers_per_shard = max(num_senders // num_shards, 1)
    range_sizes = [
        _split_evenly(size, receivers_per_shard)
        for size in _split_evenly(num_rows, num_shards)
    ]
    receiver_totals = [size for sizes in range_sizes for size in sizes]
    receiver_totals += [0] * (
        _next_power_of_two(len(receiver_totals)) - len(receiver_totals)
    )
    matrix_df = communication_matrix(
        df.sparkSession,
        [sender_totals.get(sender, 0) for sender in range(num_senders)],
        receiver_totals,
        seed,
    )

    sender_window = Window.partitionBy("sender").orderBy("order")
    ranked_df = packed_df.withColumn("rank", row_number().over(sender_window) - 1)
    # Spark estimates the matrix at one row, but it grows with the input and must not be broadcast.
    routed_df = _with_receiver(
        ranked_df.join(matrix_df.hint("merge"), "sender"), len(receiver_totals)
    )

    receiver = col("receiver")
    receiver_window = Window.partitionBy(receiver).orderBy(
        xxhash64(lit(seed), "sender", "rank"), "sender", "rank"
    )
    slot_offsets = [
        slot for sizes in range_sizes for slot in accumulate(sizes[:-1], initial=0)
    ]
    slot_offset = get(constant(slot_offsets, "array<long>"), receiver)
    assigned_df = routed_df.withColumn(
        "slot", slot_offset + row_number().over(receiver_window) - 1
    )
    return unpack_rows(
        assigned_df,
        shard=(receiver / receivers_per_shard).cast("int"),
        slot=col("slot"),
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write Parquet partitioned by `shard` to a new directory, with file names in slot order."""
    sorted_df = assign_shards(df, num_shards, seed).orderBy("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_receiver(ranked_df: DataFrame, num_receivers: int) -> DataFrame:
    """Assign `receiver` by binary search for `rank` in the sender's `bounds`, in generated code."""
    search_df = ranked_df.withColumn("receiver", lit(0))
    receiver = col("receiver")
    for level in range(1, num_receivers.bit_length()):
        midpoint = receiver + (num_receivers >> level)
        in_upper_half = get("bounds", midpoint) <= col("rank")
        next_receiver = when(in_upper_half, midpoint).otherwise(receiver)
        search_df = search_df.withColumn("receiver", next_receiver)
    # The generator stops the optimizer from inlining the steps into an exponential-size expression.
    return search_df.select(
        "row", "sender", "rank", explode(array(receiver)).alias("receiver")
    )


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()
