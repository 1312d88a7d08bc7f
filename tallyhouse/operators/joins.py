"""Skew-aware many-to-one joins that avoid broadcasting large tables and shuffling hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from tallyhouse.operators.sizing import fits_broadcast, sample_rows
from tallyhouse.session import get_shuffle_partitions

_SAMPLE_ROWS_PER_TASK = 100


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per join key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. The lookup table is broadcast if it is
    within the broadcast threshold; otherwise the join uses `shuffle_lookup`.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return shuffle_lookup(df, lookup, keys, how)


def shuffle_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, using a skew-aware sort-merge join for a lookup table of any size.

    Both sides are shuffled, except for hot keys: those estimated from a sample to fill more than
    half a shuffle partition each. There are at most two per partition, so their lookup rows are
    broadcast and their input rows avoid the shuffle. This reads `df` several times, so
    `materialize` it first if it is expensive or non-deterministic.
    """
    keys = list(keys)
    merge_lookup = lookup.hint("merge")
    is_hot = _is_hot_key(df, keys)
    if is_hot is None:
        return df.join(merge_lookup, keys, how)
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(merge_lookup, keys, how))


def find_hot_keys(df: DataFrame, key_hash: Column, above: float) -> dict[int, float]:
    """Map each hot key's hash to its size in shuffle partitions, estimated from a sample.

    A key is hot if that size exceeds `above`, so there are at most about 1 / `above` hot keys per
    partition, regardless of table size.
    """
    sample = sample_rows(
        df, get_shuffle_partitions(df.sparkSession) * _SAMPLE_ROWS_PER_TASK
    )
    key_sizes = sample.groupBy(key_hash).agg(
        (count("*") / _SAMPLE_ROWS_PER_TASK).alias("tasks")
    )
    return dict(key_sizes.filter(col("tasks") > above).collect())


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(df, key_hash, above=0.5)
    return key_hash.isin(list(hot_keys)) if hot_keys else None
