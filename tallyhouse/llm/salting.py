"""Salted joins for skewed keys.

Sampling identifies hot keys that would take up a large share of a task on their own. Each gets a
salt count proportional to its row count, and its matching right-side rows are replicated once per
salt. A hot key is therefore spread over more tasks on a larger cluster, at no extra cost for other
keys. The sample only affects partitioning, never the join result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, pmod, sequence, when, xxhash64

from tallyhouse.operators.joins import find_hot_keys

_SALTS_PER_TASK = 5


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an 'inner' or 'left' join on `join_keys`, salting the hot keys of `left_df`.

    The salt is a hash of the `spread_by` columns, so it is deterministic across task retries.
    Sampling also scans `left_df`; if that is expensive, pass a cheaper DataFrame with the same keys
    as `keyed_like`. Null keys never match, as in any join. Neither side may have a `_salt` column.
    """
    num_salts = _salts_per_key(left_df if keyed_like is None else keyed_like, join_keys)
    if num_salts is None:
        return left_df.join(right_df, list(join_keys), how)
    salted_df = left_df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if no key is hot.

    Counts are rounded up to powers of two, so each row needs only a few set lookups regardless of
    the number of hot keys.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys_by_salt_count = defaultdict(list)
    for key, task_load in find_hot_keys(
        df, key_hash, above=1 / _SALTS_PER_TASK
    ).items():
        hot_keys_by_salt_count[
            1 << int(task_load * _SALTS_PER_TASK).bit_length()
        ].append(key)
    cases = [
        when(key_hash.isin(keys), count)
        for count, keys in hot_keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None
