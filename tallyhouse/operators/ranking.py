"""Deduplication and top-N selection. Each task reduces its rows before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    max_by,
    row_number,
    struct,
)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `version_cols`, treating nulls as oldest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)


def deduplicate_within_batches(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate each Arrow batch by `key`, keeping the row with the highest `order_col`.

    Intended for streams, where an aggregation would be stateful. This needs no state or shuffle,
    and reduces a hot key to one row per batch before the downstream stateful operator.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.array_sort_indices(batch[order_col], "descending")
            keys = batch[key].take(sort_indices)
            yield batch.take(sort_indices.take(pc.index_in(keys.unique(), keys)))

    return df.mapInArrow(deduplicate, df.schema)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `rank_col`."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def largest(df: DataFrame, measure_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure_col`, in descending order with nulls last."""
    return df.orderBy(desc_nulls_last(measure_col), asc_nulls_last(tiebreak_col)).limit(
        n
    )
