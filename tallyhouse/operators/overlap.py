"""Pairwise comparison of owners on their shared items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.workspace import materialize

TILE_SIZE = 256


def compute_pairwise_overlap(
    scores: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compare owners pairwise, given one `score` per `owner` and `item`.

    Returns one row per pair of owners with an item in common, where `owner_a` < `owner_b`.
    `shared` is the number of common items, `overlap` is the Jaccard similarity of their item sets,
    and `a_better` and `b_better` count the shared items on which that owner scores strictly higher.

    This is a tiled sparse matrix product. Each item's owners are hash-partitioned into tiles of
    about `tile_size`, and each tile pair has its own join key, so row and task sizes stay bounded
    for popular items. Comparisons are aggregated map-side, and only the partial counts are
    shuffled.
    """
    scores = materialize(scores)
    tile_count = coalesce("tiles", lit(1))
    tiles_per_item = scores.groupBy("item").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        join_lookup(
            scores,
            materialize(tiles_per_item.filter(col("tiles") > 1)),
            ["item"],
            "left",
        )
        .groupBy("item", "tiles", pmod(xxhash64("owner"), tile_count).alias("tile"))
        .agg(collect_list(struct("owner", "score")).alias("entries"))
        .select("item", "tile", explode(sequence(lit(0), tile_count - 1)), "entries")
    )
    join_keys = ["item", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(scores.sparkSession)
    left = tiles.toDF("item", "tile_a", "tile_b", "entries_a").repartition(
        num_partitions, *join_keys
    )
    right = tiles.toDF("item", "tile_b", "tile_a", "entries_b").repartition(
        num_partitions, *join_keys
    )
    tile_pairs = left.join(right.hint("merge"), join_keys)
    pair_counts = (
        tile_pairs.select(inline("entries_a").alias("owner_a", "score_a"), "entries_b")
        .select("owner_a", "score_a", inline("entries_b").alias("owner_b", "score_b"))
        .filter(col("owner_a") < col("owner_b"))
        .groupBy("owner_a", "owner_b")
        .agg(
            count("*").alias("shared"),
            count_if(col("score_a") > col("score_b")).alias("a_better"),
            count_if(col("score_b") > col("score_a")).alias("b_better"),
        )
    )
    items_per_owner = scores.groupBy("owner").count()
    union_size = col("items_a") + col("items_b") - col("shared")
    return (
        pair_counts.join(items_per_owner.toDF("owner_a", "items_a"), "owner_a")
        .join(items_per_owner.toDF("owner_b", "items_b"), "owner_b")
        .withColumn("overlap", ratio(col("shared"), union_size))
        .select("owner_a", "owner_b", "shared", "overlap", "a_better", "b_better")
    )
