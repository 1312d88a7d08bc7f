"""Cluster similar texts within LSH buckets without an all-pairs comparison.

1. Compare every bucket member with the bucket's pivot. This connects a group of duplicates in time
   linear in its size.
2. Re-bucket members that remain in different components by their rarest shingles (prefix
   filtering). Similar texts always share one of these shingles, while texts that only share a
   template don't. Repeat the pivot comparison on the new buckets.
3. Compare the remaining unresolved members pairwise.

Pairs are pruned only by proven bounds, so no match within an LSH bucket is lost. The bounds use two
columns: `demand` is a member's contribution to the minimum overlap required of a similar pair, and
`reach` is an upper bound on its overlap with any text it first collides with in this bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    log,
    struct,
    xxhash64,
)

from tallyhouse.llm.near_duplicates.components import connected_components
from tallyhouse.llm.near_duplicates.groups import with_group_aggregates
from tallyhouse.llm.near_duplicates.sampling import overlap
from tallyhouse.llm.near_duplicates.sketches import SimilarityConfig
from tallyhouse.llm.salting import join_salted
from tallyhouse.llm.staging import Staging

# Members are binned by log(demand) into the `grade` column, in steps of 0.5%.
_BINS_PER_UNIT = 200


def cluster_similar_texts(
    sketches: DataFrame, config: SimilarityConfig, staging: Staging
) -> DataFrame:
    """Return the (node, component) rows of `connected_components` over verified similar pairs."""
    sketches = sketches.withColumn("demand", config.least_overlap * col("total"))
    graph = _SimilarityGraph(sketches, staging)
    band_members = sketches.select(
        "node",
        "demand",
        explode("buckets").alias("bucket"),
        col("shared").alias("reach"),
    )
    unresolved, unresolved_count = _compare_with_pivots(band_members, graph, staging)
    if unresolved_count:
        unresolved_sketches = sketches.join(
            unresolved.select("node").distinct(), "node", "left_semi"
        )
        prefix_members = staging.keep(
            unresolved_sketches.select("node", "demand", inline("rarest"))
        )
        prefix_members = staging.keep(_prune_bucket_members(prefix_members, staging))
        unresolved, unresolved_count = _compare_with_pivots(
            prefix_members, graph, staging
        )
    if unresolved_count:
        graph.link_similar(_generate_candidate_pairs(graph.place(unresolved), staging))
    return graph.components


@dataclass
class _SimilarityGraph:
    """Tracks the connected components of the similar pairs verified so far."""

    sketches: DataFrame
    staging: Staging
    components: DataFrame | None = None

    def place(self, members: DataFrame) -> DataFrame:
        """Add each member's `component`, defaulting to its own node ID."""
        if self.components is None:
            return members.withColumn("component", col("node"))
        joined = members.join(self.components, "node", "left")
        return joined.withColumn("component", coalesce("component", "node"))

    def link_similar(self, pairs: DataFrame) -> None:
        """Connect the (node, other) pairs whose exact weighted Jaccard meets the threshold."""
        pairs = self.staging.keep(pairs.select("node", "other").distinct())
        edges, edge_count = self.staging.keep_and_measure(
            _similar(pairs, self.sketches), count("*")
        )
        if self.components is None:
            self.components = connected_components(edges, self.staging)
        elif edge_count:
            self.components = connected_components(
                edges.union(self.components), self.staging
            )


def _compare_with_pivots(
    members: DataFrame, graph: _SimilarityGraph, staging: Staging
) -> tuple[DataFrame, int]:
    """Compare members with their bucket's pivot and return the unresolved members and their count.

    A member is unresolved if it could still merge two components. The pivot is the member with the
    most collisions across all its buckets, which makes it central to its cluster.
    """
    members = staging.keep(_deduplicate_buckets(graph.place(members), staging))
    pivot = F.min(struct(-col("company"), "demand", "node"))["node"]
    with_pivot = with_group_aggregates(
        members, "bucket", [pivot.alias("other")], staging
    )
    pivot_pairs = staging.keep(
        with_pivot.filter(col("node") != col("other")).drop("company")
    )
    graph.link_similar(pivot_pairs)

    assigned = staging.keep(graph.place(pivot_pairs))
    aggregates = [_spans_multiple_components(), *_best_case_partner()]
    multi_component = with_group_aggregates(
        assigned, "bucket", aggregates, staging, only=col("divided")
    )
    unresolved = multi_component.filter(_may_be_similar()).select(
        "bucket", "node", "demand", "reach"
    )
    return staging.keep_and_measure(unresolved, count("*"))


def _deduplicate_buckets(members: DataFrame, staging: Staging) -> DataFrame:
    """Keep buckets that span multiple components, merging those with identical members."""
    membership_hash = bit_xor(xxhash64("node")).alias("roster")
    aggregates = [
        _spans_multiple_components(),
        count("*").alias("size"),
        membership_hash,
    ]
    merged = (
        with_group_aggregates(
            members, "bucket", aggregates, staging, only=col("divided")
        )
        .repartition("node")
        .groupBy(col("roster").alias("bucket"), "node", "demand")
        .agg(F.max("reach").alias("reach"), F.sum("size").alias("company"))
    )
    return merged.withColumn(
        "company", F.sum("company").over(Window.partitionBy("node"))
    )


def _prune_bucket_members(members: DataFrame, staging: Staging) -> DataFrame:
    """Drop singleton buckets and members whose overlap bounds rule out a match in their bucket."""
    aggregates = [count("*").alias("size"), *_best_case_partner()]
    candidates = with_group_aggregates(
        members, "bucket", aggregates, staging, only=col("size") > 1
    )
    return candidates.filter(_may_be_similar()).select(members.columns)


def _generate_candidate_pairs(members: DataFrame, staging: Staging) -> DataFrame:
    """Return same-bucket, cross-component pairs that pass the overlap bounds.

    Each member outside its bucket's largest component is first checked against per-bin bounds,
    then joined only to the individual members of the bins that pass.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    buckets = staging.keep(component_sizes.groupBy("bucket").agg(largest_component))
    binned = join_salted(members, buckets, ["bucket"], spread_by=["node"])
    binned = staging.keep(
        binned.withColumn("grade", floor(log("demand") * _BINS_PER_UNIT))
    )
    bin_bounds = staging.keep(
        binned.groupBy("bucket", "grade").agg(*_best_case_partner())
    )
    outside_largest = binned.filter(col("component") != col("largest")).select(
        members.columns
    )
    probes = join_salted(
        outside_largest, bin_bounds, ["bucket"], spread_by=["node"]
    ).filter(_may_be_similar())
    candidates = binned.select(
        "bucket",
        "grade",
        col("node").alias("other"),
        col("component").alias("other_component"),
        col("demand").alias("other_demand"),
        _overlap_slack().alias("other_slack"),
    )
    probes = staging.keep(probes.select(*members.columns, "grade"))
    pairs = join_salted(candidates, probes, ["bucket", "grade"], spread_by=["other"])
    pairs = pairs.filter(
        (col("component") != col("other_component")) & _may_be_similar()
    )
    return pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )


def _spans_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("divided")


def _overlap_slack() -> Column:
    return col("reach") - col("demand")


def _best_case_partner() -> list[Column]:
    """Return aggregates for a group's best-case match: its minimum demand and maximum slack."""
    return [
        F.min("demand").alias("other_demand"),
        F.max(_overlap_slack()).alias("other_slack"),
    ]


def _may_be_similar() -> Column:
    """Return a predicate that is false only if either side cannot reach the required overlap."""
    return (_overlap_slack() >= col("other_demand")) & (
        col("other_slack") >= col("demand")
    )


def _similar(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    vectors = sketches.select("node", struct("shingles", "weights", "demand")).hint(
        "merge"
    )
    joined = join_salted(
        pairs, vectors.toDF("node", "a"), ["node"], spread_by=["other"]
    )
    joined = join_salted(
        joined, vectors.toDF("other", "b"), ["other"], ["node"], keyed_like=pairs
    )
    # Mark the UDF nondeterministic so Spark doesn't push the filter into the join condition.
    overlap_udf = arrow_udf(_weighted_overlaps, "double").asNondeterministic()
    joined = joined.withColumn(
        "overlap", overlap_udf("a.shingles", "a.weights", "b.shingles", "b.weights")
    )
    required_overlap = col("a.demand") + col("b.demand")
    return joined.filter(col("overlap") >= required_overlap).select("node", "other")


def _weighted_overlaps(
    shingles: pa.Array,
    weights: pa.Array,
    other_shingles: pa.Array,
    other_weights: pa.Array,
) -> pa.Array:
    pairs = zip(shingles, weights, other_shingles, other_weights)
    overlaps = [
        overlap(*(column.values.to_numpy() for column in pair)) for pair in pairs
    ]
    return pa.array(overlaps, pa.float64())
