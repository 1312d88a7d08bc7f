"""Traversals of parent-child hierarchies that may be deep, have missing parents or contain cycles.

Both traversals use pointer jumping, which doubles the distance covered in each iteration, so a
chain of depth d takes about log2(d) iterations. Each iteration holds at most one row per node,
never the transitive closure, and is materialized to shared storage, so losing an executor costs at
most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import add_known
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize, materialize_with_metrics


def resolve_ancestor_chains(edges: DataFrame) -> DataFrame:
    """Find the topmost ancestor of each `node` in `edges` (`node`, `parent`).

    Returns `node`, `top`, `depth` and `chain_end`. `chain_end` is 'root' if `top` has no parent,
    'unknown_parent' if `top` is not a node, and 'cycle' if the chain never terminates, in which
    case `top` and `depth` are null.
    """
    is_unresolved = col("chain_end").isNull()
    state = edges.select(
        "node",
        coalesce("parent", "node").alias("top"),
        col("parent").isNotNull().cast("long").alias("depth"),
        when(col("parent").isNull(), "root").alias("chain_end"),
    )
    prev_unresolved_count = None
    while True:
        state, counts = materialize_with_metrics(
            _jump_pointers(state), open=count_if(is_unresolved)
        )
        # Each iteration resolves at least the shortest remaining acyclic chain, so an unchanged
        # count means that only chains leading into cycles are left.
        if counts["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = counts["open"]
    return state.select(
        "node",
        when(~is_unresolved, col("top")).alias("top"),
        when(~is_unresolved, col("depth")).alias("depth"),
        coalesce("chain_end", lit("cycle")).alias("chain_end"),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each node's `top` to that ancestor's own `top`. Resolved chains are unchanged."""
    ancestors = state.select(
        col("node").alias("top"), struct("top", "depth", "chain_end").alias("ahead")
    )
    chain_end = when(isnull("ahead"), "unknown_parent").otherwise(
        col("ahead.chain_end")
    )
    return join_lookup(state, ancestors, ["top"], "left").select(
        "node",
        coalesce("ahead.top", "top").alias("top"),
        add_known(col("depth"), col("ahead.depth")).alias("depth"),
        chain_end.alias("chain_end"),
    )


def subtree_sums(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each `node` in `edges` and all of its descendants.

    Each node is counted once, even in a cycle, where all nodes share the same subtree. Nulls are
    ignored.
    """
    state = materialize(
        edges.select(
            "node",
            col("parent").alias("above"),
            col("node").alias("least"),
            struct(*measures).alias("own"),
            *measures,
        )
    )
    is_active = col("above").isNotNull() | col("fed")
    finished_dfs: list[DataFrame] = []
    prev_updated_count = None
    while True:
        next_state, counts = materialize_with_metrics(
            _double_subtree_depth(state, measures),
            fed=count_if("fed"),
            renamed=count_if(col("fed") & col("renamed")),
        )
        finished_dfs.append(next_state.filter(~is_active))
        state = next_state.filter(is_active)
        # The set of updated (`fed`) nodes shrinks until only cycles remain. Each cycle then
        # converges on its minimum node ID as a label.
        if not counts["fed"] or (
            counts["fed"] == prev_updated_count and not counts["renamed"]
        ):
            break
        prev_updated_count = counts["fed"]
    finished_dfs.append(state.filter(~col("fed")))
    if counts["fed"]:
        finished_dfs.append(_cycle_sums(state, measures))
    return union_all(df.select("node", *measures) for df in finished_dfs)


def _double_subtree_depth(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Double the depth that each node has aggregated, from r levels to 2r.

    `above` is the ancestor r levels up, the measures cover nodes fewer than r levels down, and
    `least` is the minimum node ID fewer than r levels up. `fed` flags nodes that were updated by a
    descendant exactly r levels down.
    """
    descendant_sums = (
        state.filter(col("above").isNotNull())
        .groupBy(col("above").alias("node"))
        .agg(struct(*[F.sum(name).alias(name) for name in measures]).alias("inflow"))
    )
    ancestors = state.select(
        col("node").alias("above"), struct("above", "least").alias("ahead")
    )
    return (
        join_lookup(state, ancestors, ["above"], "left")
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            col("ahead.above").alias("above"),
            least("least", "ahead.least").alias("least"),
            "own",
            *[
                add_known(col(name), col("inflow")[name]).alias(name)
                for name in measures
            ],
            col("inflow").isNotNull().alias("fed"),
            (col("ahead.least") < col("least")).alias("renamed"),
            col("ahead.least").alias("cycle"),
        )
    )


def _cycle_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Recompute the sums for nodes on cycles, where pointer jumping has double-counted members."""
    sums = [F.sum(col("own")[name]).alias(name) for name in measures]
    totals = materialize(state.groupBy("cycle").agg(*sums))
    return join_lookup(state.filter("fed").select("node", "cycle"), totals, ["cycle"])
