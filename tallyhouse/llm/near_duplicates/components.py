"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tallyhouse.llm.salting import join_salted
from tallyhouse.llm.staging import Staging


def connected_components(raw_edges: DataFrame, staging: Staging) -> DataFrame:
    """Given (node, other) edges, return each node's `component`: its minimum reachable node.

    That root node is omitted from the output. Each iteration treats a node's minimum neighbor as
    its parent, redirects the parent edge to the grandparent (path halving), and moves every other
    edge to the parents of its endpoints. Neighbors are aggregated, never collected into a list.
    """
    edges = staging.keep(_normalize_edges(raw_edges, col("node"), col("other")))
    while True:
        parents, num_unconverged = staging.keep_and_measure(
            _find_parents(edges), count_if(col("links") > 1)
        )
        if not num_unconverged:
            return parents.select("node", col("parent").alias("component"))
        high_parents = parents.select(
            col("node").alias("high"), col("parent").alias("above_high")
        )
        low_parents = parents.select(
            col("node").alias("low"), col("parent").alias("above_low")
        )
        joined = join_salted(edges, high_parents, ["high"], spread_by=["low"])
        joined = join_salted(
            joined, low_parents, ["low"], ["high"], how="left", keyed_like=edges
        )
        is_parent_edge = col("low") == col("above_high")
        new_src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        edges = staging.keep(
            _normalize_edges(joined, new_src, coalesce("above_low", "low"))
        )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbor and degree of each node that has a smaller neighbor."""
    endpoints = edges.select("low", explode(array("high", "low")).alias("node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("links")
    )
    return nodes.filter(col("parent") < col("node"))
