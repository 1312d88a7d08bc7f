"""Cluster documents that are exact duplicates or transitively linked near duplicates.

Exact duplicates are removed first, so they add no matching cost. Every join on a text, bucket,
pivot or cluster is salted, since any of these keys can be skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tallyhouse.llm.expressions import digest, text_or_empty
from tallyhouse.llm.near_duplicates.groups import with_group_aggregates
from tallyhouse.llm.near_duplicates.linking import cluster_similar_texts
from tallyhouse.llm.near_duplicates.sketches import SimilarityConfig, sketch_texts
from tallyhouse.llm.rows import (
    document_key,
    first_per_key,
    pack_rows,
    row_hash,
    unpack_rows,
)
from tallyhouse.llm.salting import join_salted
from tallyhouse.llm.staging import staging_area
from tallyhouse.workspace import materialize


def classify(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the minimum `doc_id` in the cluster) and `class_size` (its row count).

    Two texts are linked if the exact weighted Jaccard similarity of their TF-IDF shingles, computed
    over the full texts, is at or above the threshold. All rows are returned. Null, empty and blank
    texts form one cluster, and duplicate rows share a cluster. Null `doc_id` values are ignored, so
    `class_id` is null only if no member has an ID. Empty input yields empty output. Other columns
    pass through unless an added column replaces them.
    """
    clusters = _cluster_distinct_texts(docs, similarity)
    packed = pack_rows(docs, doc_id=col("doc_id"), digest=digest(text_or_empty()))
    joined = join_salted(packed, clusters, ["digest"], spread_by=["doc_id"], how="left")
    return unpack_rows(joined, class_id=col("class_id"), class_size=col("class_size"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per `classify` cluster: the one with the minimum `doc_id`.

    Null IDs sort last, and ties are broken by a hash of the row content.
    """
    canonical_keys = (
        _cluster_distinct_texts(docs, similarity).filter("leads").select("key")
    )
    deduplicated = first_per_key(
        pack_rows(docs, key=document_key()), "key", row_hash(0)
    )
    return unpack_rows(deduplicated.join(canonical_keys, "key", "left_semi"))


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the digest, first document's key and cluster of each distinct text."""
    distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    nodes = distinct_texts.withColumns(
        {
            "node": monotonically_increasing_id(),
            "digest": digest(col("text")),
            "key": document_key(),
        }
    )
    with staging_area(docs.sparkSession) as staging:
        texts, text_bytes = staging.keep_and_measure(nodes, F.sum(octet_length("text")))
        sketches = sketch_texts(texts, text_bytes, similarity, staging)
        members = texts.drop("text").join(
            cluster_similar_texts(sketches, similarity, staging), "node", "left"
        )
        members = staging.keep(
            members.withColumn("component", coalesce("component", "node"))
        )
        aggregates = [
            F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
                "leader"
            ),
            F.sum("rows").alias("class_size"),
        ]
        return materialize(
            with_group_aggregates(members, "component", aggregates, staging).select(
                "digest",
                "key",
                col("leader.doc_id").alias("class_id"),
                "class_size",
                (col("key") == col("leader.key")).alias("leads"),
            )
        )
