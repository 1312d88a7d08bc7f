"""Compute TF-IDF shingle weights and LSH band buckets for each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.near_duplicates.frequencies import (
    DocumentFrequencies,
    count_document_frequencies,
)
from tallyhouse.llm.near_duplicates.sampling import (
    lsh_band_buckets,
    weighted_minhash,
    count_shingles,
)
from tallyhouse.llm.staging import Staging

_BYTES_PER_BLOCK = 2**22
_MAX_TEXTS_PER_BLOCK = 1024
_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "buckets": pa.list_(pa.int64()),
        "rarest": pa.list_(pa.struct({"bucket": pa.int64(), "reach": pa.float64()})),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate for a pair at the threshold is about 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def least_overlap(self) -> float:
        """Minimum overlap as a fraction of a pair's combined weight, minus a rounding tolerance."""
        return self.threshold / (1 + self.threshold) - 1e-12

    def can_suffice(
        self, subset_weight: np.ndarray | float, total_weight: float
    ) -> np.ndarray | bool:
        """Return whether a subset of a text has enough weight to be similar to the full text."""
        return subset_weight >= self.least_overlap * (total_weight + subset_weight)


def sketch_texts(
    texts: DataFrame, text_bytes: int, config: SimilarityConfig, staging: Staging
) -> DataFrame:
    """Build sketches for distinct (node, text) rows with consecutive node IDs per stored file.

    A shingle's weight is count * (1 + ln(1 + idf)), where idf = ln((1 + text count) / (1 + document
    frequency)). Without damping, the shingles common to a very large cluster would have too little
    weight to connect it.

    `total` is a text's total weight, and `shared` is the weight of its shingles that also occur in
    other texts. A text whose shared weight cannot meet the threshold has no matches and is dropped.
    `rarest` lists the prefix shingles: those that could be the rarest shared with a similar text.
    """
    text_count = texts.count()
    texts_per_block = min(
        _BYTES_PER_BLOCK * text_count // (text_bytes + 1) + 1, _MAX_TEXTS_PER_BLOCK
    )
    blocks = texts.select(
        "node", "text", expr(f"node div {texts_per_block}").alias("block")
    )
    frequencies = count_document_frequencies(
        blocks, text_bytes, config.shingle_words, staging
    )

    def sketch_cogroup(block, frequency_table):
        return _sketch_block(block, frequency_table, text_count, config)

    cogrouped = blocks.groupBy("block").cogroup(frequencies.groupBy("sender"))
    return staging.keep(
        cogrouped.applyInArrow(sketch_cogroup, from_arrow_schema(_SKETCH_SCHEMA))
    )


def _sketch_block(
    block: pa.Table,
    frequency_table: pa.Table,
    text_count: int,
    config: SimilarityConfig,
) -> pa.Table:
    if not frequency_table.num_rows:
        return _SKETCH_SCHEMA.empty_table()
    frequencies = DocumentFrequencies(frequency_table)
    sketches = []
    for node, text in zip(block["node"].to_pylist(), block["text"]):
        shingles, counts = count_shingles(text.as_py(), config.shingle_words)
        doc_freqs = frequencies.of(shingles)
        weights = counts * (1 + np.log1p(np.log((1 + text_count) / (1 + doc_freqs))))
        total_weight = weights.sum()
        shared_weight = weights[doc_freqs > 1].sum()
        if config.can_suffice(shared_weight, total_weight):
            prefix = _select_prefix_shingles(shingles, weights, doc_freqs, config)
            sketch = _build_sketch(shingles, weights, doc_freqs > 1, config)
            sketches.append(
                dict(
                    sketch,
                    node=node,
                    total=total_weight,
                    shared=shared_weight,
                    rarest=prefix,
                )
            )
    return pa.Table.from_pylist(sketches, _SKETCH_SCHEMA)


def _select_prefix_shingles(
    shingles: np.ndarray,
    weights: np.ndarray,
    doc_freqs: np.ndarray,
    config: SimilarityConfig,
) -> list[tuple[int, float]]:
    """Return (shingle, suffix weight) pairs for prefix filtering, rarest first.

    Only shared shingles whose suffix weight can still meet the threshold are included.
    """
    order = np.argsort(doc_freqs, kind="stable")
    suffix_weights = np.cumsum(weights[order[::-1]])[::-1]
    in_prefix = (doc_freqs[order] > 1) & config.can_suffice(
        suffix_weights, suffix_weights[0]
    )
    return list(
        zip(shingles[order[in_prefix]].tolist(), suffix_weights[in_prefix].tolist())
    )


def _build_sketch(
    shingles: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    config: SimilarityConfig,
) -> dict:
    # Collapse shingles unique to this text into one with their summed weight. They never match
    # another text, so similarities are unchanged.
    unshared_idx = np.flatnonzero(~is_shared)
    weights[unshared_idx[:1]] = weights[unshared_idx].sum()
    shingles = np.delete(shingles, unshared_idx[1:])
    weights = np.delete(weights, unshared_idx[1:])
    signature = weighted_minhash(
        shingles, weights, config.bands * config.samples_per_band
    )
    buckets = lsh_band_buckets(signature, config.bands)
    return {"shingles": shingles, "weights": weights, "buckets": buckets}
