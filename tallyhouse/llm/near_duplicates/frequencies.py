"""Compute exact shingle document frequencies and route them to the text blocks that need them.

Each block sends a partial count per shingle to the reducer (`counter`) for that hash range, and
receives global counts for the shingles found in more than one text. Nothing is broadcast. Reducers
form an aggregation tree whose depth scales with the corpus: each sums a bounded number of senders
and forwards its subtotals, and responses return along the same path. This keeps tasks from being
overloaded even when a shingle appears in every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from tallyhouse.llm.batches import (
    to_list_array,
    flatten_lists,
    run_bounds,
    slice_by_bytes,
)
from tallyhouse.llm.near_duplicates.sampling import count_shingles
from tallyhouse.llm.staging import Staging
from tallyhouse.session import get_shuffle_partitions

_MAX_BATCH_BYTES = 2**21
_PARTIAL_COUNTS_SCHEMA = (
    "counter long, sender long, shingles array<long>, texts array<short>"
)
_SUBTOTALS_SCHEMA = "counter long, sender long, shingles array<long>, texts array<long>"
_RESPONSES_SCHEMA = "sender long, shingles array<long>, texts array<long>"


def count_document_frequencies(
    blocks: DataFrame,
    text_bytes: int,
    width: int,
    staging: Staging,
    fan_in: int = 2**14,
) -> DataFrame:
    """Given (block, text) rows, return the responses that form each block's `DocumentFrequencies`.

    The `sender` column identifies the block, which must have fewer than 2^15 texts. `fan_in` is the
    approximate maximum number of senders per reducer and does not affect the counts.
    """
    num_reducers = (
        get_shuffle_partitions(blocks.sparkSession) + text_bytes // _MAX_BATCH_BYTES
    )
    depth = max(math.ceil(math.log(num_reducers, fan_in)), 1)
    first_level, *next_levels = (
        _AggregationLevel(num_reducers, round(num_reducers ** (n / depth)))
        for n in range(depth)[::-1]
    )
    count_fn = partial(_count_block_shingles, width=width, level=first_level)
    return _answer_all(
        blocks.select("block", "text").mapInArrow(count_fn, _PARTIAL_COUNTS_SCHEMA),
        next_levels,
        staging,
    )


class DocumentFrequencies:
    """Document frequency lookup for one sender. Requires at least one response."""

    def __init__(self, responses: pa.Table):
        self._shingles, indices = np.unique(
            flatten_lists(responses["shingles"]), return_index=True
        )
        self._holders = flatten_lists(responses["texts"])[indices]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the global document frequency of `shingles`, which must come from this sender."""
        indices = np.searchsorted(self._shingles[:-1], shingles)
        return np.where(self._shingles[indices] == shingles, self._holders[indices], 1)


@dataclass(frozen=True)
class _AggregationLevel:
    """A tree level where groups of `team_size` reducers share a hash range, split by sender."""

    counters: int
    team_size: int

    def address(
        self, sender: int, shingles: np.ndarray, doc_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a sender's sorted shingles and their counts into one row per reducer."""
        group_ids = ((shingles >> 32) * self.counters >> 32) // self.team_size
        salt = xxh32_intdigest(str(sender).encode()) % self.team_size
        bounds = run_bounds(group_ids)
        return pa.record_batch(
            {
                "counter": group_ids[bounds[:-1]] * self.team_size + salt,
                "sender": np.full(len(bounds) - 1, sender),
                "shingles": to_list_array(shingles, bounds),
                "texts": to_list_array(doc_counts, bounds),
            }
        )


def _count_block_shingles(
    batches: Iterable[pa.RecordBatch], width: int, level: _AggregationLevel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        bounds = run_bounds(block_ids)
        for start, end in zip(bounds, bounds[1:]):
            for texts in slice_by_bytes(batch["text"][start:end], _MAX_BATCH_BYTES):
                doc_shingles = [
                    count_shingles(text, width)[0] for text in texts.to_pylist()
                ]
                shingles, doc_counts = np.unique(
                    np.concatenate(doc_shingles), return_counts=True
                )
                yield level.address(
                    block_ids[start], shingles, doc_counts.astype(np.int16)
                )


def _answer_all(
    tallies: DataFrame, onward: Sequence[_AggregationLevel], staging: Staging
) -> DataFrame:
    """Resolve one level's partial counts to global counts, recursing into the `onward` levels."""
    if not onward:
        return staging.keep(
            tallies.groupBy("counter").applyInArrow(
                _compute_global_counts, _RESPONSES_SCHEMA
            )
        )

    def forward_subtotals(partials):
        shingles, _, doc_counts = _sum_partial_counts(partials)
        return pa.table(
            onward[0].address(partials["counter"][0].as_py(), shingles, doc_counts)
        )

    def propagate_totals(partials, totals):
        shingles = flatten_lists(partials["shingles"])
        doc_counts = (
            DocumentFrequencies(totals).of(shingles)
            if totals.num_rows
            else np.ones_like(shingles)
        )
        return _build_responses(partials, doc_counts)

    by_reducer = staging.keep(tallies).groupBy("counter")
    responses = _answer_all(
        by_reducer.applyInArrow(forward_subtotals, _SUBTOTALS_SCHEMA),
        onward[1:],
        staging,
    )
    cogrouped = by_reducer.cogroup(responses.groupBy("sender"))
    return staging.keep(cogrouped.applyInArrow(propagate_totals, _RESPONSES_SCHEMA))


def _sum_partial_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, each entry's index into them, and their summed counts."""
    shingles, inverse = np.unique(
        flatten_lists(tallies["shingles"]), return_inverse=True
    )
    return (
        shingles,
        inverse,
        np.bincount(inverse, flatten_lists(tallies["texts"])).astype(np.int64),
    )


def _compute_global_counts(tallies: pa.Table) -> pa.Table:
    _, inverse, doc_counts = _sum_partial_counts(tallies)
    return _build_responses(tallies, doc_counts[inverse])


def _build_responses(tallies: pa.Table, doc_counts: np.ndarray) -> pa.Table:
    """For each row of `tallies`, return global counts for its shingles found in multiple texts."""
    shared_indices = np.flatnonzero(doc_counts > 1)
    end_offsets = np.cumsum(pc.list_value_length(tallies["shingles"]).to_numpy())
    bounds = np.searchsorted(shared_indices, np.concatenate([[0], end_offsets]))
    responses = {
        "sender": tallies["sender"],
        "shingles": to_list_array(
            flatten_lists(tallies["shingles"])[shared_indices], bounds
        ),
        "texts": to_list_array(doc_counts[shared_indices], bounds),
    }
    return pa.table(responses).filter(np.diff(bounds) > 0)
