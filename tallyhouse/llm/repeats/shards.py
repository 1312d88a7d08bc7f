"""Detect duplicate windows within each shard of segments, then across shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import run_bounds
from tallyhouse.llm.repeats.suffix_arrays import build_lcp_array, build_suffix_array
from tallyhouse.llm.repeats.windows import Window

# A row is either a duplicate byte range of a segment, or a shard's sorted run for one merge task.
FINDINGS_SCHEMA = "segment binary, kind int, start int, end int, merger int, run binary"
_FINDINGS_ARROW_SCHEMA = pa.schema(
    {
        "segment": pa.binary(),
        "kind": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "merger": pa.int32(),
        "run": pa.binary(),
    }
)
_RUN_ENTRY_DTYPE = np.dtype(
    [
        ("window", "S16"),
        ("segment", "V16"),
        ("kind", "i1"),
        ("start", "<i4"),
        ("size", "<i4"),
    ]
)
_REPORTED = -1


def search_shards(
    batches: Iterable[pa.RecordBatch],
    kinds: Sequence[Window],
    shard_bytes: int,
    mergers: int,
) -> Iterator[pa.RecordBatch]:
    """Group distinct segments, sorted by anchor, into shards and yield `FINDINGS_SCHEMA` batches.

    A shard is flushed once it reaches `shard_bytes`, but an anchor is only split across shards if
    it is marked `spread`. One suffix array per shard is reused for all window `kinds`; a finding's
    `kind` is an index into that sequence.
    """
    shard, buffered_bytes = [], 0
    for batch in batches:
        for segment in batch.to_pylist():
            if buffered_bytes >= shard_bytes and (
                segment["spread"] or segment["anchor"] != shard[-1]["anchor"]
            ):
                yield from _search_shard(shard, kinds, mergers)
                shard, buffered_bytes = [], 0
            shard.append(segment)
            buffered_bytes += len(segment["content"])
    if shard:
        yield from _search_shard(shard, kinds, mergers)


def _search_shard(
    shard: list[dict], kinds: Sequence[Window], mergers: int
) -> Iterator[pa.RecordBatch]:
    data = b"".join(segment["content"] for segment in shard)
    lengths = np.array([len(segment["content"]) for segment in shard])
    copy_counts = np.array([segment["copies"] for segment in shard], float)
    is_spread = np.array([segment["spread"] for segment in shard])
    segment_ids = np.array([segment["segment"] for segment in shard], "V16")
    segment_idx = np.repeat(np.arange(len(shard)), lengths)
    segment_ends = np.cumsum(lengths)
    offsets = np.arange(len(data)) - np.repeat(segment_ends - lengths, lengths)
    is_window_start = offsets < np.repeat(
        [segment["windows"] for segment in shard], lengths
    )
    suffix_array = build_suffix_array(data)
    lcp = build_lcp_array(data, suffix_array, max(window.width for window in kinds))

    for kind, window in enumerate(kinds):
        sizes = window.ends(data) - np.arange(len(data))
        is_valid = is_window_start & (offsets + sizes <= np.repeat(lengths, lengths))

        # Suffixes that start with the same window are adjacent, so they get the same group ID.
        group_ids = np.cumsum(lcp < sizes[suffix_array])
        valid_ranks = np.flatnonzero(is_valid[suffix_array])
        starts = suffix_array[valid_ranks]
        group_ids = group_ids[valid_ranks]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts] = (
            np.bincount(group_ids, copy_counts[segment_idx[starts]])[group_ids] > 1
        )

        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        first_starts = edges[0::2]
        last_starts = edges[1::2] - 1
        yield _build_findings_batch(
            segment=segment_ids[segment_idx[first_starts]].tolist(),
            kind=np.full(first_starts.size, kind),
            start=offsets[first_starts],
            end=offsets[last_starts] + sizes[last_starts],
        )

        distinct_starts = starts[np.diff(group_ids, prepend=0) > 0]
        candidates = distinct_starts[is_spread[segment_idx[distinct_starts]]]
        spans = zip(candidates.tolist(), (candidates + sizes[candidates]).tolist())
        run = np.empty(candidates.size, _RUN_ENTRY_DTYPE)
        run["window"] = [
            xxh3_128_digest(data[start:end], seed=kind) for start, end in spans
        ]
        run["segment"], run["kind"], run["size"] = (
            segment_ids[segment_idx[candidates]],
            kind,
            sizes[candidates],
        )
        run["start"] = np.where(
            is_duplicate[candidates], _REPORTED, offsets[candidates]
        )
        yield _partition_run(run, mergers)


def _partition_run(run: np.ndarray, mergers: int) -> pa.RecordBatch:
    """Sort a shard's windows by digest and range-partition them across the merge tasks."""
    run = run[np.argsort(run["window"])]
    digest_prefixes = (
        np.ascontiguousarray(run["window"]).view(">u4")[::4].astype(np.int64)
    )
    merger_ids = digest_prefixes * mergers >> 32
    bounds = run_bounds(merger_ids)
    partitions = [run[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
    return _build_findings_batch(merger=merger_ids[bounds[:-1]], run=partitions)


def merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs sorted by `merger` and yield `FINDINGS_SCHEMA` batches of cross-shard duplicates.

    Incoming runs are merged by binary search into the distinct windows seen so far, so each window
    is stored once regardless of how many shards contain it.
    """
    current_merger_id, seen = None, None
    for batch in batches:
        merger_ids = batch["merger"].to_numpy()
        bounds = run_bounds(merger_ids)
        for start, end in zip(bounds, bounds[1:]):
            if merger_ids[start] != current_merger_id:
                current_merger_id = merger_ids[start]
                seen = np.empty(0, _RUN_ENTRY_DTYPE)
            incoming = np.frombuffer(
                b"".join(batch["run"][start:end].to_pylist()), _RUN_ENTRY_DTYPE
            )
            seen, duplicates = _merge(
                seen, incoming[np.argsort(incoming["window"], kind="stable")]
            )
            yield _build_findings_batch(
                segment=duplicates["segment"].tolist(),
                kind=duplicates["kind"].astype(np.int32),
                start=duplicates["start"].astype(np.int32),
                end=duplicates["start"] + duplicates["size"],
            )


def _merge(seen: np.ndarray, incoming: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs, returning the distinct windows and the newly detected duplicates."""
    merged = np.insert(
        seen, np.searchsorted(seen["window"], incoming["window"]), incoming
    )
    bounds = run_bounds(merged["window"])
    counts = np.diff(bounds)
    is_duplicate = np.repeat(counts > 1, counts)
    new_duplicates = merged[is_duplicate & (merged["start"] != _REPORTED)]
    merged["start"][is_duplicate] = _REPORTED
    return merged[bounds[:-1]], new_duplicates


def _build_findings_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns.get(field.name, [None] * num_rows), field.type)
        for field in _FINDINGS_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, _FINDINGS_ARROW_SCHEMA)
