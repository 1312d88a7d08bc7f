"""NumPy construction of a shard's suffix array and longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.batches import sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_BITS = 21
_INITIAL_DEPTH = 5
MAX_BYTES = 2**_BITS - _INITIAL_DEPTH
_LANE = 32


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first `depth` bytes form a group, ranked by its position in the
    array. Each pass sorts a group by the rank `depth` bytes ahead, which doubles the depth.
    Singleton groups are already sorted and are skipped in later passes.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    positions = np.arange(size)
    # Sentinel ranks past the end sort a suffix before longer ones that extend it with zero bytes.
    rank = np.concatenate([np.empty(size, np.int64), np.arange(_INITIAL_DEPTH)[::-1]])
    prefixes = sliding_uint64(data, ">")[:size] >> (64 - 8 * _INITIAL_DEPTH)
    keys = prefixes.view(np.int64) << _BITS | positions
    depth = _INITIAL_DEPTH
    while positions.size:
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        groups = keys >> _BITS
        suffix_array[positions] = suffixes
        is_group_start = np.concatenate([[True], groups[1:] != groups[:-1], [True]])
        rank[suffixes] = (
            np.maximum.accumulate(positions * is_group_start[:-1]) + _INITIAL_DEPTH
        )
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = (rank[suffixes] << _BITS | rank[suffixes + depth]) << _BITS | suffixes
        depth *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `limit`.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte per suffix, so the
    known prefix is not compared again. The scan is vectorized across short lanes of text.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array])[:size]
    lcp = np.zeros(size, np.int64)
    for step in range(_LANE):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[starts]
        max_lengths = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lengths = (
            np.clip(lcp[starts - 1] - 1, 0, max_lengths)
            if step
            else np.zeros_like(starts)
        )
        active = np.arange(starts.size)
        while active.size:
            offsets = lengths[active]
            diff_bits = (
                words[starts[active] + offsets] ^ words[prev_starts[active] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lengths[active] = new_lengths = np.minimum(
                offsets + equal_bytes, max_lengths[active]
            )
            active = active[new_lengths == offsets + 8]
        lcp[starts] = lengths
    return lcp[suffix_array]
