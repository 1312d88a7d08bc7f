"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window can start at any byte and never spans texts. Its anchor is the substring that starts at its
minimizer (the eight bytes with the lowest hash) and covers a quarter of the width or a third of the
words. The anchor depends only on the window's content, so identical windows have identical anchors.
Consecutive windows usually share an anchor, and each such run forms a segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.batches import sliding_uint64, get_bytes_and_offsets, run_bounds
from tallyhouse.llm.repeats.windows import Window

SEGMENTS_SCHEMA = "key binary, start int, length int, windows int, anchor long, occurrences int, segment binary"
MIN_WIDTH = 32
MIN_WORDS = 15
BLOCK_WINDOWS = 2**16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def cut_segments(
    batches: Iterable[pa.RecordBatch], window: Window
) -> Iterator[pa.RecordBatch]:
    """Convert (key, text) batches to `SEGMENTS_SCHEMA`, with each window in exactly one segment.

    A segment's windows start at its first `windows` bytes. The segment includes the full window
    width from each start, truncated at the end of the text. `segment` is a digest of its bytes and
    window count. `occurrences` exceeds 1 if its windows select the same anchor at multiple
    positions, as in periodic text.
    """
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        scan_end = offsets[-1] - window.least_bytes + 1
        for block_start in range(offsets[0], scan_end, BLOCK_WINDOWS):
            block = range(block_start, min(block_start + BLOCK_WINDOWS, scan_end))
            yield _block_segments(batch["key"], data, offsets, block, window)


def _block_segments(
    keys: pa.Array, data: memoryview, offsets: np.ndarray, block: range, window: Window
) -> pa.RecordBatch:
    """Build the segments for windows that start within `block` of the concatenated texts."""
    chunk = data[block.start : block.stop + window.width]
    window_ends = window.ends(chunk)[: len(block)]
    anchor_ends = Window(window.width // 4, window.words and window.words // 3).ends(
        chunk
    )
    candidate_stops = np.bincount(anchor_ends).cumsum()[
        np.minimum(window_ends, len(chunk))
    ]
    minimizers = _minimizer_positions(
        chunk, np.maximum(candidate_stops - np.arange(len(block)), 1)
    )
    text_bounds = offsets[
        slice(*np.searchsorted(offsets, [block.start, block.stop + window.width]))
    ]
    overflow_starts = (
        np.searchsorted(window_ends, text_bounds - block.start, "right") + block.start
    )
    minimizer_bounds = run_bounds(minimizers) + block.start
    splits = np.concatenate([minimizer_bounds, text_bounds, overflow_starts]).clip(
        block.start, block.stop
    )
    splits = np.unique(splits)
    rows = np.searchsorted(offsets, splits[:-1], "right") - 1
    inside_text = (
        window_ends[splits[:-1] - block.start] + block.start <= offsets[rows + 1]
    )
    rows = rows[inside_text]
    split_starts = splits[:-1][inside_text]
    stops = splits[1:][inside_text]

    anchor_starts = minimizers[split_starts - block.start]
    anchor_spans = zip(anchor_starts.tolist(), anchor_ends[anchor_starts].tolist())
    hashes = [xxh3_64_intdigest(chunk[a:b]) for a, b in anchor_spans]
    anchors = np.array(hashes, np.uint64).view(np.int64)
    runs = run_bounds(rows, anchors)
    rows = rows[runs[:-1]]
    starts = split_starts[runs[:-1]]
    stops = stops[runs[1:] - 1]
    ends = np.minimum(stops + window.width - 1, offsets[rows + 1])
    counts = stops - starts
    segments = zip(starts.tolist(), ends.tolist(), counts.tolist())
    digests = [xxh3_128_digest(data[a:b], seed=count) for a, b, count in segments]
    return pa.record_batch(
        {
            "key": keys.take(rows),
            "start": pa.array(starts - offsets[rows], pa.int32()),
            "length": pa.array(ends - starts, pa.int32()),
            "windows": pa.array(counts, pa.int32()),
            "anchor": anchors[runs[:-1]],
            "occurrences": pa.array(np.diff(runs), pa.int32()),
            "segment": pa.array(digests, pa.binary()),
        }
    )


def _minimizer_positions(data: memoryview, widths: np.ndarray) -> np.ndarray:
    """For each position i, return the position of the leftmost minimum hash in [i, i + widths[i])."""
    min_hashes = sliding_uint64(data) * _ODD_MULTIPLIER & ~_LOW_32_BITS_MASK
    min_hashes |= np.arange(min_hashes.size, dtype=np.uint64)
    minimizers = np.empty(widths.size, np.uint64)
    span = 1
    min_width = widths.min()
    max_width = widths.max()
    while span <= max_width:
        if 2 * span > min_width:
            idx = np.flatnonzero((span <= widths) & (widths < 2 * span))
            minimizers[idx] = np.minimum(
                min_hashes[idx], min_hashes[idx + widths[idx] - span]
            )
        min_hashes = np.minimum(min_hashes[:-span], min_hashes[span:])
        span *= 2
    return (minimizers & _LOW_32_BITS_MASK).view(np.int64)
