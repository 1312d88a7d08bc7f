"""Find and remove all long substrings that occur more than once in a corpus.

1. Split texts into overlapping segments so that identical windows share an anchor. A segment whose
   anchor occurs only once cannot contain a repeat, so its bytes are never sent to a shard.
2. Deduplicate the remaining segments, keeping a copy count, and partition them into shards by
   anchor. Each shard's suffix array and longest common prefixes identify the repeats within it.
3. Spread skewed anchors that are too large for one shard across several. Those shards emit their
   distinct windows as sorted runs, which are merged by binary search to find cross-shard repeats.

Each task holds at most one shard or one range of the runs, and the joins on anchors and segments
are salted. Within a shard, bytes are compared directly; duplicate segments and duplicate windows
across shards are matched by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import let, text_or_empty
from tallyhouse.llm.repeats import suffix_arrays
from tallyhouse.llm.repeats.segments import (
    BLOCK_WINDOWS,
    MIN_WIDTH,
    MIN_WORDS,
    SEGMENTS_SCHEMA,
    cut_segments,
)
from tallyhouse.llm.repeats.shards import FINDINGS_SCHEMA, merge_runs, search_shards
from tallyhouse.llm.repeats.windows import Window
from tallyhouse.llm.rows import document_key, first_per_key, pack_rows, unpack_rows
from tallyhouse.llm.salting import join_salted
from tallyhouse.llm.staging import Staging, staging_area
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.workspace import materialize

_WINDOWS_PER_MERGER = 2**19


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**18,
    min_words: int | None = None,
) -> DataFrame:
    """Add `repeats`: the UTF-8 byte ranges of `text` covered by repeated substrings of `min_bytes`.

    Ranges are maximal, sorted, zero-based [start, end) intervals. A substring is repeated if it
    also starts at any other position, including in the same document. All occurrences are marked,
    even the first. Substrings never span documents. `shard_bytes` does not affect the result.

    If `min_words` is set, the same search also adds or replaces `passages`. These ranges also
    include shorter repeated substrings that reach the first byte of at least `min_words` words.

    All input rows are returned. Null, empty or too-short texts have no ranges, and long texts are
    searched in full. Duplicate rows count as repeats of each other. `doc_id` may be null or
    non-unique. Empty input gives empty output. An existing `repeats` column is overwritten, and
    other columns pass through.
    """
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"min_bytes must be at least {MIN_WIDTH}")
    if min_words is not None and min_words < MIN_WORDS:
        raise ValueError(f"min_words must be at least {MIN_WORDS}")
    if not 0 < 2 * shard_bytes <= suffix_arrays.MAX_BYTES - BLOCK_WINDOWS - min_bytes:
        raise ValueError("shard_bytes and min_bytes don't fit a suffix array")
    # Identical `min_bytes` substrings start with the same minimal window, so they share its anchor.
    min_window = Window(min_bytes, min_words)
    kinds = {
        "repeats": Window(min_bytes),
        **({"passages": min_window} if min_words else {}),
    }
    segment_fn = partial(cut_segments, window=min_window)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.filter(octet_length("text") >= min_window.least_bytes)
    with staging_area(docs.sparkSession) as staging:
        segments = staging.keep(texts.mapInArrow(segment_fn, SEGMENTS_SCHEMA))
        anchors = staging.keep(_find_repeated_anchors(segments, shard_bytes))
        candidates, n_skewed_windows = staging.keep_and_measure(
            join_salted(segments, anchors, ["anchor"], spread_by=["key", "start"]),
            F.sum(when(col("spread"), col("windows") * len(kinds))),
        )
        mergers = (
            get_shuffle_partitions(docs.sparkSession)
            + n_skewed_windows // _WINDOWS_PER_MERGER
        )
        distinct_segments = _deduplicate_segments(candidates, texts)
        ranges = _find_repeated_ranges(
            distinct_segments, list(kinds.values()), shard_bytes, mergers, staging
        )
        repeats = materialize(_ranges_per_document(candidates, ranges, list(kinds)))
    with_repeats = pack_rows(docs, key=document_key()).join(repeats, "key", "left")
    return unpack_rows(
        with_repeats, **{name: coalesce(name, array()) for name in kinds}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove the ranges found by `find_repeats` from `text`, dropping documents that become empty.

    `only` is an optional predicate on a range's text; ranges that fail it are not removed.
    Partially covered characters are removed entirely so the text stays valid UTF-8. Documents
    without repeats are returned unchanged, even if their text is null or empty.
    """

    def strip_repeats(data: Column) -> Column:
        ranges = _align_to_char_boundaries(data, col("repeats"))
        if only:
            ranges = F.filter(
                ranges,
                lambda span: only(_slice_bytes(data, span["start"], span["end"])),
            )
        return _bytes_outside_ranges(data, ranges)

    with_repeats = find_repeats(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text")), min_bytes
    )
    has_no_repeats = size("repeats") == 0
    remaining_text = let(col("text").cast("binary"), strip_repeats)
    cleaned = with_repeats.withColumn(
        "rest", explode(array(when(~has_no_repeats, remaining_text)))
    )
    return unpack_rows(
        cleaned.filter(has_no_repeats | (col("rest") != "")),
        text=coalesce("rest", "text"),
    )


def remaining_bytes(text: Column, repeats: Column) -> Column:
    """Return the exact bytes of `text` outside the ranges, even if a range splits a character."""
    return let(
        text.cast("binary"), lambda data: _bytes_outside_ranges(data, repeats)
    ).cast("binary")


def _find_repeated_anchors(segments: DataFrame, shard_bytes: int) -> DataFrame:
    anchors = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        (F.sum("length") > shard_bytes).alias("spread"),
    )
    return anchors.filter(col("occurrences") > 1).drop("occurrences")


def _deduplicate_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its copy count and its bytes from one source document."""
    distinct_segments = candidates.groupBy(
        "segment", "anchor", "spread", "length", "windows"
    ).agg(count("*").alias("copies"), F.min(struct("key", "start")).alias("origin"))
    metadata = struct(
        "segment", "anchor", "spread", "copies", "origin.start", "length", "windows"
    )
    segments_by_doc = distinct_segments.groupBy("origin.key").agg(
        collect_list(metadata).alias("wanted")
    )

    def add_content(data: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "content", substr(data, seg["start"] + 1, seg["length"])
            ),
        )

    source_docs = first_per_key(texts, "key", col("key")).join(segments_by_doc, "key")
    with_content = source_docs.select(
        inline(let(col("text").cast("binary"), add_content))
    )
    return with_content.drop("start", "length")


def _find_repeated_ranges(
    segments: DataFrame,
    kinds: Sequence[Window],
    shard_bytes: int,
    mergers: int,
    staging: Staging,
) -> DataFrame:
    """Return the repeated byte ranges per segment, omitting segments without repeats."""
    partition_key = when(col("spread"), xxhash64("segment")).otherwise(col("anchor"))
    search_fn = partial(
        search_shards, kinds=kinds, shard_bytes=shard_bytes, mergers=mergers
    )
    shards = segments.repartition(partition_key).sortWithinPartitions("anchor")
    shard_results = staging.keep(shards.mapInArrow(search_fn, FINDINGS_SCHEMA))
    runs = shard_results.filter(col("merger").isNotNull()).select("merger", "run")
    runs = runs.repartition("merger").sortWithinPartitions("merger")
    cross_shard_matches = runs.mapInArrow(merge_runs, FINDINGS_SCHEMA)
    matches = shard_results.filter(col("merger").isNull()).unionByName(
        cross_shard_matches
    )
    ranges = collect_list(struct("kind", "start", "end")).alias("ranges")
    return staging.keep(matches.groupBy("segment").agg(ranges))


def _ranges_per_document(
    candidates: DataFrame, ranges: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return the repeated byte ranges per document, omitting documents without repeats.

    There is one column per window kind, which also includes the ranges of all preceding kinds.
    """
    occurrences = candidates.select("segment", "key", col("start").alias("offset"))
    matches = join_salted(occurrences, ranges, ["segment"], spread_by=["key", "offset"])
    exploded = matches.select("key", "offset", inline("ranges"))
    doc_range = _range_struct(col("offset") + col("start"), col("offset") + col("end"))
    agg_exprs = [
        collect_set(when(col("kind") <= kind, doc_range)).alias(name)
        for kind, name in enumerate(column_names)
    ]
    aggregated = exploded.groupBy("key").agg(*agg_exprs)
    return aggregated.withColumns(
        {name: let(_sort_ranges(name), _merge_adjacent_ranges) for name in column_names}
    )


def _range_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _sort_ranges(column: str) -> Column:
    """Sort range starts and ends independently, which preserves the set of covered bytes."""
    ranges = col(column)
    return zip_with(
        sort_array(ranges["start"]), sort_array(ranges["end"]), _range_struct
    )


def _merge_adjacent_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(ranges, index - 1)["end"] < get(ranges, index)["start"]
        return coalesce(has_gap, lit(True))

    first_in_group = F.filter(ranges, lambda _, index: has_gap_before(index))
    last_in_group = F.filter(ranges, lambda _, index: has_gap_before(index + 1))
    return zip_with(first_in_group["start"], last_in_group["end"], _range_struct)


def _align_to_char_boundaries(data: Column, ranges: Column) -> Column:
    def align(offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = substr(data, position + 1, lit(1)).between(
                b"\x80", b"\xbf"
            )
            return when(is_continuation, position + step).otherwise(position)

        return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)

    return transform(
        ranges,
        lambda span: _range_struct(align(span["start"], -1), align(span["end"], 1)),
    )


def _bytes_outside_ranges(data: Column, ranges: Column) -> Column:
    """Join the bytes outside the ranges into a string; Spark won't validate or repair its UTF-8."""
    starts = concat(array(lit(0)), ranges["end"])
    ends = concat(ranges["start"], array(length(data)))
    return array_join(zip_with(starts, ends, lambda a, b: _slice_bytes(data, a, b)), "")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substr(data, start + 1, end - start).cast("string")
