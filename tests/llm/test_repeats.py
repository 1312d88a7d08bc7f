import hashlib
import os
import re
from bisect import bisect_right
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.repeats.removal import find_repeats, remove_repeats
from tallyhouse.llm.repeats.suffix_arrays import build_lcp_array, build_suffix_array
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.sources.tables import table_path
from tests.building import write_parquet
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    replace_random_words,
    generate_text,
    read_sorted_rows,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=300
).map(bytes)


def brute_force_repeat_ranges(texts, width):
    """Return each text's repeated byte ranges by counting every sliding window of `width` bytes."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[pos : pos + width]) for pos in range(len(data) - width + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    ranges = [[] for _ in texts]
    for doc_ranges, doc_windows in zip(ranges, windows):
        for start in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            can_merge = doc_ranges and doc_ranges[-1][1] >= start
            doc_ranges.append(
                (doc_ranges.pop()[0] if can_merge else start, start + width)
            )
    return ranges


def brute_force_passage_ranges(texts, width, min_words):
    """Return each text's repeated byte ranges, using windows of `width` bytes or `min_words` words.

    A word window ends at the first byte of its last word.
    """

    def iter_windows(data):
        spans = [word.span() for word in re.finditer(rb"\S+", data)]
        word_ends = [end for _, end in spans]
        for pos in range(len(data)):
            last_word = bisect_right(word_ends, pos) + min_words - 1
            ends = {
                pos + width,
                *(start + 1 for start, _ in spans[last_word : last_word + 1]),
            }
            yield from (
                (pos, end, hash(data[pos:end])) for end in ends if end <= len(data)
            )

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for *_, window in iter_windows(data))
    ranges = [[] for _ in texts]
    for doc_ranges, data in zip(ranges, encoded):
        for start, end in (
            (pos, end) for pos, end, window in iter_windows(data) if counts[window] > 1
        ):
            can_merge = doc_ranges and doc_ranges[-1][1] >= start
            range_start, range_end = doc_ranges.pop() if can_merge else (start, end)
            doc_ranges.append((range_start, max(range_end, end)))
    return ranges


def collect_repeat_ranges(spark, texts, **options):
    repeats = collect_by_doc_id(
        find_repeats(documents(spark, texts), **options), "repeats"
    )
    return [list(map(tuple, ranges)) for ranges in repeats]


@given(SMALL_ALPHABET_BYTES)
def test_suffix_array_sorts_all_suffixes(data):
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda pos: data[pos:]
    )


@given(SMALL_ALPHABET_BYTES, st.integers(1, 40))
def test_lcp_array_matches_common_prefixes_of_adjacent_suffixes(data, limit):
    suffix_array = build_suffix_array(data)
    suffixes = [b""] + [data[pos:] for pos in suffix_array]
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [300, 2**18])
def test_ranges_match_brute_force_at_any_shard_size(
    spark, nothing_is_small, shard_bytes
):
    passage = generate_text("passage", 30)
    template = generate_text("template", 60)
    texts = [
        *[
            f"{generate_text(n, 10)} {passage} {generate_text(-n, n % 5)}"
            for n in range(1, 60)
        ],
        *[replace_random_words(template, n, 3) for n in range(60)],
        *[None, "", "short", "short", "\0" * 70, "ab" * 500, "é" * 45, "😀" * 11],
        f"{generate_text('twice', 12)} {generate_text('between', 20)} {generate_text('twice', 12)}",
        f"{generate_text('long', 30_000)} {passage}",
    ]
    actual = collect_repeat_ranges(spark, texts, min_bytes=40, shard_bytes=shard_bytes)
    assert actual == brute_force_repeat_ranges(texts, 40)


@pytest.mark.parametrize("shard_bytes", [300, 2**18])
def test_finds_repeats_and_passages_in_one_call(spark, nothing_is_small, shard_bytes):
    passage = generate_text("passage", 17, "abé")
    template = generate_text("template", 90, "abcdef")
    texts = [
        *[
            f"{generate_text(n, 10)} {passage} {generate_text(-n, n % 5)}"
            for n in range(1, 60)
        ],
        *[replace_random_words(template, n, 4) for n in range(60)],
        *[None, "", " " * 200, "a " * 14 + "a", "b\t\n" * 40, "ab" * 500, "😀 " * 16],
        f"{passage.upper()} {generate_text('between', 20)} {passage.upper()}",
        f"{generate_text('long', 30_000)} {passage}",
    ]
    result_df = find_repeats(documents(spark, texts), 120, shard_bytes, min_words=15)
    repeats = brute_force_repeat_ranges(texts, 120)
    passages = brute_force_passage_ranges(texts, 120, 15)
    assert repeats != passages
    assert (
        collect_by_doc_id(result_df, "repeats") == repeats
        and collect_by_doc_id(result_df, "passages") == passages
    )


def test_short_repeat_over_fifty_words_is_reported_but_not_removed(spark, folder):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n:02}" for n in range(k))
        for prefix, k in [("a", 51), ("b", 50)]
    )
    shortest = " ".join("x" * 51)
    texts = [
        f"<{over_limit}>",
        f"({over_limit})",
        f"<{at_limit}>",
        f"({at_limit})",
        shortest,
        shortest,
        generate_text("own", 99),
    ]
    write_parquet(
        table_path(folder, DOCUMENTS),
        DOCUMENTS,
        map(document, range(len(texts)), texts),
    )
    passage_bytes = [201, 201, 0, 0, 101, 101, 0]
    expected = [
        (doc_id, len(data), 0, 0, hashlib.sha256(data).hexdigest(), size, int(size > 0))
        for doc_id, (data, size) in enumerate(
            zip(map(str.encode, texts), passage_bytes)
        )
    ]
    assert_rows(queries.repeated_spans(spark, folder), expected)


def test_rejects_min_words_below_lower_bound(spark):
    with pytest.raises(ValueError, match="min_words"):
        find_repeats(documents(spark, ["text"]), min_words=14)


def test_matches_only_full_windows_within_document_boundaries(spark):
    full_text, short_text, split_text = (
        generate_text(seed, 200).replace("é", "e") for seed in "abc"
    )
    texts = [
        *[f"<{full_text[:400]}>", f"({full_text[:400]})"],
        *[f"<{short_text[:399]}>", f"({short_text[:399]})"],
        *[split_text[:300], split_text[300:600], split_text[:600]],
        *["x" * 400, "y" * 401],
    ]
    assert collect_repeat_ranges(spark, texts) == [
        [(1, 401)],
        [(1, 401)],
        *[[]] * 6,
        [(0, 401)],
    ]


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text("passage", 20)
    clean_text = generate_text("clean", 50)
    # The accented letters in each pair differ in only one of their two UTF-8 bytes.
    texts = [f"aé{passage}éb", f"cĩ{passage}èd", passage, clean_text, None, ""]
    result_df = remove_repeats(documents(spark, texts), min_bytes=40).select(
        "doc_id", "text"
    )
    assert_rows(result_df, [(0, "ab"), (1, "cd"), (3, clean_text), (4, None), (5, "")])


@pytest.mark.parametrize(
    "options", [{"min_bytes": 8}, {"shard_bytes": 0}, {"shard_bytes": 2**24}]
)
def test_rejects_invalid_size_options(spark, options):
    with pytest.raises(ValueError):
        find_repeats(documents(spark, ["text"]), **options)


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sorted_rows(sample_dir, DOCUMENTS)
    expected = []
    for row, ranges in zip(
        rows, brute_force_repeat_ranges([row["text"] for row in rows], 400)
    ):
        data = row["text"].encode()
        removed = {pos for start, end in ranges for pos in range(start, end)}
        num_spans = sum(
            is_removed
            for is_removed, _ in groupby(range(len(data)), removed.__contains__)
        )
        cleaned_hash = hashlib.sha256(
            bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        )
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(removed),
                num_spans,
                cleaned_hash.hexdigest(),
            )
        )
    for i, ranges in enumerate(
        brute_force_passage_ranges([row["text"] for row in rows], 400, 51)
    ):
        expected[i] += (sum(end - start for start, end in ranges), len(ranges))
    assert_rows(queries.repeated_spans(spark, sample_dir), expected)
