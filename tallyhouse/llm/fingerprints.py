"""Compact fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Implements one-permutation MinHash. Each shingle is hashed once, the high bits select a bin, and
each bin keeps its minimum hash. Optimal densification fills an empty bin from the first non-empty
bin in a random probe sequence that is specific to the bin and identical for all texts. Only a few
low bits are stored per bin (b-bit MinHash), and the estimate is corrected for random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import let, ngram_hashes, split_words
from tallyhouse.llm.rows import with_struct_fields

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` * `bits` bits, packed into an array of longs.

    Texts that differ only in case or whitespace have the same fingerprint. A text with fewer than
    `shingle_words` words is a single shingle. Null, empty and blank texts are equivalent.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins < 64
            or self.bins & (self.bins - 1)
            or self.bits not in (1, 2, 4, 8)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits 1, 2, 4 or 8"
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace `output_col` with the fingerprint of each row's full text.

        Requires no shuffle. Duplicate rows are preserved, and empty input yields empty output.
        """
        return with_struct_fields(
            docs, struct(self.of(col(text_col)).alias(output_col))
        )

    def of(self, text: Column) -> Column:
        words = split_words(lower(coalesce(text, lit(""))))
        min_hashes = let(
            sort_array(let(words, self._shingles)), self._least_of_each_bin
        )
        return let(
            min_hashes,
            lambda mins: let(self._by_bin(mins), lambda b: self._pack(b, mins)),
        )

    def likeness(self, left_fp: Column, right_fp: Column) -> Column:
        """Estimate the Jaccard similarity in [0, 1]. Return null if either fingerprint is null."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(lowest_bits if self.bits > 1 else -1).cast("long")

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), n) for n in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatches_per_word = zip_with(left_fp, right_fp, count_mismatched_bins)
        mismatches = aggregate(
            mismatches_per_word, lit(0), lambda total, count: total + count
        )
        baseline = self.bins * (1 - 2.0**-self.bits)
        return let(
            mismatches, lambda n: when(n > baseline, 0).otherwise(1 - n / baseline)
        )

    def _shingles(self, words: Column) -> Column:
        is_short = size(words) < self.shingle_words
        single_shingle = array(xxhash64(words))
        return when(is_short, single_shingle).otherwise(
            ngram_hashes(words, self.shingle_words)
        )

    def _bin(self, shingle: Column) -> Column:
        return (shiftright(shingle, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bins_since_previous(
        self, sorted_hashes: Column, shingle: Column, idx: Column
    ) -> Column:
        return self._bin(shingle) - coalesce(
            self._bin(get(sorted_hashes, idx - 1)), lit(-1)
        )

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: self._bins_since_previous(sorted_hashes, h, i) > 0,
        )

    def _by_bin(self, min_hashes: Column) -> Column:
        """Place each minimum hash at its bin index, with nulls for the empty bins in between."""

        def pad_with_nulls(min_hash: Column, idx: Column) -> Column:
            gap = self._bins_since_previous(min_hashes, min_hash, idx) - 1
            nulls = array_repeat(lit(None).cast("long"), gap)
            return when(gap == 0, array(min_hash)).otherwise(
                concat(nulls, array(min_hash))
            )

        return flatten(transform(min_hashes, pad_with_nulls))

    def _densified(self, by_bin: Column, min_hashes: Column, bin_idx: Column) -> Column:
        """Return the bin's minimum hash, probing other bins if it is empty.

        If every probe misses, fall back to rendezvous hashing over the non-empty bins.
        """

        def probe(attempt: int) -> Column:
            return get(by_bin, self._bin(xxhash64(lit(attempt), bin_idx)))

        def with_priority(value: Column) -> Column:
            return struct(
                xxhash64(lit(-1), bin_idx, self._bin(value)), value.alias("least")
            )

        fallback = array_min(transform(min_hashes, with_priority))["least"]
        return coalesce(
            get(by_bin, bin_idx), *map(probe, range(_DIRECT_PROBES)), fallback
        )

    def _pack(self, by_bin: Column, min_hashes: Column) -> Column:
        def append_bin(packed: Column, bin_idx: Column) -> Column:
            # Rehash with the bin index so bins densified from one source collide independently.
            value = xxhash64(bin_idx, self._densified(by_bin, min_hashes, bin_idx))
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        bins_per_word = 64 // self.bits
        zero = lit(0).cast("long")
        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1), zero, append_bin
            ),
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))
