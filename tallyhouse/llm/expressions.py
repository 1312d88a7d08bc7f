"""Shared column expressions for text and arrays."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    from_json,
    greatest,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    size,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of characters other than letters and combining marks, except a single space.
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: Any, data_type: str) -> Column:
    """Encode a list or mapping as one literal, which plans much faster than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_letters(text: Column) -> Column:
    """Lowercase text, pad it with spaces and collapse each run of non-letters to one space."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), _NON_LETTER_PATTERN, " "
    )


def ngram_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash per n-gram of `width` items, or an empty array for shorter input.

    Each pass combines two windows into one of up to twice the width.
    """
    if width == 1:
        return transform(items, lambda item: xxhash64(item))
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        items = let(items, partial(_hash_shifted_pairs, shift=shift))
        current_width += shift
    return items


def _hash_shifted_pairs(items: Column, shift: int) -> Column:
    num_pairs = greatest(size(items) - shift, lit(0))
    left_items = F.slice(items, 1, num_pairs)
    right_items = F.slice(items, 1 + shift, num_pairs)
    return zip_with(left_items, right_items, lambda left, right: xxhash64(left, right))


def uniform(*keys: Column) -> Column:
    """Hash `keys` to a uniform value in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of the text, for use as a join key."""
    return unhex(md5(text))


def assign_fold(num_folds: int) -> Column:
    """Hash `doc_id` to a fold from 0 to `num_folds` - 1. A null ID yields null."""
    return crc32(col("doc_id").cast("string")) % num_folds
