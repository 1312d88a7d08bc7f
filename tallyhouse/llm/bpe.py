"""Byte-level BPE encoding and decoding, with token ids matching the `tokenizers` library.

The vocabulary is loaded once and broadcast, so rows are encoded without a shuffle.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tallyhouse import files
from tallyhouse.llm.batches import to_list_array, sliced_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_NO_MERGE = 2**30 - 1
_MAX_SHORT_WORD_LENGTH = 96
_WORD_CACHE_SIZE = 400_000
_MAX_BATCH_BYTES = 2**19

# Letters and numbers added after Unicode 16, the version that the `tokenizers` library supports.
_POST_UNICODE_16_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_HAS_POST_UNICODE_16_CHAR = re.compile(
    f"[\u0558-\U0003fc3f](?<=[{_POST_UNICODE_16_CHARS}])"
).search
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_RE = regex.compile(_WORD_PATTERN)
_UNICODE_16_WORD_RE = regex.compile(
    re.sub(
        r"\\p\{.\}",
        lambda match: f"[{match[0]}--[{_POST_UNICODE_16_CHARS}]]",
        _WORD_PATTERN,
    ),
    regex.VERSION1,
)
_ASCII_WORD_RE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# Words never include trailing whitespace, so long texts can be pre-tokenized chunk by chunk.
_CHUNK_CHARS = 2**16
_CHUNK_RE = regex.compile(rf"(?s).{{1,{_CHUNK_CHARS}}}\s*\S*")


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: the bytes of each token id, and the rank and resulting id of each merge."""

    tokens: Sequence[bytes]
    byte_ids: Sequence[int]
    ranks: Mapping[tuple[int, int], int]
    merged: Sequence[int]
    special: Mapping[str, int]

    @classmethod
    def from_json(cls, config: Mapping) -> Vocabulary:
        """Build a vocabulary from tokenizer JSON, rejecting settings that would change the ids."""
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_flags = ("lstrip", "rstrip", "single_word")
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token.get(flag) for token in added_tokens for flag in unsupported_flags
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab, alphabet = model["vocab"], _byte_alphabet()
        special = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            tokens=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[
                vocab[character] for character in sorted(alphabet, key=alphabet.get)
            ],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[vocab[left + right] for left, right in merges],
            special=special,
        )

    def merge_short(self, word: bytes) -> list[int]:
        """Apply BPE merges to a short word, tracking token ids and pair ranks in two lists.

        Each step scans for the lowest-ranked pair, merges it and updates the two adjacent ranks.
        """
        ids = [self.byte_ids[byte] for byte in word]
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self.merged[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """Apply the same merges as `merge_short`, using a heap to avoid quadratic scans."""
        size = len(word)
        ids = [self.byte_ids[byte] for byte in word] + [None]
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))

        def get_heap_key(pos: int) -> int:
            return (
                self.ranks.get((ids[pos], ids[next_pos[pos]]), _NO_MERGE) * size + pos
            )

        heap = sorted(map(get_heap_key, range(size)))
        while heap and (min_key := heapq.heappop(heap)) < _NO_MERGE * size:
            rank, pos = divmod(min_key, size)
            if get_heap_key(pos) == min_key:
                ids[pos], ids[next_pos[pos]] = self.merged[rank], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, get_heap_key(pos))
                if pos > 0:
                    heapq.heappush(heap, get_heap_key(prev_pos[pos]))
        return [token_id for token_id in ids if token_id is not None]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.dtype(np.intc).itemsize
        return to_list_array(np.frombuffer(b"".join(encoded), np.intc), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()]
        )
        joined = pc.binary_join(
            to_list_array(self._spellings.take(indices), offsets), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_text(self, text: str) -> bytes:
        encoded, encode_word = [], self._words.__getitem__
        for index, part in enumerate(self._special_tokens.split(text)):
            if index % 2:
                encoded.append(array("i", [self.special[part]]))
                continue
            for chunk in (
                [part] if len(part) <= _CHUNK_CHARS else _CHUNK_RE.findall(part)
            ):
                encoded.append(b"".join(map(encode_word, _pretokenize(chunk))))
        return b"".join(encoded)

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self)


class _WordCache(dict):
    """Bounded cache of packed token ids by word. Long words are encoded but not cached."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        word_bytes = word.encode()
        if len(word_bytes) > _MAX_SHORT_WORD_LENGTH:
            return array("i", self._vocabulary.merge_long(word_bytes)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = ids = array(
            "i", self._vocabulary.merge_short(word_bytes)
        ).tobytes()
        return ids


class Tokenizer:
    """Encodes and decodes columns with the tokenizer file at `path`, on any file system.

    `path` defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`. Texts are encoded without truncation,
    padding or extra tokens. Special tokens found in a text map to their ids. Null or empty text
    encodes to an empty array, and a null array decodes to an empty string. Unknown ids are
    skipped, and invalid UTF-8 decodes to U+FFFD. Pairs of equal rank are merged left to right.
    The methods return column expressions, so they are unaffected by duplicate rows, empty tables
    or the names of other columns.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        vocabulary = Vocabulary.from_json(files.read_json(spark, path))
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        return self._call(Vocabulary.encode, text, "array<int>")

    def decode(self, ids: Column) -> Column:
        return self._call(Vocabulary.decode, ids, "string")

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token `ids` and their `decoded` text, using a single UDF call."""
        return self._call(_round_trip, text, "struct<ids array<int>, decoded string>")

    def _call(self, method, column: Column, return_type: str) -> Column:
        vocabulary = self._vocabulary
        udf = sliced_udf(
            lambda batch: method(vocabulary.value, batch), return_type, _MAX_BATCH_BYTES
        )
        return udf(column)


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids = vocabulary.encode(texts)
    return pa.StructArray.from_arrays([ids, vocabulary.decode(ids)], ["ids", "decoded"])


def _pretokenize(text: str) -> list[str]:
    """Split text into words using the fastest of the three regex variants that is valid for it."""
    if text.isascii():
        return _ASCII_WORD_RE.findall(text)
    return (
        _UNICODE_16_WORD_RE if _HAS_POST_UNICODE_16_CHAR(text) else _WORD_RE
    ).findall(text)


def _byte_alphabet() -> dict[str, int]:
    """Return the byte-level BPE mapping from token characters to bytes.

    Printable bytes other than space use their own code point; the rest use code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
