import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import Tokenizer, Vocabulary
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_sorted_rows,
)

FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "the",
    "42",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return Vocabulary.from_json(json.loads(vocabulary_file.read_text()))


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_encoding_matches_library_and_round_trips(vocabulary, library_tokenizer, text):
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert vocabulary.decode(ids).to_pylist() == [text]


@given(word=st.text("aeht =", min_size=1, max_size=60).map(str.encode))
def test_rank_array_merge_matches_heap_merge(vocabulary, word):
    assert vocabulary.merge_short(word) == vocabulary.merge_long(word)


def test_unicode_tokenization_matches_library(vocabulary, library_tokenizer):
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 64])
        for start in range(0, len(characters), 63)
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_encodes_edge_case_and_long_texts_without_truncation(spark, library_tokenizer):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 100_000,
        " " * 70_000 + "x",
        generate_text("long", 100_000),
    ]
    tokenizer = Tokenizer(spark)
    encoded = documents(spark, texts).withColumn("ids", tokenizer.encode(col("text")))
    expected_texts = [text or "" for text in texts]
    expected = library_tokenizer.encode_batch(expected_texts, add_special_tokens=False)
    assert collect_by_doc_id(encoded, "ids") == [encoding.ids for encoding in expected]
    assert (
        collect_by_doc_id(
            encoded.withColumn("again", tokenizer.decode(col("ids"))), "again"
        )
        == expected_texts
    )


def test_decoding_invalid_ids_matches_library(spark, library_tokenizer):
    id_lists = [[], [127], [64, 222, 65], [64, 999_999, 65], [50256], None]
    df = make_df(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    decoded = collect_by_doc_id(
        df.withColumn("text", Tokenizer(spark).decode(col("ids"))), "text"
    )
    assert decoded == [library_tokenizer.decode(ids or [], False) for ids in id_lists]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary.from_json(
            {"model": {"type": "BPE"}, "pre_tokenizer": {"type": "Whitespace"}}
        )


def test_round_trip_report_matches_library_on_sample_data(
    spark, sample_dir, library_tokenizer
):
    expected = []
    for row in read_sorted_rows(sample_dir, DOCUMENTS):
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)
