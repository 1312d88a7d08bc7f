import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from tests.building import make_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)


def jaccard(text_a, text_b):
    left, right = (
        set(zip(*[text.split()[offset:] for offset in range(5)]))
        for text in (text_a, text_b)
    )
    return len(left & right) / len(left | right)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    df = make_df(
        spark,
        "doc_id long, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    df = fingerprinter.add_to(
        fingerprinter.add_to(df.repartition(4), "a", "a"), "b", "b"
    )
    return collect_by_doc_id(
        df.withColumn("near", fingerprinter.likeness(col("a"), col("b"))), "near"
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [20, 1000])
def test_jaccard_estimate_is_unbiased_even_with_mostly_empty_bins(spark, bits, length):
    texts = [generate_text(seed, length) for seed in range(80)]
    pairs = [
        (text, replace_random_words(text, n, 1 + n * length // 800))
        for n, text in enumerate(texts)
    ]
    estimates = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    errors = np.subtract(estimates, [jaccard(*pair) for pair in pairs])
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.075


def test_similarity_is_one_for_equivalent_texts_and_near_zero_for_unrelated(spark):
    long_text = generate_text("long", 50_000)
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("One two", "one\ttwo "),
        (long_text, long_text),
    ]
    unrelated_pairs = [
        ("", "one"),
        ("one two", "two one"),
        (generate_text(0, 300), generate_text(1, 300)),
    ]
    estimates = compute_similarities(spark, equivalent_pairs + unrelated_pairs)
    assert estimates[:4] == [1.0] * 4 and all(
        0 <= similarity < 0.06 for similarity in estimates[4:]
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = generate_text("start", 30_000)
    [similarity] = compute_similarities(
        spark, [(prefix, f"{prefix} {generate_text('end', 30_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_fingerprint_is_bit_packed(spark):
    fingerprinted = Fingerprinter(bins=128, bits=2).add_to(
        documents(spark, [None, "one", generate_text(0, 900)])
    )
    hex_strings = collect_by_doc_id(
        fingerprinted.withColumn("hex", fingerprint_to_hex(col("fingerprint"))), "hex"
    )
    assert [len(bytes.fromhex(hex_string)) for hex_string in hex_strings] == [32] * 3


@pytest.mark.parametrize("options", [{"bins": 100}, {"bins": 32}, {"bits": 3}])
def test_rejects_sizes_that_cannot_be_bit_packed(options):
    with pytest.raises(ValueError):
        Fingerprinter(**options)
