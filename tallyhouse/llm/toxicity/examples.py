"""Prepare and deduplicate training examples for the toxicity models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, posexplode, struct

from tallyhouse.llm.batches import sliced_udf
from tallyhouse.llm.expressions import digest, normalize_letters, text_or_empty, uniform
from tallyhouse.llm.near_duplicates.sampling import count_shingles
from tallyhouse.llm.rows import first_per_key
from tallyhouse.llm.staging import Staging
from tallyhouse.llm.toxicity.voters import match_patterns

_NUM_MINHASHES = 3
_SHINGLE_WORDS = 5


def prepare_texts(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> DataFrame:
    """Return the training inputs (digest, hashes, letters, patterns, label, drawn) per document.

    About `sample_size` documents get a `label`, and `drawn` flags a random sample of similar size.
    """
    text = col("text")
    return _with_sampled_labels(docs_df, labels_df, sample_size).select(
        "digest",
        sliced_udf(_compute_minhashes, "array<long>")(text).alias("hashes"),
        normalize_letters(text).alias("letters"),
        match_patterns(text).alias("patterns"),
        col("toxic").alias("label"),
        (uniform(text) * docs_df.count() < sample_size).alias("drawn"),
    )


def select_training_examples(texts: DataFrame, staging: Staging) -> DataFrame:
    """Deduplicate prepared texts, which must have a `row_id`, into (row_id, toxic) examples.

    `toxic` is the maximum label among a text's exact duplicates, or null if none is labelled.
    Near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text would
    appear to predict toxicity.
    """
    candidates_df = texts.select(
        "row_id", "digest", "hashes", col("label").alias("toxic")
    )
    distinct_df = first_per_key(
        candidates_df, "digest", struct("toxic", "row_id").desc()
    )
    return staging.keep(_deduplicate_by_minhash(distinct_df).select("row_id", "toxic"))


def _with_sampled_labels(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels_df.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("double").alias("toxic"))
    sampled_labels_df = valid_labels.filter(
        uniform(col("doc_id")) * valid_labels.count() < sample_size
    )
    sampled_labels_df = sampled_labels_df.orderBy("doc_id").limit(2 * sample_size)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "doc_id", "left")
    return labelled_df.withColumn("digest", digest(col("text")))


def _deduplicate_by_minhash(distinct_df: DataFrame) -> DataFrame:
    """Keep the texts that have the lowest digest in every one of their (label, MinHash) buckets."""
    exploded_df = distinct_df.select("*", posexplode("hashes").alias("number", "hash"))
    first_row_id = min_by("row_id", "digest").alias("row_id")
    buckets_df = exploded_df.groupBy("toxic", "number", "hash").agg(first_row_id)
    return (
        buckets_df.groupBy("row_id", "toxic")
        .count()
        .filter(col("count") == _NUM_MINHASHES)
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    multipliers = (
        2 * np.arange(_NUM_MINHASHES, dtype=np.int64)[:, None] * 0x9E3779B9 + 1
    )
    shingles = (count_shingles(text, _SHINGLE_WORDS)[0] for text in texts.to_pylist())
    return pa.array(
        [(hashes * multipliers).min(axis=1) for hashes in shingles],
        pa.list_(pa.int64()),
    )
