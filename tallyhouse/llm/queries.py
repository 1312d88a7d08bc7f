"""Queries that run each operator on a full table in `data_dir` and return one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.expressions import assign_fold, text_or_empty
from tallyhouse.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from tallyhouse.llm.languages.identification import train_language_model
from tallyhouse.llm.mixing import mix, tempered_weights
from tallyhouse.llm.near_duplicates.classes import classify
from tallyhouse.llm.pages.extraction import train_page_model
from tallyhouse.llm.quality.rules import assess_quality
from tallyhouse.llm.repeats.removal import find_repeats, remaining_bytes
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.sharding.shuffle import assign_shards
from tallyhouse.llm.tables import DOCUMENTS, LABELS, PAGES
from tallyhouse.llm.toxicity.classifier import train_toxicity_model
from tallyhouse.operators.sizing import repartition_for_parallelism
from tallyhouse.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "text", *more
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    `n_passage_bytes` and `n_passages` also count repeats of over 50 words that are too short to be
    removed.
    """
    repeats = col("repeats")
    passages = col("passages")
    text = text_or_empty()
    return find_repeats(_read_documents(spark, data_dir), min_words=51).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        _total_range_bytes(repeats).alias("n_removed"),
        size(repeats).cast("long").alias("n_spans"),
        sha2(remaining_bytes(text, repeats), 256).alias("kept_sha256"),
        _total_range_bytes(passages).alias("n_passage_bytes"),
        size(passages).cast("long").alias("n_passages"),
    )


def _total_range_bytes(ranges: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(ranges, zero, lambda acc, span: acc + span["end"] - span["start"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it passes its language's calibrated rules."""
    results = assess_quality(
        _read_documents(spark, data_dir, "lang"), read_table(spark, data_dir, LABELS)
    )
    return results.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "broken_rules"],
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return classify(docs).select("doc_id", "class_id", "class_size")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the longest stream possible without replacement, weighting sources by sqrt(size)."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mix(docs, tempered_weights(docs))


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle with equal rows per shard."""
    return assign_shards(read_table(spark, data_dir, DOCUMENTS), shards).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 128-byte fingerprint as a hex string."""
    fingerprinted = Fingerprinter().add_to(_read_documents(spark, data_dir))
    return fingerprinted.select(
        "doc_id", fingerprint_to_hex(col("fingerprint")).alias("fingerprint")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    round_trip = Tokenizer(spark, tokenizer).round_trip(col("text"))
    return with_struct_fields(_read_documents(spark, data_dir), round_trip).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = assign_fold(5) == 0
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", _holdout_flag(held_out).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    labels = read_table(spark, data_dir, LABELS)
    scored = train_toxicity_model(
        docs.filter(~held_out), labels.filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _holdout_flag(held_out).alias("held_out"), "score", predicted
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, PAGES)
    articles = train_page_model(pages).extract(repartition_for_parallelism(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _holdout_flag(held_out: Column) -> Column:
    """Treat documents with a null id as held out, since they have no fold and aren't trained on."""
    return coalesce(held_out, lit(True))
