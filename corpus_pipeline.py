"""Corpus pipeline: quality filtering, two deduplication passes, source mixing and tokenization.

Each stage consumes the output of the previous one. The last stage returns the token ids of each
document; all others return the documents table schema. Every stage processes texts without
truncation, returns an empty result for empty input, and drops any extra input columns, regardless
of name. Documents are never dropped for having a null id, language, source or length.

    spark-submit corpus_pipeline.py --data /data/corpus --save /data/tokens
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, size

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.cli import main
from tallyhouse.llm.expressions import split_words
from tallyhouse.llm.mixing import mix, tempered_weights
from tallyhouse.llm.near_duplicates.classes import drop_near_duplicates
from tallyhouse.llm.quality.rules import drop_rejected
from tallyhouse.llm.repeats.removal import remove_repeats
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.staging import staging_area
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.operators.sizing import repartition_for_parallelism
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, LABELS)
    return drop_rejected(
        repartition_for_parallelism(docs.select(DOCUMENTS.columns)), labels
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null and empty texts count as duplicates of each other. Ties on id are broken by a hash.
    """
    return drop_near_duplicates(docs.select(DOCUMENTS.columns))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages, drop documents emptied by this, and recompute `n_chars`.

    A passage is long if it has over 50 words or at least 400 bytes. The minimum match length is
    101 bytes, the smallest possible size of 51 words, and adjacent matches merge into one passage.
    Texts that were already null or empty are kept. Duplicate rows count as repeats of each other.
    """
    deduped = remove_repeats(
        docs.select(DOCUMENTS.columns), min_bytes=101, only=_is_long_passage
    )
    return deduped.withColumn("n_chars", coalesce(length("text"), lit(0)).cast("long"))


def _is_long_passage(passage: Column) -> Column:
    return (octet_length(passage) >= 400) | (size(split_words(passage)) > 50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their target weights and interleave the sources proportionally.

    The ordering gives every output file the target mix. Each row, including duplicates, counts as
    one document regardless of its text, and null is treated as a source of its own.
    """
    docs = docs.select(DOCUMENTS.columns)
    return (
        mix(docs, tempered_weights(docs)).orderBy("position").select(DOCUMENTS.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether the ids decode to its text. Null text counts as empty."""
    round_trip = Tokenizer(spark).round_trip(col("text"))
    return with_struct_fields(docs.select(DOCUMENTS.columns), round_trip).select(
        "doc_id",
        "lang",
        "source",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output for the next."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with staging_area(spark) as staging:
        for stage in upstream_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main(job=run)
