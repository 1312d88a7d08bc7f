"""Fuzzy matching of texts to known names within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

_HASH_COLUMNS = ["digest_1", "digest_2"]


def match_within_one_edit(texts: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match each distinct `text` in `texts` to the nearest rows of `known_names` (`text`, `name`).

    Returns `text`, `distance` (Levenshtein distance in code points, 0 or 1), `candidates` (the
    number of known rows at that distance) and the minimum `name` among them. Unmatched texts are
    omitted.

    Two distinct texts are one edit apart if and only if they become equal after deleting a
    character from one, or from both at the same position. Each such pair matches on exactly one
    deletion variant, so the known names are pre-aggregated per variant and the join never
    enumerates pairs of texts.
    """
    aggs = [F.sum("candidates").alias("candidates"), F.min("name").alias("name")]
    known_variants = (
        _generate_deletion_variants(
            known_names.withColumn("candidates", lit(1)).groupBy("text").agg(*aggs)
        )
        # Distinct texts rarely share a variant, so use one shuffle for the aggregation and join.
        .repartition(*_HASH_COLUMNS)
        .groupBy(
            *_HASH_COLUMNS,
            col("gap").alias("known_gap"),
            col("counts").alias("known_counts"),
        )
        .agg(*aggs)
    )
    deletion_pos = col("gap")
    known_deletion_pos = col("known_gap")
    is_exact_or_substitution = deletion_pos == known_deletion_pos
    is_insertion = (known_deletion_pos == 0) & col("counts")
    is_deletion = (deletion_pos == 0) & col("known_counts")
    return (
        _generate_deletion_variants(texts.select("text").distinct())
        # Force a sort-merge join: Spark's size estimate ignores the exploded variants, so it would
        # choose a broadcast.
        .join(known_variants.hint("merge"), _HASH_COLUMNS)
        .filter(is_exact_or_substitution | is_insertion | is_deletion)
        .groupBy(
            "text",
            (deletion_pos + known_deletion_pos > 0).cast("int").alias("distance"),
        )
        .agg(*aggs)
        .groupBy("text")
        .agg(F.min(struct("distance", "candidates", "name")).alias("nearest"))
        .select("text", "nearest.*")
    )


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Explode each row into its original text (`gap` 0) and one variant per deleted position.

    Variants are stored as 128-bit hashes to keep rows small for long names. Deleting any character
    in a run of identical characters gives the same variant, so `counts` flags only the first, to
    avoid double-counting an insertion.
    """
    text = col("text")
    pos = col("gap")
    one = lit(1)
    variant = concat(
        text.substr(one, pos - 1), text.substr(pos + 1, octet_length(text))
    )
    starts_run = (pos == 1) | (text.substr(pos, one) != text.substr(pos - 1, one))
    return df.withColumn("gap", explode(sequence(lit(0), length(text)))).withColumns(
        {
            **{name: xxhash64(lit(name), variant) for name in _HASH_COLUMNS},
            "counts": (pos > 0) & starts_run,
        }
    )
