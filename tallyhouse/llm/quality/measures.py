"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    ngram_hashes,
    split_words,
)
from tallyhouse.llm.rows import with_struct_fields

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_WINDOW_WORDS = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"

BASE_MEASURES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS phrase FROM numbered
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + shift) AS n FROM repeated, range(8) AS shifts(shift)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""


def with_quality_measures(docs: DataFrame) -> DataFrame:
    """Add these counts of the whole `text`, whose words are runs between ASCII white space.

    - `n_words`, and `word_chars`: their code points
    - `n_symbols`: the characters of `#*$%&|<>`
    - `n_dup_lines`: lines with a word that equal an earlier line
    - `n_repeat_words`: words in any eight-word window that the text has twice, by its 64-bit hash
    - `n_stutters`: words that equal the word before
    - `n_capitals`: capital letters
    - `base_failed`: under 20 words, or over 30% of them in repeated windows

    A null or empty text has zero of everything and fails. Each row is measured on its own, so
    repeated rows measure alike and an empty table stays empty. Columns of these names are replaced.
    """
    text = text_or_empty()
    counted = with_struct_fields(
        docs, let(split_words(text), lambda words: _compute_text_counts(text, words))
    )
    words = col("n_words")
    repeated = col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return counted.withColumn("base_failed", failed)


def _compute_text_counts(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stutters = F.filter(words, lambda word, index: word == get(words, index - 1))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": let(
            ngram_hashes(words, _WINDOW_WORDS), _words_in_repeated_windows
        ),
        "n_stutters": size(stutters),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _words_in_repeated_windows(windows: Column) -> Column:
    def with_place(window: Column, place: Column) -> Column:
        return struct(window.alias("window"), place.alias("place"))

    def places_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["place"])

    def covered(places: Column) -> Column:
        def new_words(place: Column, index: Column) -> Column:
            return least(place - get(places, index - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(places, new_words), lit(0), lambda total, n: total + n
        )

    places = let(sort_array(transform(windows, with_place)), places_of_repeats)
    return when(_count_duplicates(windows) == 0, 0).otherwise(let(places, covered))
