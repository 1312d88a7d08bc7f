"""Build a reference text per language and classify documents by cross-parsing against each.

Following Ziv and Merhav, a text that parses into c longest matches against a reference of m bytes
has a cross-entropy of about c * log(m). The predicted language is the one with the lowest phrase
count after this normalization for reference length.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    when,
)

from tallyhouse.llm.batches import sliced_udf
from tallyhouse.llm.expressions import constant, normalize_letters, uniform
from tallyhouse.llm.languages.automata import SuffixAutomaton, split_into_chunks
from tallyhouse.llm.rows import with_struct_fields

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,56}"
_OVERSAMPLING = 2
_MAX_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier backed by a suffix automaton of each language's reference text."""

    automata: Mapping[str, SuffixAutomaton]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and its `score` in [0, 1], based only on the full `text`.

        The score is the top softmax probability over the negated, normalized phrase counts. Ties
        are broken by language name. The result is `und` with score 0 if the text is null or has no
        letters, or if the model has no languages. Rows are scored independently, so duplicates get
        the same prediction and empty input yields empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        text = col("text")
        identify_udf = sliced_udf(
            lambda texts: model.value.identify(texts),
            "struct<lang_pred string, score double>",
            _MAX_BATCH_BYTES,
        )
        normalized_text = when(
            text.rlike(_LETTER_PATTERN), normalize_letters(text)
        ).otherwise("")
        return with_struct_fields(docs, identify_udf(normalized_text.cast("binary")))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the language and score of each text preprocessed by `normalize_letters`."""
        chunks, text_ids = split_into_chunks(texts.to_pylist())
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.automata:
            automata = self.automata.values()
            parsed = np.unique(text_ids)
            # A phrase encodes either an offset in the reference or one of 256 literal bytes.
            costs = np.log([automaton.length + 256 for automaton in automata])
            counts = [
                automaton.count_phrases(chunks, text_ids)[parsed]
                for automaton in automata
            ]
            normalized = np.transpose(counts) * (costs / costs.max())
            labels[parsed] = np.array(list(self.automata), object)[
                normalized.argmin(axis=1)
            ]
            scores[parsed] = 1 / np.exp(
                normalized.min(axis=1, keepdims=True) - normalized
            ).sum(1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    labeled_docs: DataFrame, reference_bytes: int = 2**17, max_languages: int = 200
) -> LanguageModel:
    """Train a model on every non-null `lang` with at least one `text` containing a letter.

    Each reference is a sample of at most `reference_bytes` from the language's distinct passages,
    so duplicates and very long texts don't dominate. The model is broadcast and takes less than
    27 * `reference_bytes` per language. Raises `ValueError` if `max_languages` is exceeded.
    """
    passages = labeled_docs.filter(col("lang").isNotNull()).select(
        "lang",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("passage"),
    )
    passages = passages.filter(col("passage").rlike(_LETTER_PATTERN))
    distinct_bytes = approx_count_distinct("passage") * avg(octet_length("passage"))
    sizes = (
        passages.groupBy("lang").agg(distinct_bytes).limit(max_languages + 1).collect()
    )
    if len(sizes) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    fractions = {lang: _OVERSAMPLING * reference_bytes / size for lang, size in sizes}
    rand = uniform(col("passage"))
    sampled = passages.filter(
        rand < constant(fractions, "map<string, double>")[col("lang")]
    ).distinct()
    sampled = sampled.select(
        "lang", rand.alias("lot"), normalize_letters(col("passage")).alias("letters")
    )

    def build_automaton(sample):
        text = "".join(sample.sort_by("lot")["letters"].to_pylist()).replace("  ", " ")
        automaton = SuffixAutomaton.of(text.encode()[:reference_bytes])
        return pa.table(
            {"lang": sample["lang"][:1], "automaton": [pickle.dumps(automaton)]}
        )

    rows = (
        sampled.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, automaton binary")
        .collect()
    )
    return LanguageModel(
        {lang: pickle.loads(automaton) for lang, automaton in sorted(rows)}
    )
