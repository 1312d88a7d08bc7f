"""Toxicity labelling functions: curated lexicons, lexicons mined from labelled text, and regexes.

Terms are matched against `normalize_letters` output, so " word " matches a whole word and " stem"
matches a word prefix. Labelling functions may be noisy; the label model estimates their accuracy.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    split,
    transform,
    trim,
)

from tallyhouse.llm.batches import to_list_array, sliced_udf

# Common English abusive terms by category, comma-separated. A trailing * matches any suffix.
_ABUSIVE_TERMS = {
    "stupidity": "brainless, cretin*, dimwit*, dumb, dumbass*, halfwit*, idiot*, imbecil*, moron*,"
    " nitwit*, stupid*",
    "contempt": "clown, clowns, coward*, creep, freak, jerk, jerks, loser, losers, lowlife*,"
    " pathetic*, useless, worthless",
    "disgust": "degenerates, disgusting*, filth*, garbage, repulsive, revolting, scum*, trash,"
    " trashy, vermin, vile",
    "profanity": "arsehole*, asshole*, bastard*, bitch*, bullshit*, crap, crappy, dickhead*, fuck*,"
    " motherfuck*, shit, shitty, wanker*",
    "hostility": "drop dead, go to hell, hate you, hope you die, kill you, kill yourself,"
    " nobody likes you, screw you, shut up",
}
CURATED_LEXICONS = {
    category: [f" {entry} ".removesuffix("* ") for entry in entries.split(", ")]
    for category, entries in _ABUSIVE_TERMS.items()
}
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|just|nothing but|a complete|an utter)\b",
    "dismissal": r"(?i)\b(?:get lost|go away|who asked you|nobody cares)\b",
    "masked_swearing": r"(?i)\b[a-z]{1,2}[*#@$]{2,}[a-z]{1,3}\b",
    "digits_for_letters": r"(?i)\b(?:1d[i1][o0]t|id[i1]0t|m[o0]r0n|stup1d|l0s[e3]r)",
    "shouting": r"\p{Lu}{3} \p{Lu}{3,} \p{Lu}{3}",
    "exclaiming": r"[!?]{3}",
}

_STEM_LENGTHS = range(4, 9)
_NUM_MINED_LEXICONS = 3
_MIN_PRECISION = 0.7
# Minimum log-likelihood ratio. A chance association with toxicity reaches it with a probability
# below exp(-_MIN_EVIDENCE).
_MIN_EVIDENCE = 12.0
_MATCHES_TYPE = pa.struct({"hits": pa.list_(pa.int32()), "terms": pa.list_(pa.int32())})


def mine_lexicons(examples: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Mine lexicons of words and stems that predict toxicity from (letters, toxic) examples.

    `toxic` may be a probability. Each word is counted once per text. Terms are hash-partitioned
    into several lexicons so that the label model can measure agreement between them.
    """
    distinct_words = explode(array_distinct(split(trim("letters"), " ")))
    tokens = examples.select(distinct_words.alias("word"), "toxic").filter(
        col("word") != ""
    )
    base_rate = tokens.agg(avg("toxic")).first()[0]
    if not base_rate or base_rate >= 1:
        return {}
    precision = col("toxic") / col("uses")
    zero = lit(0.0)
    kl_divergence = coalesce(precision * log(precision / base_rate), zero) + coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), zero
    )
    evidence = F.round(col("uses") * kl_divergence, 6)
    is_predictive = (precision > max(_MIN_PRECISION, base_rate)) & (
        evidence >= _MIN_EVIDENCE
    )

    words = tokens.groupBy("word").agg(
        F.count("*").alias("uses"), F.sum("toxic").alias("toxic")
    )
    padded = concat(lit(" "), "word", lit(" "))
    candidates = array(
        padded, *[left(padded, lit(1 + length)) for length in _STEM_LENGTHS]
    )
    terms = words.withColumn("term", explode(array_distinct(candidates)))
    # Whole-word totals are already final, so filter them before the shuffle that aggregates stems.
    terms = terms.filter(~col("term").endswith(" ") | is_predictive).groupBy("term")
    terms = terms.agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    predictive_terms = terms.filter(is_predictive)
    lexicons = defaultdict(list)
    for term, *_ in (
        predictive_terms.orderBy(evidence.desc(), "term").limit(max_terms).collect()
    ):
        kind = "words" if term.endswith(" ") else "stems"
        lexicons[
            f"mined_{kind}_{zlib.crc32(term.encode()) % _NUM_MINED_LEXICONS}"
        ].append(term)
    return dict(sorted(lexicons.items()))


def all_terms(lexicons: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({term for terms in lexicons.values() for term in terms})


def match_lexicons(
    normalized_text: Column, lexicons: Mapping[str, Sequence[str]]
) -> Column:
    """Return a struct of `hits` (matched word count per lexicon) and `terms` (matched term IDs).

    Term IDs are indices into `all_terms`. All terms are matched in a single pass over the text.
    """
    automaton = ahocorasick.Automaton()
    term_sets = [set(terms) for terms in lexicons.values()]
    for term_id, term in enumerate(all_terms(lexicons)):
        lexicon_indices = [
            index for index, terms in enumerate(term_sets) if term in terms
        ]
        automaton.add_word(term, (term_id, len(term), lexicon_indices))
    automaton.make_automaton()
    num_lexicons = len(term_sets)

    def match_text(text: str) -> dict:
        match_offsets = [set() for _ in range(num_lexicons)]
        term_ids = set()
        for end, (term_id, length, lexicon_indices) in automaton.iter(text):
            term_ids.add(term_id)
            for index in lexicon_indices:
                match_offsets[index].add(end - length)
        return {"hits": list(map(len, match_offsets)), "terms": sorted(term_ids)}

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(match_text, texts.to_pylist())), _MATCHES_TYPE)

    return sliced_udf(match_batch, "struct<hits array<int>, terms array<int>>")(
        normalized_text
    )


def match_patterns(text: Column) -> Column:
    """Return one boolean per regex in `PATTERNS`, indicating whether it matches the text.

    The patterns detect features that `normalize_letters` would remove. Arrow's regex engine never
    backtracks, which makes it many times faster here than `rlike`.
    """

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = np.column_stack(
            [pc.match_substring_regex(texts, p) for p in PATTERNS.values()]
        )
        return to_list_array(matches.ravel(), np.arange(len(texts) + 1) * len(PATTERNS))

    return sliced_udf(match_batch, "array<boolean>")(text)


def votes(lexicon_hits: Column, pattern_matches: Column) -> Column:
    """Return one boolean toxicity vote per labelling function: lexicons first, then patterns."""
    return concat(transform(lexicon_hits, lambda count: count > 0), pattern_matches)
