"""Train the toxicity classifier on the label model's posteriors, and score documents.

Ground-truth labels are used to mine lexicons and anchor the label model. That model assigns soft
labels to all other texts, from which a larger vocabulary is mined. A logistic regression is then
fitted to a sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    exp,
    lit,
    octet_length,
    transform,
    when,
)

from tallyhouse.llm.colocation import bucketed_by_task
from tallyhouse.llm.expressions import constant, normalize_letters, text_or_empty
from tallyhouse.llm.rows import pack_rows, unpack_rows, with_struct_fields
from tallyhouse.llm.staging import staging_area
from tallyhouse.llm.toxicity import voters
from tallyhouse.llm.toxicity.examples import select_training_examples, prepare_texts
from tallyhouse.llm.toxicity.label_model import LabelModel

_HIT_THRESHOLDS = (1, 2, 3, 5, 10)
_CHARS_PER_HIT_THRESHOLDS = (3000, 1000, 300)
_NUM_THRESHOLDS = len(_HIT_THRESHOLDS) + len(_CHARS_PER_HIT_THRESHOLDS)
_NUM_ITERATIONS = 400
_L2_PENALTY = 0.3
# A word activates all of its stems at once, so term features need a higher penalty not to overfit.
_TERM_L2_PENALTY = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained feature weights, along with the underlying label model and its voter names."""

    lexicons: Mapping[str, Sequence[str]]
    weights: Sequence[float]
    voters: Sequence[str]
    label_model: LabelModel

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is toxic, based only on its full `text`.

        Texts with no known term or pattern, including null and empty texts, get the base rate.
        Rows are scored independently, so duplicates score the same and empty input stays empty.
        An existing `score` column is overwritten; no other column names are reserved.
        """
        text = text_or_empty()
        packed_df = pack_rows(
            docs_df,
            letters=normalize_letters(text),
            patterns=voters.match_patterns(text),
        )
        weights = constant(list(self.weights), "array<double>")
        log_odds = aggregate(
            "features", lit(0.0), lambda acc, index: acc + weights[index]
        )
        return unpack_rows(
            _with_features(packed_df, self.lexicons), score=_sigmoid(log_odds)
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 20_000,
    max_terms: int = 4000,
) -> ToxicityModel:
    """Train a toxicity model on all documents and a sample of about `sample_rows` labels.

    Votes and words are counted over all documents. Only the final logistic regression is limited
    to the labelled sample plus about as many additional documents.

    `labels_df` provides `toxic` (0 or 1) for some `doc_id`s; other values are ignored. Exact
    duplicates count as one example, which is toxic if any copy is labelled toxic. Near-duplicates
    with the same label also count once. Without labels, only the hand-written voters are used.
    At most `max_terms` words and stems are mined.
    """
    prepared_df = prepare_texts(docs_df, labels_df, sample_rows)
    has_label = col("toxic").isNotNull()
    with staging_area(docs_df.sparkSession) as staging, bucketed_by_task(
        prepared_df
    ) as texts:
        examples_df = select_training_examples(texts.rows, staging)
        labelled_df = texts.join(examples_df.filter(has_label))
        voter_lexicons = voters.CURATED_LEXICONS | voters.mine_lexicons(
            labelled_df, max_terms
        )
        hits = voters.match_lexicons(col("letters"), voter_lexicons)["hits"]
        votes = voters.votes(hits, col("patterns")).cast("array<int>").alias("votes")
        is_sampled = (has_label | col("drawn")).alias("sampled")
        votes_df = staging.keep(
            texts.join(examples_df).select("row_id", "toxic", is_sampled, votes)
        )
        voter_names = [*voter_lexicons, *voters.PATTERNS]
        label_model = _fit_label_model(votes_df, len(voter_names))

        soft_labels_df = votes_df.withColumn(
            "toxic", coalesce("toxic", _posterior(label_model))
        )
        curated_terms = voters.all_terms(voters.CURATED_LEXICONS)
        mined_terms = voters.all_terms(
            voters.mine_lexicons(texts.join(soft_labels_df), max_terms)
        )
        lexicons = {
            "any": curated_terms + mined_terms,
            "written": curated_terms,
            "mined_words": [term for term in mined_terms if term.endswith(" ")],
        }
        sample_df = _with_features(
            texts.join(soft_labels_df.filter(col("sampled"))), lexicons
        )
        weights = _fit_weights(sample_df, _build_l2_penalties(lexicons))
    return ToxicityModel(lexicons, weights.tolist(), voter_names, label_model)


def _fit_label_model(votes_df: DataFrame, num_voters: int) -> LabelModel:
    pattern_counts = sorted(
        votes_df.groupBy("votes", "toxic").count().collect(), key=str
    )
    return LabelModel.fit(
        np.array([row.votes for row in pattern_counts], int).reshape(-1, num_voters),
        np.array([row.toxic for row in pattern_counts], float),
        np.array([row["count"] for row in pattern_counts], float),
    )


def _posterior(model: LabelModel) -> Column:
    evidence = constant(model.evidence().tolist(), "array<array<array<double>>>")
    parents = constant(model.parents.clip(0).tolist(), "array<int>")
    votes = col("votes")
    log_ratios = transform(
        votes, lambda vote, voter: evidence[voter][votes[parents[voter]]][vote]
    )
    return _sigmoid(
        aggregate(log_ratios, lit(model.prior_log_odds()), lambda acc, x: acc + x)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_l2_penalties(lexicons: Mapping[str, Sequence[str]]) -> np.ndarray:
    num_base_features = 1 + len(voters.PATTERNS) + _NUM_THRESHOLDS * len(lexicons)
    return np.repeat(
        [_L2_PENALTY, _TERM_L2_PENALTY],
        [num_base_features, len(voters.all_terms(lexicons))],
    )


def _with_features(df: DataFrame, lexicons: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add `features`, the indices of the active binary features for `letters` and `patterns`.

    Feature 0 is the intercept. It is followed by the pattern matches, the hit count and hit
    density thresholds for each lexicon, and finally the individual terms.
    """
    flags = [
        lit(True),
        *(col("patterns")[index] for index in range(len(voters.PATTERNS))),
    ]
    for index in range(len(lexicons)):
        hits = col("hits")[index]
        flags += [hits >= threshold for threshold in _HIT_THRESHOLDS]
        flags += [
            hits * threshold >= octet_length("letters")
            for threshold in _CHARS_PER_HIT_THRESHOLDS
        ]
    base_features = array_compact(
        array(*[when(flag, i) for i, flag in enumerate(flags)])
    )
    term_features = transform("terms", lambda term: term + len(flags))
    matched_df = with_struct_fields(df, voters.match_lexicons(col("letters"), lexicons))
    return matched_df.withColumn("features", concat(base_features, term_features))


def _fit_weights(examples_df: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression to the soft labels in `toxic` using AdaGrad.

    Examples are first aggregated by feature set, since most of them share the same features.
    """
    groups = (
        examples_df.groupBy("features")
        .agg(count("*"), F.round(F.sum("toxic"), 6))
        .collect()
    )
    groups.sort()
    features = np.array([feature for group in groups for feature in group[0]], int)
    group_ids = np.repeat(np.arange(len(groups)), [len(group[0]) for group in groups])
    counts, label_sums = (
        np.array([group[1:] for group in groups], float).reshape(-1, 2).T
    )
    weights = np.zeros_like(penalties)
    squared_grad_sum = np.ones_like(penalties)
    for _ in range(_NUM_ITERATIONS):
        errors = (
            counts / (1 + np.exp(-np.bincount(group_ids, weights[features]).clip(-50)))
            - label_sums
        )
        gradient = (
            np.bincount(features, errors[group_ids], len(weights)) + penalties * weights
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return weights
