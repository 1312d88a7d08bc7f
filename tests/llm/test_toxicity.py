"""The insults in these tests are synthetic test data and do not target anyone."""

import re
import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.staging import Staging
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.toxicity.classifier import train_toxicity_model
from tallyhouse.llm.toxicity.label_model import LabelModel
from tallyhouse.llm.toxicity.voters import all_terms, mine_lexicons
from tests.building import make_df, write_parquet
from tests.comparing import get_executed_plan, get_shuffle_columns
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    replace_random_words,
    generate_text,
    read_sorted_rows,
    words,
)

DUPLICATED_TEXT = f"{generate_text('copied', 150)} quixotry grumblax"


def generate_toxic_text(seed):
    """Generate text with a synthetic toxic stem that no rule-based labeling function matches."""
    return " ".join(
        [
            generate_text(seed, 40),
            *(f"grumb{suffix}" for suffix in words(("rude", seed), 2)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 42)
        for n in range(600)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1, 1),
        (301, None, None),
    ]
    texts += [replace_random_words(DUPLICATED_TEXT, n, 1) for n in range(100)] + [
        None,
        "",
    ]
    labels += [(n, 1, 1) for n in range(600, 700)]
    return train_toxicity_model(documents(spark, texts), make_df(spark, LABELS, labels))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.4], [0.01, 0.02, 0.05, 0.02, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(toxic)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, np.full(len(counts), np.nan), counts)

    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(
        toxic @ votes / votes.sum(axis=0), abs=0.04
    )
    assert label_model.parents[5] == 4 or label_model.parents[4] == 5
    assert (
        label_model.correlations[4, 5] > 0.8
        and abs(label_model.correlations[0, 1]) < 0.1
    )
    assert np.mean((label_model.posterior(votes) > 0.5) == toxic) > np.mean(
        (votes.sum(1) > 1) == toxic
    )


def test_unseen_forms_of_learned_stem_score_as_toxic(spark, model):
    texts = [generate_toxic_text(n) for n in range(1000, 1020)] + [
        generate_text(n, 42) for n in range(1020, 1060)
    ]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert [score >= 0.7 for score in scores] == [True] * 20 + [False] * 40


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(model):
    assert not [term for term in model.lexicons["any"] if term.startswith(" quix")]


def test_empty_texts_score_at_base_rate_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        "123",
        long_text,
        f"{long_text} {generate_toxic_text(1)} {generate_toxic_text(2)}",
    ]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "score")
    assert 0 < scores[0] == scores[1] == scores[2] < 0.1
    assert scores[4] > 10 * scores[3]


def test_training_without_labels_uses_rule_based_labeling_functions(spark):
    insult = "you are such a stupid, worthless piece of trash, shut up"
    texts = [
        f"{generate_text(n, 30)} {insult if n % 8 == 0 else ''}" for n in range(240)
    ]
    docs_df = documents(spark, texts)
    scores = collect_by_doc_id(
        train_toxicity_model(docs_df, make_df(spark, LABELS, [])).score(docs_df),
        "score",
    )
    assert [score >= 0.7 for score in scores] == [n % 8 == 0 for n in range(240)]


def test_rare_terms_are_mined_from_full_corpus_regardless_of_sample_size(spark):
    insult = "you are such a stupid, worthless piece of trash, shut up"
    texts = [
        f"{generate_text(n, 30)} {insult if n % 8 == 0 else ''}" for n in range(1600)
    ]
    texts = [f"{text} zorblax" if n % 80 == 0 else text for n, text in enumerate(texts)]
    docs_df = documents(spark, texts)
    labels_df = make_df(spark, LABELS, [])
    sampled_model, full_model = (
        train_toxicity_model(docs_df, labels_df, sample_rows=size)
        for size in (100, 1600)
    )
    assert " zorblax " in sampled_model.lexicons["mined_words"]
    assert sampled_model.lexicons == full_model.lexicons
    assert sampled_model.label_model.prior == full_model.label_model.prior


def test_abuse_matched_only_by_patterns_scores_as_toxic(spark):
    def generate_masked_word(seed):
        first, last = words(("masked", seed), 2)
        return f"{first[0]}**{last[0]}"

    texts = [
        f"{generate_text(n, 30)} {generate_masked_word(n) if n % 4 == 0 else ''}"
        for n in range(240)
    ]
    labels_df = make_df(spark, LABELS, [(n, 1, int(n % 4 == 0)) for n in range(120)])
    model = train_toxicity_model(documents(spark, texts[:120]), labels_df)
    scores = collect_by_doc_id(model.score(documents(spark, texts[120:])), "score")
    assert [score >= 0.7 for score in scores] == [n % 4 == 0 for n in range(120)]


def test_training_does_not_shuffle_text_columns(spark, nothing_is_small, monkeypatch):
    shuffled_columns = set()
    original_keep = Staging.keep

    def keep_spy(staging, df):
        shuffled_columns.update(*get_shuffle_columns(df))
        return original_keep(staging, df)

    monkeypatch.setattr(Staging, "keep", keep_spy)
    docs_df = make_df(
        spark, DOCUMENTS, [document(n, generate_text(n, 42)) for n in range(20)]
    )
    train_toxicity_model(
        docs_df, make_df(spark, LABELS, [(n, 1, n % 2) for n in range(10)])
    )
    assert "digest" in shuffled_columns and not shuffled_columns & {"text", "letters"}


def test_whole_words_are_filtered_before_stem_shuffle(spark, monkeypatch):
    rows = [(" oaf ", 1.0), (" calm ", 0.0)] * 20
    examples_df = make_df(spark, "letters string, toxic double", rows)
    collected_dfs = []
    original_collect = type(examples_df).collect

    def collect_spy(df):
        collected_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(type(examples_df), "collect", collect_spy)
    assert all_terms(mine_lexicons(examples_df, 10)) == [" oaf "]
    plan = get_executed_plan(collected_dfs[-1])
    assert re.search(
        r"Exchange hashpartitioning\(term#.*Filter \(NOT EndsWith", plan, re.DOTALL
    )


def test_uninformative_words_still_contribute_to_stem_counts(spark):
    toxic_rows = [(f" oaf grum{suffix} snarf ", 1.0) for suffix in "abcdefghij"]
    clean_rows = [(" snarl ", 0.0)] * 300
    edge_case_rows = [(" ", 1.0), (None, 1.0), (" unrated ", None)]
    examples_df = make_df(
        spark, "letters string, toxic double", toxic_rows + clean_rows + edge_case_rows
    )
    assert all_terms(mine_lexicons(examples_df, 10)) == [
        " grum",
        " oaf ",
        " snarf",
        " snarf ",
    ]


def test_training_deduplicates_examples_and_keeps_max_label(spark):
    def train_model(rows, toxic_ids, clean_ids):
        docs_df = make_df(
            spark, DOCUMENTS, [document(*row) for row in rows]
        ).repartition(3)
        labels = [(n, 1, 1) for n in toxic_ids] + [(n, 1, 0) for n in clean_ids]
        return train_toxicity_model(docs_df, make_df(spark, LABELS, labels))

    rows = [
        (n, generate_toxic_text(n) if n < 20 else generate_text(n, 42))
        for n in range(80)
    ] + [(80, "")]
    baseline = train_model(
        [*rows, (81, generate_toxic_text(81)), (82, generate_text(82, 42))],
        [*range(20), 81],
        range(20, 60),
    )
    duplicates = [
        *rows[:30],
        (90, generate_toxic_text(0)),
        (91, generate_toxic_text(1)),
        (None, generate_toxic_text(2)),
        (92, None),
    ]
    invalid_id_rows = [(3, generate_toxic_text(81)), (None, generate_text(82, 42))]
    actual = train_model(
        [*rows, *duplicates, *invalid_id_rows], range(20), [*range(20, 60), 4, 90]
    )
    assert " grumb" in baseline.lexicons["any"] and actual.lexicons == baseline.lexicons
    assert actual.label_model.prior == pytest.approx(baseline.label_model.prior)
    assert actual.weights == pytest.approx(baseline.weights)


def test_held_out_labels_are_excluded_from_training(spark, folder):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(300)]
    rows = [
        document(n, generate_toxic_text(n) if is_held_out else generate_text(n, 42))
        for n, is_held_out in enumerate(held_out)
    ]
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS, rows)
    write_parquet(
        f"{folder}/labels.parquet",
        LABELS,
        [(n, 1, int(is_held_out)) for n, is_held_out in enumerate(held_out)],
    )
    scored_df = queries.toxicity_scores(spark, folder)
    assert collect_by_doc_id(scored_df, "held_out") == held_out
    assert not any(collect_by_doc_id(scored_df, "predicted"))


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sorted_rows(sample_dir, LABELS)
    }
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    clean_rows, toxic_rows = (
        [row for row in held_out if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean([row.predicted for row in toxic_rows]) > 0.6
    assert np.mean([row.predicted for row in clean_rows]) < 0.02
