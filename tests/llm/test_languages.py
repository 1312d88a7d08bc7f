import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.languages.automata import SuffixAutomaton, split_into_chunks
from tallyhouse.llm.languages.identification import train_language_model
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import make_df, write_parquet
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    generate_text,
    read_sorted_rows,
)

# Synthetic languages. The first two share the same alphabet.
SYLLABLES = {
    "open": "ka ri mo su te na".split(),
    "closed": "akt irs omm usk ent ann".split(),
    "greek": "κα ρι μο συ τε να".split(),
}


def brute_force_phrases(reference, text):
    phrases = 0
    while text:
        match_length = max(
            size for size in range(len(reference) + 1) if text[:size] in reference
        )
        phrases, text = phrases + 1, text[max(match_length, 1) :]
    return phrases


def make_labelled_rows(rows_per_lang):
    langs = list(SYLLABLES) * rows_per_lang
    return [
        document(n, generate_text(n, 60, SYLLABLES[lang]), lang=lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        document(None, None),
        document(None, "123"),
        document(None, "words", lang=None),
    ]
    return train_language_model(
        make_df(spark, DOCUMENTS, make_labelled_rows(20) + invalid_rows)
    )


@given(
    st.text("abc", min_size=1, max_size=80), st.text("abcd", min_size=1, max_size=80)
)
def test_automaton_finds_longest_matches(reference, text):
    phrases = SuffixAutomaton.of(reference.encode()).count_phrases(
        *split_into_chunks([text.encode()])
    )
    assert phrases.tolist() == [brute_force_phrases(reference, text)]


@pytest.mark.parametrize(
    "reference", ["a" * 7, "abc" * 50, generate_text("reference", 150)]
)
def test_matches_cross_chunk_boundaries_but_not_text_boundaries(reference):
    texts = [
        reference,
        reference * 3,
        "a" * 256,
        "a" * 2000,
        "",
        "abc" * 700,
        generate_text("other", 400),
    ]
    reference, texts = reference.encode(), [text.encode() for text in texts]
    phrases = SuffixAutomaton.of(reference).count_phrases(*split_into_chunks(texts))
    assert phrases.tolist() == [brute_force_phrases(reference, text) for text in texts]


def test_predicts_language_of_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 30
    texts = [
        generate_text(("unseen", n), 3, SYLLABLES[lang]).upper()
        for n, lang in enumerate(langs)
    ]
    predictions_df = model.predict(documents(spark, texts))
    assert collect_by_doc_id(predictions_df, "lang_pred") == langs
    assert all(0.5 < score <= 1 for score in collect_by_doc_id(predictions_df, "score"))


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = f"{generate_text(0, 40_000, SYLLABLES['open'])} {generate_text(1, 60_000, SYLLABLES['closed'])}"
    assert collect_by_doc_id(model.predict(documents(spark, [text])), "lang_pred") == [
        "closed"
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = model.predict(
        documents(spark, [None, "", " 12, 3! 😀", "́", "字"])
    )
    assert collect_by_doc_id(predictions_df, "lang_pred")[:4] == ["und"] * 4
    assert collect_by_doc_id(predictions_df, "score")[:4] == [0] * 4
    assert collect_by_doc_id(predictions_df, "lang_pred")[4] in SYLLABLES


def test_breaks_ties_alphabetically_by_language(spark):
    rows = [
        document(n, "the same words", lang=lang) for n, lang in enumerate(["zz", "aa"])
    ]
    docs = make_df(spark, DOCUMENTS, rows)
    predictions_df = (
        train_language_model(docs).predict(docs).select("lang_pred", "score")
    )
    assert predictions_df.collect() == [("aa", 0.5)] * 2


def test_training_enforces_reference_size_and_language_limits(spark):
    docs = make_df(spark, DOCUMENTS, make_labelled_rows(100))
    automata = train_language_model(docs, reference_bytes=4000).automata
    assert {
        lang: automaton.length for lang, automaton in automata.items()
    } == dict.fromkeys(SYLLABLES, 4000)
    with pytest.raises(ValueError):
        train_language_model(docs, max_languages=2)


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    rows = make_labelled_rows(20)
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows]
    masked_rows = [
        {**row, "lang": "secret"} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS, masked_rows)
    predictions_df = queries.predicted_languages(spark, folder)
    assert collect_by_doc_id(predictions_df, "held_out") == held_out
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        row["lang"] for row in rows
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sorted_rows(sample_dir, DOCUMENTS)
    }
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == true_langs[row.doc_id] for row in held_out
    ) > 0.98 * len(held_out)
