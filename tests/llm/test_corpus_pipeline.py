import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.sources.tables import read_table
from tests.building import make_df, write_parquet
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    replace_random_words,
    generate_text,
    words,
)

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text("passage", 51)
CLEAN_DOCS = [
    document(n, generate_text(n, 120), source="books" if n % 5 == 0 else "web")
    for n in range(200)
]
LOW_QUALITY_DOCS = [document(300 + n, " | ".join(words(n, 60))) for n in range(10)] + [
    document(310, "short")
]
DUPLICATE_DOCS = [
    document(400, CLEAN_DOCS[0]["text"]),
    document(401, replace_random_words(CLEAN_DOCS[1]["text"], 0, 1)),
]
SHARED_PASSAGE_DOCS = [
    document(500 + n, f"{generate_text(500 + n, 90)}{n}{PASSAGE}{n}") for n in range(3)
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, vocabulary_file):
    output_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, 0) for n in range(100)] + [(300 + n, 0, 0) for n in range(5)]
    write_parquet(
        output_dir / "documents.parquet",
        DOCUMENTS,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS,
    )
    write_parquet(output_dir / "labels.parquet", LABELS, labels)
    return str(output_dir)


@pytest.fixture(scope="module")
def after(spark, corpus_dir, tmp_path_factory):
    """Run the stages in order and return their output rows, keyed by stage name and `doc_id`."""
    docs, results = read_table(spark, corpus_dir, DOCUMENTS), {}
    for name, stage in STAGES.items():
        path = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        results[name] = {row.doc_id: row.asDict() for row in docs.collect()}
    return results


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


def test_quality_rules_drop_low_quality_documents(after):
    assert after["quality_rules"] == index_by_doc_id(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )


def test_minhash_dedup_keeps_one_document_per_cluster(after):
    assert after["minhash_near_dedup"] == index_by_doc_id(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS
    )


def test_suffix_array_dedup_removes_shared_passages(after):
    deduplicated = [
        document(row["doc_id"], row["text"].replace(PASSAGE, ""))
        for row in SHARED_PASSAGE_DOCS
    ]
    assert after["suffix_array_dedup"] == index_by_doc_id(CLEAN_DOCS + deduplicated)


def test_suffix_array_dedup_removes_51_short_words_but_keeps_50_longer_words(
    spark, corpus_dir
):
    passage_51_words = " ".join(string.ascii_letters[:51])
    passage_50_words = generate_text("fifty", 50, ["ba", "d"])
    assert len(passage_51_words) == 101 < len(passage_50_words) < 400
    texts = [
        f"{n}{passage}{n}"
        for n, passage in enumerate([passage_51_words] * 2 + [passage_50_words] * 2)
    ]
    deduplicated = STAGES["suffix_array_dedup"](
        spark, documents(spark, texts), corpus_dir
    )
    assert collect_by_doc_id(deduplicated, "text") == ["00", "11", *texts[2:]]


def test_source_mixing_downsamples_largest_source(after):
    mixed = after["source_mixing"]
    before = after["suffix_array_dedup"]
    assert all(row == before[doc_id] for doc_id, row in mixed.items())
    source_counts = Counter(row["source"] for row in mixed.values())
    assert source_counts["books"] == 40
    assert source_counts["books"] / len(mixed) == pytest.approx(
        1.5 * 40 / len(before), abs=0.01
    )


def test_bpe_encodes_remaining_documents(after, library_tokenizer):
    encoded = {
        doc_id: row["token_ids"] for doc_id, row in after["bpe_encoding"].items()
    }
    texts = {doc_id: row["text"] for doc_id, row in after["source_mixing"].items()}
    assert encoded == {
        doc_id: library_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    assert all(row["round_trips"] for row in after["bpe_encoding"].values())


def test_run_returns_final_stage_output(spark, corpus_dir, after):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert index_by_doc_id(row.asDict() for row in rows) == after["bpe_encoding"]


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name):
    assert STAGES[name](spark, make_df(spark, DOCUMENTS, []), corpus_dir).count() == 0


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4]),
        ("minhash_near_dedup", [1, 3, 4]),
        ("suffix_array_dedup", [None, 1, 2, 4]),
        ("source_mixing", [None, 1, 2, 3, 3, 4]),
        ("bpe_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, corpus_dir, name, kept):
    texts = [
        (None, None),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 90))] * 2,
        (4, generate_text(4, 40_000)),
    ]
    docs = make_df(
        spark, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    )
    conflicting_columns = dict.fromkeys(
        ["row", "key", "kept", "repeats", "position", "ids"], lit("extra")
    )
    result = STAGES[name](spark, docs.withColumns(conflicting_columns), corpus_dir)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])
