"""Contract tests for all operators: edge-case rows are preserved and no column name is reserved."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse import llm
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.fingerprints import Fingerprinter
from tallyhouse.llm.languages.identification import train_language_model
from tallyhouse.llm.mixing import OTHER_SOURCES, mix
from tallyhouse.llm.near_duplicates.classes import classify
from tallyhouse.llm.pages.extraction import train_page_model
from tallyhouse.llm.quality.measures import with_quality_measures
from tallyhouse.llm.quality.rules import calibrate, apply_quality_rules
from tallyhouse.llm.repeats.removal import find_repeats
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.sharding.shuffle import assign_shards
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.toxicity.classifier import train_toxicity_model
from tests.building import make_df
from tests.comparing import assert_tables_equal, get_executed_plan
from tests.llm.corpora import document, generate_text

ROWS = [
    dict.fromkeys(DOCUMENTS.columns),
    *[document(1, generate_text(1, 90))] * 2,
    document(1, generate_text(2, 90), lang=None),
    document(None, generate_text(2, 90), source=None, n_chars=None),
    document(3, None),
    document(4, ""),
]


def labels(docs):
    return make_df(
        docs.sparkSession, LABELS, [(1, 1, 0), (1, 0, 1), (3, None, None), (None, 1, 1)]
    )


def judged(docs):
    return apply_quality_rules(
        with_quality_measures(docs),
        calibrate(with_quality_measures(docs), labels(docs)),
    )


def encoded(docs):
    return with_struct_fields(
        docs, Tokenizer(docs.sparkSession).round_trip(col("text"))
    )


BUILT_IN_OPERATORS = {
    "quality": judged,
    "mixing": lambda docs: mix(docs, {OTHER_SOURCES: 1}),
    "sharding": lambda docs: assign_shards(docs, 3),
    "fingerprints": Fingerprinter().add_to,
}
OPERATORS = {
    **BUILT_IN_OPERATORS,
    "repeats": find_repeats,
    "near_duplicates": classify,
    "bpe": encoded,
    "languages": lambda docs: train_language_model(docs).predict(docs),
    "toxicity": lambda docs: train_toxicity_model(docs, labels(docs)).score(docs),
    "pages": lambda pages: train_page_model(pages)
    .extract(pages)
    .withColumn("text", col("html")),
}


def table(spark, rows):
    return make_df(spark, DOCUMENTS, rows).withColumn("html", col("text"))


def find_names_in_operator_code():
    """Return the quoted names in the operator source code, which include all internal columns."""
    code = "".join(path.read_text() for path in Path(llm.__file__).parent.rglob("*.py"))
    return set(re.findall(r'"([a-z_]+)"', code)) | {
        "with space",
        "with.dot",
        "with`tick",
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_edge_case_rows_and_column_name_collisions(
    spark, vocabulary_file, name
):
    empty_df = table(spark, [])
    empty_result_df = OPERATORS[name](empty_df)
    assert empty_result_df.count() == 0

    added_cols = set(empty_result_df.columns) - set(empty_df.columns)
    extra_cols = sorted(
        find_names_in_operator_code().union(added_cols).difference(empty_df.columns)
    )
    docs = table(spark, ROWS).withColumns(
        {column: lit(column) for column in extra_cols}
    )
    result_df = OPERATORS[name](docs)
    input_table = docs.toArrow()
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert set(empty_result_df.dtypes) <= set(result_df.dtypes)
    passthrough_cols = [column for column in docs.columns if column not in added_cols]
    assert_tables_equal(
        result_df.toArrow().select(passthrough_cols),
        input_table.select(passthrough_cols),
    )


@pytest.mark.parametrize("name", BUILT_IN_OPERATORS)
def test_plan_has_no_python_udfs_or_cross_joins(spark, name):
    plan = get_executed_plan(
        BUILT_IN_OPERATORS[name](table(spark, ROWS).repartition(2))
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
