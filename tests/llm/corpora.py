"""Synthetic text, documents and labels for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.tables import table_path
from tests.building import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, num_words, syllables))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    indices = random.Random(str(seed)).sample(range(len(tokens)), num_edits)
    for index, word in zip(indices, words(("edit", seed), num_edits)):
        tokens[index] = word
    return " ".join(tokens)


def document(doc_id: int | None, text: str | None, **other) -> dict:
    defaults = {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
    return {**defaults, "n_chars": len(text or ""), **other}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame from `texts`, with IDs starting at 0."""
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS, rows).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def read_sorted_rows(data_dir: str, table: TableSpec) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return arrow_table.sort_by(table.columns[0]).to_pylist()
