import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from tallyhouse.llm import queries
from tallyhouse.llm.sharding.matrix import communication_matrix, sample_hypergeometric
from tallyhouse.llm.sharding.shuffle import assign_shards, write_shards
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import write_parquet
from tests.comparing import assert_rows, collect_tuples
from tests.llm.corpora import document


def get_expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def chi_square(observed, expected):
    return ((np.asarray(observed) - expected) ** 2 / expected).sum()


@pytest.mark.parametrize(
    "total, marked, taken", [(20, 7, 12), (10, 9, 9), (5000, 2000, 1000)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, taken):
    params = [lit(value).cast("long") for value in (total, marked, taken)]
    samples_df = spark.range(4000).select(
        sample_hypergeometric(*params, col("id")).alias("drawn")
    )
    observed = Counter(row.drawn for row in samples_df.collect())
    combinations = [
        math.comb(marked, n) * math.comb(total - marked, taken - n)
        for n in range(taken + 1)
    ]
    assert all(combinations[drawn] for drawn in observed)
    cdf_errors = np.cumsum(
        [
            observed[n] / 4000 - combinations[n] / math.comb(total, taken)
            for n in range(taken + 1)
        ]
    )
    assert abs(cdf_errors).max() < 0.03


def test_communication_matrix_preserves_totals_and_has_expected_variance(spark):
    sent = [0, 5000, *[500] * 30]
    received = [8000, 0, *[2000] * 6]
    rows = sorted(collect_tuples(communication_matrix(spark, sent, received, seed=0)))
    matrix = np.diff([bounds for _, bounds in rows])
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        sent,
        received,
    )
    expected = np.outer(sent, received) / sum(sent)
    assert 130 < chi_square(matrix[expected > 0], expected[expected > 0]) < 240


@pytest.mark.parametrize("rows, shards", [(1, 1), (3, 8), (1001, 3), (5003, 8)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows, shards):
    input_df = spark.range(rows).select((col("id") % 700).alias("n"))
    assignments = assign_shards(input_df, shards).collect()
    assert sorted(
        (row.shard, row.slot) for row in assignments
    ) == get_expected_shard_positions(rows, shards)
    assert Counter(row.n for row in assignments) == Counter(
        n % 700 for n in range(rows)
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark, nothing_is_small):
    assignments = sorted(collect_tuples(assign_shards(spark.range(8000), 8)))
    bin_counts = Counter(
        (row_id // 1000, shard, slot // 250) for row_id, shard, slot in assignments
    )
    assert (
        len(bin_counts) == 256
        and 160 < chi_square(list(bin_counts.values()), 8000 / 256) < 280
    )
    assert assignments == sorted(
        collect_tuples(assign_shards(spark.range(8000).repartition(5), 8))
    )
    assert assignments != sorted(
        collect_tuples(assign_shards(spark.range(8000), 8, seed=1))
    )


def test_written_shards_are_in_slot_order(spark, folder):
    write_shards(spark.range(100), f"{folder}/shards", 3)
    for shard, size in enumerate([34, 33, 33]):
        files = sorted(Path(folder).glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), 0)


def test_report_includes_size_and_checksum_per_document(spark, folder):
    rows = [document(1, None), document(2, "123456789"), document(3, "é")]
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS, rows)
    report_df = queries.shuffled_shards(spark, folder)
    assert_rows(
        report_df.drop("shard"),
        [
            (1, 1, 0, "rows", 0, None),
            (2, 10, 0xCBF43926, "rows", 0, None),
            (3, 3, 0x0E048D3E, "rows", 0, None),
        ],
    )


def test_report_is_computed_from_shuffle_output(spark, folder, monkeypatch):
    def assign_shards_with_suffix(df, shards):
        return assign_shards(df, shards).withColumn("text", concat("text", lit("6789")))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_suffix)
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS, [document(1, "12345")])
    report_df = queries.shuffled_shards(spark, folder)
    assert_rows(report_df.select("size", "text_crc32"), [(10, 0xCBF43926)])
