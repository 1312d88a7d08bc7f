import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import moments
from tallyhouse.plans.arrays.daily_states import DailyStateTable
from tallyhouse.plans.arrays.statistics import (
    describe_and_verify,
    describe_column,
    describe_groups,
    seeded_integers,
)
from tallyhouse.schemas import ARRAY_VALUES
from tallyhouse.sources.generated import generate_uniform_integers
from tallyhouse.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_rows, collect_tuples

LOWEST, HIGHEST = -(2**63), 2**63 - 1
_random = random.Random(1)
ARRAYS = [
    [1, 2, 3, 4],
    [-5],
    [10**9, 10**9 + 1, 10**9 + 2],
    [HIGHEST] * 9,
    [HIGHEST] * 99 + [HIGHEST - 1],
    [LOWEST, LOWEST + 1, LOWEST + 1],
    [LOWEST, HIGHEST] * 5,
    [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**32, -1],
    *(
        [_random.randrange(-(2**bits), 2**bits) for _ in range(30)]
        for bits in range(1, 64)
    ),
]


def compute_exact_statistics(values):
    mean = Fraction(sum(values), len(values))
    variance = sum((x - mean) ** 2 for x in values) / len(values)
    return (
        len(values),
        sum(values),
        float(mean),
        float(variance),
        min(values),
        max(values),
    )


@pytest.fixture
def elements(spark):
    return make_df(
        spark, "id int, x long", [(i, x) for i, xs in enumerate(ARRAYS) for x in xs]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_statistics_are_correct_across_full_long_range(elements, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    group_stats = collect_tuples(describe_groups(elements, "x", ["id"]))
    assert len(group_stats) == len(ARRAYS)
    for array_id, n, total, mean, variance, minimum, maximum in group_stats:
        expected = compute_exact_statistics(ARRAYS[array_id])
        assert (n, total, minimum, maximum) == expected[:2] + expected[4:]
        assert (mean, variance) == pytest.approx(expected[2:4], rel=1e-15, abs=0)


def test_statistics_are_invariant_to_partitioning_and_merging(elements):
    expected = collect_tuples(describe_column(elements.coalesce(1), "x"))
    assert collect_tuples(describe_column(elements.repartition(13), "x")) == expected
    assert (
        collect_tuples(
            moments.statistics(moments.merge(moments.states(elements, "x", ["id"])))
        )
        == expected
    )
    assert collect_tuples(describe_and_verify(elements, "x", parallelism=5)) == expected


def test_variance_is_shift_invariant(spark):
    values_df = generate_uniform_integers(spark, 1001)
    shifted_dfs = [
        values_df.select((col("x") + shift).alias("x")) for shift in (0, 1, -(10**17))
    ]
    assert len({describe_column(df, "x").first().variance for df in shifted_dfs}) == 1


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_empty_or_all_null_column_raises(spark, rows):
    with pytest.raises(Exception, match="has no values"):
        describe_and_verify(make_df(spark, "x long", rows), "x", 2).count()


def test_rejects_invalid_arguments(spark, elements):
    with pytest.raises(ValueError, match="parallelism"):
        describe_and_verify(elements, "x", 0)
    with pytest.raises(TypeError, match="integers"):
        describe_column(make_df(spark, "x double", [(1.5,)]), "x")


def test_verification_mismatch_raises(elements, monkeypatch):
    original_merge = moments.merge
    monkeypatch.setattr(moments, "merge", lambda df: original_merge(df.unionByName(df)))
    with pytest.raises(Exception, match="disagree on n,total_sum"):
        describe_and_verify(elements, "x", 2).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stored_sum_of_squares_is_exact_or_raises_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    def build_stored_state(values):
        return moments.to_storage_format(
            moments.states(make_df(spark, "x long", zip(values)), "x")
        ).first()

    assert (
        int(build_stored_state([LOWEST, 3 * 10**18 + 1]).sum_squares)
        == LOWEST**2 + (3 * 10**18 + 1) ** 2
    )
    with pytest.raises(Exception, match="38 digits"):
        build_stored_state([LOWEST, HIGHEST])


def test_refresh_overwrites_only_requested_days(spark, folder):
    day1, day2, day3 = (date(2025, 8, day) for day in (1, 2, 3))
    state_table = DailyStateTable(spark, folder)
    initial_rows = [(1, 1, day1, 1), (2, 1, day2, 2), (3, 1, day3, 3)]
    state_table.refresh(make_df(spark, ARRAY_VALUES, initial_rows))
    corrected_df = make_df(spark, ARRAY_VALUES, [(1, 1, day1, 100), (2, 9, day2, 5)])
    state_table.refresh(corrected_df, days=[day2, day3])
    stored_df = state_table.read().select("array_id", "load_date", "maximum")
    assert_rows(stored_df, [(1, day1, 1), (9, day2, 5)])
    state_table.refresh(corrected_df.limit(0), days=[day2])
    assert_rows(state_table.read().select("load_date"), [(day1,)])


def test_seeded_integers_are_uniform_and_independent(spark, sample_dir):
    seq_no, x = np.array(sorted(collect_tuples(seeded_integers(spark, sample_dir)))).T
    n = read_table(spark, sample_dir, ARRAY_VALUES).count()
    assert list(seq_no) == list(range(n))
    assert -100_000 <= x.min() and x.max() < 100_000
    assert np.abs(np.bincount((x + 100_000) // 20_000) - n / 10).max() <= 2 * n**0.5
    assert abs(np.corrcoef(x[1:], x[:-1])[0, 1]) <= 5 / n**0.5


def test_seeded_integers_depend_only_on_seed_and_row_index(spark):
    prefix = collect_tuples(generate_uniform_integers(spark, 50))
    assert collect_tuples(generate_uniform_integers(spark, 999))[:50] == prefix
    assert collect_tuples(generate_uniform_integers(spark, 50, seed=43)) != prefix
