"""Check that approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.equivalent_sql import load_sql
from tallyhouse.operators.sketches import (
    compute_equal_depth_bounds,
    find_frequent_values,
)
from tallyhouse.plans.arrays.spread import approx_array_histogram
from tallyhouse.plans.crm.key_choice import approx_hot_keys
from tallyhouse.plans.crm.table_statistics import approx_column_distincts
from tallyhouse.plans.games.variety import approx_games_per_casino
from tests.building import make_df
from tests.comparing import query_duckdb, collect_tuples


def test_histogram_bounds(spark, data_dir):
    sql = "SELECT x FROM array_values WHERE x IS NOT NULL ORDER BY x"
    values = [x for (x,) in collect_tuples(query_duckdb(data_dir, sql))]
    indices, bounds = zip(
        *sorted(collect_tuples(approx_array_histogram(spark, data_dir)))
    )
    assert indices == tuple(range(101))
    assert (bounds[0], bounds[-1]) == (values[0], values[-1])
    assert list(bounds) == sorted(bounds) and set(bounds) <= set(values)
    for percentile, bound in enumerate(bounds):
        assert bisect_left(values, bound) <= (percentile + 0.1) * len(values) / 100 + 1
        assert bisect_right(values, bound) >= (percentile - 0.1) * len(values) / 100 - 1


def test_all_null_column_has_empty_histogram(spark):
    assert (
        compute_equal_depth_bounds(make_df(spark, "x long", [(None,)]), "x", 4).count()
        == 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (approx_column_distincts, "exact_column_distincts"),
        (approx_games_per_casino, "exact_games_per_casino"),
    ],
)
def test_distinct_counts(spark, data_dir, job, statement):
    exact = {
        row[:-1]: row[-1]
        for row in collect_tuples(query_duckdb(data_dir, load_sql(statement)))
    }
    estimated = {row[:-1]: row[-1] for row in collect_tuples(job(spark, data_dir))}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        (estimated[group] == 0) == (count == 0) for group, count in exact.items()
    )


def test_hot_keys(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(query_duckdb(data_dir, load_sql("exact_key_counts")))
    }
    deal_count = sum(exact.values()) / 3
    estimated = {
        row[:2]: row[2] for row in collect_tuples(approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * deal_count
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * deal_count
        assert abs(estimate - exact[key]) <= 0.005 * deal_count


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "if(id < 2000, -1, if(id % 99 = 0, NULL, if(id % 210 = 1, -2, id)))"
    frequent_df = find_frequent_values(
        spark.range(200_000).selectExpr(f"{key_expr} AS key"), ["key"], 0.01
    )
    assert {value for _, value, _ in collect_tuples(frequent_df)} == {-1, None}
