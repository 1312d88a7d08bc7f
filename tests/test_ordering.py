import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, spark_partition_id

from tallyhouse.operators import ordering
from tallyhouse.operators.ordering import (
    RangePartitionedWindow,
    row_number,
    sample_for_range_bounds,
)
from tallyhouse.operators.quantiles import compute_exact_quantiles
from tests.building import make_df
from tests.comparing import assert_rows, get_executed_plan, collect_tuples


def build_scan_specs():
    return {
        "before": ordering.lag_value("value"),
        "after": ordering.lead_value("value"),
        "so_far": ordering.running_sum("value"),
        "place": row_number(),
        "total": ordering.group_sum("value"),
        "record": ordering.preceding_max("value"),
    }


def apply_native_windows(df, keys):
    window = Window.partitionBy(*keys).orderBy("label", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        F.sum("value").over(window),
        F.row_number().over(window),
        F.sum("value").over(window.rowsBetween(start, end)),
        F.max("value").over(window.rowsBetween(start, -1)),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a hot key and the null key each cover about a third of the rows."""
    rng = random.Random(2)
    rows = [
        (
            row_id,
            rng.choice(["hot", None, f"cold {rng.randrange(300)}"]),
            rng.choice([None, "", "a", "é", "😀", 'q"\\']),
            rng.choice([None, rng.randrange(-50, 50 + row_id)]),
        )
        for row_id in range(4000)
    ]
    return make_df(spark, "id int, key string, label string, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_windows(skewed, keys):
    result_df = RangePartitionedWindow(
        sample_for_range_bounds(skewed), keys, ["label", "id"]
    ).scan(skewed, **build_scan_specs())
    assert_rows(result_df, collect_tuples(apply_native_windows(skewed, keys)))


@pytest.mark.parametrize("misleading", ["false", "label = 'a'"])
def test_unrepresentative_sample_does_not_affect_results(skewed, misleading):
    df = skewed.filter("label IS DISTINCT FROM 'a' OR id > 3900")
    window = RangePartitionedWindow(skewed.filter(misleading), ["key"], ["label", "id"])
    result_df = window.scan(df, **build_scan_specs())
    assert_rows(result_df, collect_tuples(apply_native_windows(df, ["key"])))


@pytest.mark.parametrize(
    "order", ["id", "CAST(timestamp_micros(id DIV 25) AS TIMESTAMP_NTZ)"]
)
def test_hot_key_is_split_across_partitions(spark, configure, order):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).selectExpr(
        "id", "string(id DIV 20000) AS key", f"{order} AS at"
    )
    result_df = RangePartitionedWindow(
        sample_for_range_bounds(df), ["key"], ["at", "id"]
    ).scan(df, place=row_number())
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(F.count("place"))
    assert max(count for _, count in collect_tuples(partition_counts_df)) < 20_000 / 3


def test_uses_native_window_without_hot_keys(spark):
    df = spark.range(5000).selectExpr("id", "id DIV 5 AS key")
    result_df = RangePartitionedWindow(
        sample_for_range_bounds(df), ["key"], ["id"]
    ).scan(df, place=row_number())
    plan = get_executed_plan(result_df)
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_scan_handles_range_bounds_for_many_shuffle_partitions(spark, configure):
    df = spark.range(60_000).selectExpr("id", "id % 2 AS key")
    configure("spark.sql.shuffle.partitions", "2000")
    window = RangePartitionedWindow(sample_for_range_bounds(df), ["key"], ["id"])
    configure("spark.sql.shuffle.partitions", "8")
    assert (
        window.scan(df, place=row_number()).filter("place = id DIV 2 + 1").count()
        == 60_000
    )


def test_exact_quantiles_match_sort_based_reference(skewed):
    values_by_key = {}
    for _, key, _, value in collect_tuples(skewed):
        values_by_key.setdefault(key, []).extend([] if value is None else [value])
    percentiles = (1, 50, 99, 100)
    expected = [
        (
            key,
            len(xs),
            *[
                sorted(xs)[-(-p * len(xs) // 100) - 1] if xs else None
                for p in percentiles
            ],
        )
        for key, xs in values_by_key.items()
    ]
    assert_rows(
        compute_exact_quantiles(skewed, "value", ["key"], percentiles), expected
    )
