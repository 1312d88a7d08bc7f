import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tallyhouse.operators.constraints import ConstraintError, Constraints
from tallyhouse.operators.distribution import compute_skew
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.near_matches import match_within_one_edit
from tallyhouse.operators.outliers import find_z_score_outliers
from tallyhouse.operators.overlap import compute_pairwise_overlap
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.operators.sizing import fits_broadcast, repartition_for_parallelism
from tallyhouse.workspace import materialize
from tests.building import make_df
from tests.comparing import assert_rows, get_executed_plan, collect_tuples


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and about a tenth a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 1000 END AS key"
    return spark.range(9000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_join_matches_native_join(spark, facts, nothing_is_small, how):
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    assert_rows(
        join_lookup(facts, lookup_df, ["key"], how),
        collect_tuples(facts.join(lookup_df, "key", how)),
    )


def test_shuffle_lookup_join_avoids_hot_key_skew(
    spark, facts, nothing_is_small, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = join_lookup(facts, spark.range(800).toDF("key"), ["key"], "left")
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert (
        max(
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1500
    )


def test_only_small_tables_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_repartitions_only_when_scan_parallelism_is_low(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    single_file_df = materialize(
        spark.range(300_000, numPartitions=1).select(xxhash64("id").alias("noise"))
    )
    assert (repartition_for_parallelism(single_file_df) is not single_file_df) == (
        cores >= 4
    )
    configure("spark.sql.files.maxPartitionBytes", str(2**20 // cores))
    assert repartition_for_parallelism(single_file_df) is single_file_df


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_fuzzy_matching_agrees_with_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé😀", repeat=length)
    ]
    candidates = [
        (text, f"name {n}")
        for n, text in enumerate(random.Random(4).choices(texts, k=25))
    ]
    expected = []
    for text in texts:
        distances = [
            (edit_distance(text, candidate), name) for candidate, name in candidates
        ]
        min_distance, name = min(distances)
        if min_distance <= 1:
            expected.append(
                (text, min_distance, sum(d == min_distance for d, _ in distances), name)
            )
    matches_df = match_within_one_edit(
        make_df(spark, "text string", zip(texts * 2)),
        make_df(spark, "text string, name string", candidates),
    )
    assert_rows(matches_df, expected)


@pytest.mark.parametrize("tile_size", [3, 256])
def test_pairwise_overlap_agrees_with_brute_force(spark, tile_size):
    rng = random.Random(5)
    scores = {
        f"owner {n}": {
            item: float(rng.randrange(3)) for item in [0, *rng.sample(range(30), 4)]
        }
        for n in range(14)
    }
    expected = []
    for (a, scores_a), (b, scores_b) in combinations(sorted(scores.items()), 2):
        shared = scores_a.keys() & scores_b.keys()
        wins = sum(scores_a[i] > scores_b[i] for i in shared), sum(
            scores_b[i] > scores_a[i] for i in shared
        )
        expected.append(
            (a, b, len(shared), len(shared) / len(scores_a | scores_b), *wins)
        )
    rows = [
        (owner, *entry)
        for owner, item_scores in scores.items()
        for entry in item_scores.items()
    ]
    scores_df = make_df(
        spark, "owner string, item int, score double", [*rows, ("loner", 99, 1.0)]
    )
    assert_rows(compute_pairwise_overlap(scores_df, tile_size), expected)


@pytest.mark.parametrize("base", [0, 10**13 + 1])
def test_value_at_z_score_threshold_is_not_an_outlier(spark, base):
    # A single value that differs from nine identical values has a z-score of exactly 3.
    delta = 10**9 + 7
    groups = {
        "on the limit": [0] * 9 + [delta],
        "just inside": [0] * 8 + [1, delta],
        "just beyond": [0] * 18 + [delta, delta + 1],
        "constant": [5] * 4,
    }
    df = make_df(
        spark, "name string, x long", [(g, base + x) for g in groups for x in groups[g]]
    )
    outliers_df = find_z_score_outliers(df, "x", ["name"], 3)
    assert_rows(outliers_df.select("name", "x"), [("just beyond", base + delta + 1)])


def test_reconcile_is_exact_except_for_floats(spark):
    schema = "id int, count long, share double"
    left = [
        (1, 1, 0.5),
        (2, 2**60, 0.5),
        (3, None, math.nan),
        (4, 1, math.inf),
        (5, 1, None),
    ]
    right = [
        (1, 1, 0.5 + 1e-13),
        (2, 2**60 + 1, 0.5 + 1e-11),
        *left[2:4],
        (5, 1, math.nan),
    ]
    result_df = reconcile(
        make_df(spark, schema, [*left, (6, None, None)]),
        make_df(spark, schema, [*right, (7, 1, 1.0)]),
        keys=["id"],
    )
    expected = [
        (1, "same", None),
        (2, "different", "count,share"),
        (3, "same", None),
        (4, "same", None),
        (5, "different", "share"),
        (6, "only_left", None),
        (7, "only_right", None),
    ]
    assert_rows(result_df.drop("left", "right"), expected)


def test_reconcile_distinguishes_missing_rows_from_null_keys_and_values(spark):
    schema = "a int, b int, note string"
    rows_with_nulls = [(None, 1, "x"), (1, None, None), (2, 2, None)]
    left_df = make_df(spark, schema, [*rows_with_nulls, (3, 3, ""), (3, 3, None)])
    right_df = make_df(spark, schema, [*rows_with_nulls, (3, 3, None)])
    expected = [
        (None, 1, "only_left", None, {"note": "x"}, None),
        (None, 1, "only_right", None, None, {"note": "x"}),
        (1, None, "only_left", None, {"note": None}, None),
        (1, None, "only_right", None, None, {"note": None}),
        (2, 2, "same", None, {"note": None}, {"note": None}),
        (3, 3, "different", "note", {"note": ""}, {"note": None}),
        (3, 3, "same", None, {"note": None}, {"note": None}),
    ]
    assert_rows(reconcile(left_df, right_df, ["a", "b"]), expected)
    empty_df = make_df(spark, schema, [])
    assert_rows(
        reconcile(left_df, empty_df, ["a", "b"]).select("outcome"), [("only_left",)] * 5
    )
    assert_rows(
        reconcile(empty_df, right_df, ["a", "b"]).select("outcome"),
        [("only_right",)] * 4,
    )


def test_constraints_accept_valid_rows_and_report_violations(spark):
    constraints = Constraints(required=["a"], unique={"same_pair": ["a", "b"]})
    constraints.enforce(
        make_df(spark, "a string, b int", [("", 1), ("x", None), ("x", None)])
    )
    with pytest.raises(ConstraintError) as exc_info:
        constraints.enforce(
            make_df(
                spark, "a string, b int", [(None, 1), ("x", 1), ("x", 1), ("x ", 1)]
            )
        )
    assert_rows(
        exc_info.value.violations, [("null_a", None, None, 1), ("same_pair", "x", 1, 2)]
    )


def test_skew_excludes_empty_segments(spark):
    two_keys_df = make_df(spark, "key long", [(1,)] * 10 + [(None,)] * 5)
    assert_rows(compute_skew(two_keys_df, ["key"]), [("key", 10, 5, 2.0, 2)])
    assert_rows(
        compute_skew(two_keys_df.limit(0), ["key"]), [("key", None, None, None, 4)]
    )
