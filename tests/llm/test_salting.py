import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.llm.salting import join_salted
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("copies", [0, 1, 200])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how, copies):
    left_keys = ["one partner", "two partners", "no partner", None] * copies + [
        "rare"
    ] * bool(copies)
    left_df = make_df(
        spark, "id long, key string", [(n // 8, key) for n, key in enumerate(left_keys)]
    )
    right_keys = ["one partner", "two partners", "two partners", "rare", "unused", None]
    right_df = make_df(spark, "value long, key string", list(enumerate(right_keys)))
    expected = [tuple(row) for row in left_df.join(right_df, "key", how).collect()]
    assert_rows(join_salted(left_df, right_df, ["key"], ["id"], how), expected)


@pytest.mark.parametrize("tasks", [24, 96])
def test_salted_join_spreads_hot_key_across_shuffle_partitions(
    spark, configure, nothing_is_small, tasks
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(tasks))
    num_rows, id_col = 60_000, col("id")
    skewed_df = spark.range(num_rows).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col)
    )
    joined_df = join_salted(
        skewed_df, spark.range(num_rows).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < 2.5 * num_rows / tasks
