import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import files
from tallyhouse.llm.colocation import bucketed_by_task
from tests.comparing import assert_rows, get_executed_plan


@pytest.mark.parametrize("splits, buckets", [(3, 3), (12, 12), (32, 16)])
def test_bucketed_join_shuffles_only_facts_and_balances_partitions(
    spark, nothing_is_small, configure, splits, buckets
):
    configure("spark.sql.sources.bucketing.maxBuckets", "16")
    with bucketed_by_task(spark.range(192, numPartitions=splits)) as bucketed:
        facts = bucketed.rows.filter("id % 2 = 0").selectExpr(
            "row_id", "-id AS negated"
        )
        joined = bucketed.join(facts)
        assert len(bucketed.rows.inputFiles()) == splits
        assert get_executed_plan(joined).count("Exchange") == 1
        assert joined.rdd.getNumPartitions() == buckets
        assert_rows(joined.select("id", "negated"), [(n, -n) for n in range(0, 192, 2)])
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert_rows(
            partition_sizes,
            [(partition_id, 96 // buckets) for partition_id in range(buckets)],
        )


def test_cleans_up_table_files_and_config_on_failure(spark):
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    initial_state = spark.catalog.listTables(), spark.conf.get(config_key)
    with pytest.raises(KeyError), bucketed_by_task(spark.range(5)) as bucketed:
        written_files = bucketed.rows.inputFiles()
        raise KeyError
    assert (spark.catalog.listTables(), spark.conf.get(config_key)) == initial_state
    assert written_files and not any(
        files.exists(spark, path) for path in written_files
    )
