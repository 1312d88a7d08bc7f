"""Bucketed joins that attach derived columns to wide rows without shuffling the wide side."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from tallyhouse import files
from tallyhouse.functions.segments import segment_for_key
from tallyhouse.llm.expressions import constant
from tallyhouse.workspace import get_shared_dir

# When enabled, Spark ignores a table's bucketing if the join keys include additional columns.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
_CANDIDATE_KEYS_PER_BUCKET = 20


@dataclass(frozen=True)
class BucketedRows:
    """Bucketed `rows` with a unique `row_id`. `bucket` derives the bucket key from that ID."""

    rows: DataFrame
    bucket: Column

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join on `row_id`. Only `other` is shuffled; each task holds one bucket of it."""
        build_side = other.withColumn("bucket", self.bucket).hint("shuffle_hash")
        return self.rows.join(build_side, ["bucket", "row_id"])


@contextmanager
def bucketed_by_task(rows: DataFrame) -> Iterator[BucketedRows]:
    """Stage `rows` in the shared directory until the context exits, adding `row_id` and `bucket`.

    Each task writes its partition as one file and one bucket, which avoids shuffles and key skew.
    Counting the partitions runs any upstream shuffles, so `materialize` an expensive input first.
    """
    spark = rows.sparkSession
    table = f"staged_{uuid.uuid4().hex}"
    num_buckets = min(
        rows.rdd.getNumPartitions() or 1, int(spark.conf.get(_MAX_BUCKETS_CONF))
    )
    bucket = _bucket_key(spark, num_buckets)
    keyed = rows.withColumn("row_id", monotonically_increasing_id()).withColumn(
        "bucket", bucket
    )
    with ExitStack() as cleanup:
        folder = cleanup.enter_context(
            files.temporary_folder(spark, get_shared_dir(spark), "rows")
        )
        cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table}")
        cleanup.callback(
            spark.conf.set,
            _REQUIRE_ALL_CLUSTER_KEYS_CONF,
            spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF),
        )
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, False)
        keyed.write.bucketBy(num_buckets, "bucket").saveAsTable(
            table, "parquet", path=files.qualify_path(spark, folder)
        )
        yield BucketedRows(spark.table(table), bucket)


def _bucket_key(spark: SparkSession, num_buckets: int) -> Column:
    """Map `row_id` to a key that Spark hashes to the bucket assigned to the row's partition.

    Raw partition IDs would collide, overloading some buckets and leaving others empty.
    """
    candidates = spark.range(_CANDIDATE_KEYS_PER_BUCKET * num_buckets, numPartitions=1)
    min_keys = candidates.groupBy(segment_for_key("id", num_buckets)).agg(
        F.min("id").alias("key")
    )
    keys = sorted(row.key for row in min_keys.collect())
    return constant(keys, "array<long>")[shiftright("row_id", _ROW_BITS) % len(keys)]
