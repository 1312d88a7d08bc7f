"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that lasts until the application ends."""
    return files.make_temp_dir(spark, get_shared_dir(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This truncates lineage, lets several consumers reuse one computation, survives executor loss,
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "pinned")
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return aggregate metrics observed during the same write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
