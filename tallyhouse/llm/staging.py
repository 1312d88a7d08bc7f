"""Stage the intermediate results of long-running operators in the cluster's shared directory."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse import files
from tallyhouse.workspace import get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """Stages data as Parquet to truncate lineage, get true size stats and survive executor loss."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in itertools.count())

    def keep(self, df: DataFrame) -> DataFrame:
        path = next(self._paths)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Like `keep`, but also return a count or sum observed during the write (0 if empty)."""
        observation = Observation()
        staged_df = self.keep(df.observe(observation, metric.alias("value")))
        return staged_df, observation.get.get("value") or 0


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Staging]:
    """Yield a `Staging` whose tables are deleted on exit; `materialize` results needed afterwards.

    Within the block, Spark deletes a query's shuffle files as soon as it finishes instead of
    waiting for garbage collection, so only one step's shuffle data is on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with files.temporary_folder(spark, get_shared_dir(spark), "staging") as folder:
            yield Staging(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
