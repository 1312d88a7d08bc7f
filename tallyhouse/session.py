"""SparkSession creation, configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results: jobs produce the same rows in any session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Use RocksDB for streaming state because the hashes of distinct payloads outgrow the heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **_STATE_DEFAULTS}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_if_absent(spark, _DEFAULTS)
    return spark


def _set_if_absent(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def with_shuffle_partitions(spark: SparkSession, width: int) -> SparkSession:
    """Clone the session with `width` shuffle partitions, leaving the original unchanged."""
    cloned_session = _clone_session(spark)
    cloned_session.conf.set(_SHUFFLE_PARTITIONS_KEY, width)
    return cloned_session


def with_large_state_config(spark: SparkSession, arrow_batch_size: int) -> SparkSession:
    """Clone the session with Arrow batches of about `arrow_batch_size` rows.

    Streaming state is stored in RocksDB unless another state store provider is configured.
    """
    cloned_session = _clone_session(spark)
    cloned_session.conf.set(_ARROW_BATCH_SIZE_KEY, arrow_batch_size)
    _set_if_absent(cloned_session, _STATE_DEFAULTS)
    return cloned_session


def _clone_session(spark: SparkSession) -> SparkSession:
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
