"""Size estimation, repartitioning and sampling based on data and cluster size."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_REPARTITION_BYTES = 2**20


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame, size: int | None = None) -> bool:
    """Check if `size` in bytes (default: Spark's estimate) is within the broadcast threshold."""
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return (estimate_size_in_bytes(rows) if size is None else size) <= threshold


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    A few highly compressed files can hold many rows yet produce only a few tasks. Streams and
    inputs with enough files or bytes are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_bytes = cores // 2 * _get_sql_conf(rows).filesMaxPartitionBytes()
    if (
        _MIN_REPARTITION_BYTES < estimate_size_in_bytes(rows) < max_bytes
        and len(rows.inputFiles()) < cores // 2
    ):
        return rows.repartition(cores)
    return rows


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """Sample about `size` rows (or all, if there are fewer) for partition planning."""
    return rows.sample(size / max(rows.count(), size), seed=0)
