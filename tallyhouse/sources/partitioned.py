"""A Parquet table that overwrites whole partitions, making writes idempotent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.operators.frames import empty_frame

_WRITE_FOLDER_PREFIX = "write_no="
_SUCCESS_MARKER = "_SUCCESS"


class PartitionedTable:
    """Parquet files under `location`, partitioned by one integer or date column of `schema`.

    Each write goes to its own numbered directory and is committed by Spark's `_SUCCESS` marker. A
    partition is read from the latest committed write that contains it, so failed writes have no
    effect and files are never deleted during a read. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, column: str
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._column = column
        self._complete_writes: dict[str, list[str]] = {}

    def create_if_absent(self) -> None:
        files.make_dir(self._spark, self._location)

    def replace_partitions(self, df: DataFrame, also: Iterable[object] = ()) -> None:
        """Overwrite the partitions in `df`, and empty any in `also` that have no rows in `df`."""
        previous_writes = self._writes()
        write_no = (
            int(previous_writes[-1].removeprefix(_WRITE_FOLDER_PREFIX)) + 1
            if previous_writes
            else 1
        )
        write_dir = f"{self._location}/{_WRITE_FOLDER_PREFIX}{write_no:09d}"
        for value in also:
            files.make_dir(self._spark, f"{write_dir}/{self._column}={value}")
        (
            df.to(self._schema)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(write_dir, mode="append", partitionBy=self._column)
        )

    def partitions(self) -> dict[str, str]:
        """Map each stored partition value, as a string, to its current directory."""
        prefix = f"{self._column}="
        return {
            name.removeprefix(prefix): f"{self._location}/{write_dir}/{name}"
            for write_dir in self._writes()
            for name in self._names_if_complete(write_dir)
            if name.startswith(prefix)
        }

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        partition_paths = self.partitions()
        requested_values = (
            partition_paths if partition_values is None else map(str, partition_values)
        )
        paths = [
            partition_paths[value]
            for value in requested_values
            if value in partition_paths
        ]
        if not paths:
            return empty_frame(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._location
        )
        return reader.parquet(*paths).select(*self._schema.fieldNames())

    def _writes(self) -> list[str]:
        names = files.child_names(self._spark, self._location)
        return [name for name in names if name.startswith(_WRITE_FOLDER_PREFIX)]

    def _names_if_complete(self, write_dir: str) -> list[str]:
        if write_dir not in self._complete_writes:
            names = files.child_names(self._spark, f"{self._location}/{write_dir}")
            if _SUCCESS_MARKER not in names:
                return []
            self._complete_writes[write_dir] = names
        return self._complete_writes[write_dir]
