"""A warehouse of hash-distributed tables, stored as bucketed Parquet in the Spark catalog."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyhouse import files
from tallyhouse.functions.segments import DEFAULT_SEGMENTS, segment_for_key
from tallyhouse.operators.profiling import aggregate_column_stats, build_empty_stats
from tallyhouse.schemas import LONG, TEXT, columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.versions import Version, VersionStore

# Up to this many segments, each task writes one file per segment without a shuffle.
_DIRECT_WRITE_SEGMENTS = 16
_VERSION_PROPERTY = "tallyhouse.version"
_STATISTICS_SCHEMA = columns(
    column_name=TEXT, row_count=LONG, null_count=LONG, min_value=TEXT, max_value=TEXT
)
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def validate_identifier(name: str) -> str:
    """Return `name` if it is a safe SQL identifier; otherwise raise `ValueError`."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables under `location`, each hash-distributed into `segments` buckets by one key column.

    Replacements and redistributions are staged alongside the existing data and published
    atomically, so a job can be rerun after failing at any point. All table metadata is stored under
    `location`: any session can discover the tables, and registers them in its catalog under
    `database` on first use. Each write also computes exact table statistics in the same pass and
    publishes them with the data.

    Writes and `scan` scale their task count with the data size. A shuffle-free join runs one task
    per segment, so choose about as many segments as the cluster has cores. If `segments` is
    omitted, existing tables keep their segment count and new tables use `DEFAULT_SEGMENTS`.
    """

    def __init__(self, spark: SparkSession, location: str, segments: int | None = None):
        if segments is not None and segments < 1:
            raise ValueError("a warehouse needs at least one segment")
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._segments = segments
        self.database = (
            f"tallyhouse_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )

    def table_names(self) -> list[str]:
        names = files.child_names(self.spark, self.location)
        return [
            name
            for name in names
            if _IDENTIFIER_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self._versions(name).current() is not None

    def distribution_key(self, name: str) -> str | None:
        return self._current(name).facts["key"]

    def segments(self, name: str) -> int:
        return self._current(name).facts["segments"]

    def scan(self, name: str) -> DataFrame:
        """Read the table's files directly, with input partitions split by size."""
        version = self._current(name)
        return self.spark.read.schema(_schema(version)).parquet(version.folder)

    def table(self, name: str) -> DataFrame:
        """Read the catalog table. Joins and aggregations on its bucket key avoid a shuffle."""
        return self.spark.table(self.catalog_name(name))

    def catalog_name(self, name: str) -> str:
        """Return the table's qualified name, registering its current version if needed."""
        version = self._current(name)
        qualified_name = f"{self.database}.{name}"
        if self._declared_version(qualified_name) != version.name:
            self._declare(qualified_name, version)
        return qualified_name

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that can reference warehouse tables by their unqualified names."""
        self._declare_database()
        for name in self.table_names():
            self.catalog_name(name)
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def create(
        self, name: str, schema: StructType, key: str | None, if_absent: bool = False
    ) -> None:
        """Create an empty table, replacing any existing one unless `if_absent` is set.

        Without a `key`, the table is not bucketed.
        """
        if not (if_absent and self.exists(name)):
            self.publish(name, self._draft(name, schema, key))

    def create_like(self, name: str, source_table: str, key: str | None) -> None:
        """Create an empty table with the schema of `source_table`, distributed by `key`."""
        self.create(name, _schema(self._current(source_table)), key)

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by position.

        If the job fails between writing rows and publishing statistics, `analyze` refreshes them.
        """
        self.publish(name, self._fill(self._current(name), df))

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: str | None,
        schema: StructType | None = None,
    ) -> None:
        """Replace a table with `df`, matching columns by position if `schema` is given."""
        self.publish(name, self.stage(name, df, key, schema))

    def stage(
        self,
        name: str,
        df: DataFrame,
        key: str | None,
        schema: StructType | None = None,
    ) -> Version:
        """Write `df` as a version not yet visible to readers (the first step of `replace`)."""
        return self._fill(self._draft(name, schema or df.schema, key), df)

    def publish(self, name: str, staged_version: Version) -> None:
        """Commit a staged version as the current one (the second step of `replace`)."""
        self._versions(name).publish(staged_version)
        if self.spark.catalog.tableExists(qualified_name := f"{self.database}.{name}"):
            self._declare(qualified_name, staged_version)

    def redistribute(self, keys: Mapping[str, str]) -> None:
        """Rewrite each table with its new distribution key and fresh statistics, keeping all rows.

        Tables that already have the target key and segment count are skipped, so a rerun resumes
        an interrupted redistribution.
        """

        def redistribute_table(name: str) -> None:
            metadata = self._current(name).facts
            if (metadata["key"], metadata["segments"]) != (
                keys[name],
                self._wanted_segments(name),
            ):
                self.replace(name, self.scan(name), keys[name])

        run_concurrently(self.spark, redistribute_table, keys)

    def analyze(self, name: str) -> None:
        """Recompute the table's statistics from its files and store them."""
        version = self._current(name)
        schema = _schema(version)
        stats_df = self.scan(name).agg(
            aggregate_column_stats(schema, build_empty_stats(schema))
        )
        self.publish(name, _with_statistics(version, stats_df.first()[0]))

    def statistics(self, name: str) -> DataFrame:
        """Return each column's stored row count, null count, min and max without a table scan."""
        stats_json = lit(json.dumps(self._current(name).facts["statistics"]))
        stats_expr = inline(from_json(stats_json, ArrayType(_STATISTICS_SCHEMA)))
        return self.spark.range(1, numPartitions=1).select(stats_expr)

    def data_bytes(self, name: str) -> int:
        """Return the table's uncompressed data size in bytes, from its stored statistics."""
        return sum(
            column["bytes"] for column in self._current(name).facts["statistics"]
        )

    def superseded_folders(self, name: str) -> list[str]:
        """Return the directories of previous versions, which a retention policy may remove."""
        return self._versions(name).superseded()

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.location}/{validate_identifier(name)}")

    def _current(self, name: str) -> Version:
        version = self._versions(name).current()
        if version is None:
            raise LookupError(f"there is no table {name} in {self.location}")
        return version

    def _wanted_segments(self, name: str) -> int:
        return self._segments or (
            self.segments(name) if self.exists(name) else DEFAULT_SEGMENTS
        )

    def _draft(self, name: str, schema: StructType, key: str | None) -> Version:
        if key is not None and key not in schema.fieldNames():
            raise ValueError(f"{name} has no column {key}")
        metadata = {
            "key": key,
            "segments": self._wanted_segments(name),
            "schema": schema.toNullable().jsonValue(),
            "statistics": build_empty_stats(schema),
        }
        return Version(self._versions(name).new_folder(), metadata)

    def _declared_version(self, qualified_name: str) -> str | None:
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        )
        return properties.get(_VERSION_PROPERTY)

    def _declare_database(self) -> None:
        folder = _quote_sql_string(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {folder}"
        )

    def _declare(self, qualified_name: str, version: Version) -> None:
        """Register the version's directory as an external table, so dropping it keeps the files."""
        key = version.facts["key"]
        folder = _quote_sql_string(version.folder)
        fields = ", ".join(
            f"`{validate_identifier(field.name)}` {field.dataType.simpleString()}"
            for field in _schema(version)
        )
        bucketing = (
            f"CLUSTERED BY (`{key}`) INTO {version.facts['segments']} BUCKETS"
            if key
            else ""
        )
        self._declare_database()
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({fields}) USING parquet {bucketing} LOCATION {folder} "
            f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = {_quote_sql_string(version.name)})"
        )

    def _fill(self, version: Version, df: DataFrame) -> Version:
        """Append `df` to the version's directory and return the version with updated statistics."""
        schema = _schema(version)
        observation = Observation()
        stats_expr = aggregate_column_stats(schema, version.facts["statistics"]).alias(
            "figures"
        )
        typed_df = _repartition_for_write(
            df.toDF(*schema.fieldNames()).to(schema), version
        )
        staging_table = f"{self.database}.staged_{uuid.uuid4().hex}"
        self._declare(staging_table, version)
        try:
            typed_df.observe(observation, stats_expr).write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        stats_json = observation.get.get("figures")
        return _with_statistics(version, stats_json) if stats_json else version


def _repartition_for_write(df: DataFrame, version: Version) -> DataFrame:
    """For high segment counts, rebalance by segment to limit small files and split skewed ones."""
    key = version.facts["key"]
    segments = version.facts["segments"]
    if not key or segments <= _DIRECT_WRITE_SEGMENTS:
        return df
    segmented_df = df.withColumn("_segment", segment_for_key(key, segments))
    return segmented_df.hint("rebalance", "_segment").drop("_segment")


def _with_statistics(version: Version, stats_json: str) -> Version:
    return Version(
        version.folder, {**version.facts, "statistics": json.loads(stats_json)}
    )


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.facts["schema"])
