"""Message topics backed by Kafka, or by a directory of Parquet files that emulates it.

Both read rows with the `GAME_MESSAGES` schema, and both publish rows with the columns `seq_no`
(contiguous, starting at 0), `message_key` and `message_value`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from tallyhouse import files
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.functions.times import to_utc_ntz
from tallyhouse.schemas import GAME_MESSAGES

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on Spark's classpath."""

    servers: str
    name: str
    messages_per_batch: int | None = None

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "10",
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map records from Spark's Kafka source to the `GAME_MESSAGES` schema."""
        return records.select(
            col("offset").alias("kafka_offset"),
            col("partition").alias("kafka_partition"),
            to_utc_ntz(col("timestamp")).alias("sent_at"),
            col("key").alias("message_key"),
            col("value").alias("message_value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(spark.read.load(format="kafka", **self.read_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.save(format="kafka", **self.write_options())

    def backlog(
        self, spark: SparkSession, progress: Mapping[str, Any], consumed: int
    ) -> int:
        """Return the consumer lag in messages, based on the offsets in a batch's progress report."""
        source = progress["sources"][0]
        latest, end = (
            self._offsets(source[field]) for field in ("latestOffset", "endOffset")
        )
        return sum(
            offset - end.get(partition, 0) for partition, offset in latest.items()
        )

    def _offsets(self, offsets: str | Mapping[str, Any]) -> Mapping[str, int]:
        return (json.loads(offsets) if isinstance(offsets, str) else offsets)[self.name]


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a directory of Parquet files. New messages are appended as new files."""

    path: str
    files_per_batch: int | None = None
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(GAME_MESSAGES.schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(GAME_MESSAGES.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages round-robin across partitions, after the highest existing offset."""
        seq_no = col("seq_no")
        first_offset = self._next_offset(messages.sparkSession)
        records = messages.select(
            (integer_divide(seq_no, self.partitions) + first_offset).alias(
                "kafka_offset"
            ),
            (seq_no % self.partitions).cast("int").alias("kafka_partition"),
            to_utc_ntz(current_timestamp()).alias("sent_at"),
            "message_key",
            "message_value",
        )
        records.write.mode("append").parquet(self.path)

    def backlog(
        self, spark: SparkSession, progress: Mapping[str, Any], consumed: int
    ) -> int:
        """Return the number of unconsumed messages. The count reads only the Parquet footers."""
        return self.read(spark).count() - consumed

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.child_names(spark, self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("kafka_offset") + 1, lit(0))).first()[0]
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for `address`: `kafka://host:port[,host:port]/name` or a directory path.

    `batch_limit` caps the micro-batch size, in messages for Kafka and in files for a directory.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, not {address}")
    return KafkaTopic(servers, name, batch_limit)
