"""Message topics backed by a folder of Parquet files or by Kafka. Both use the same schema.

A correction sets ``msg_revokes`` to the offset of an earlier message in the same partition, which is then treated
as never sent. A correction with a null value revokes the earlier message without replacing it.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.sources.folders import make_folder, read_batches, write_once
from hearthline.sources.tables import stream_folder

LISTING_TOPIC = "properties"
USER_TOPIC = "users_created"

MESSAGE_DDL = "msg_key binary, msg_value binary, msg_time timestamp, msg_partition bigint, msg_offset bigint, msg_revokes bigint"

_ORIGIN_HEADER = "hearthline-origin"


def to_messages(
    df: DataFrame,
    key: Column,
    payload: Column,
    timestamp: Column,
    partition: Column,
    offset: Column,
    revoked_offset: Column | None = None,
) -> DataFrame:
    """Wrap JSON payloads as UTF-8 messages.

    A folder topic has no broker to assign partitions and offsets, so the publisher supplies them: ``partition``
    identifies the message's source, such as its crawl run, and ``offset`` is its sequence number in that source.
    """
    return df.select(
        key.cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        timestamp.alias("msg_time"),
        partition.cast("bigint").alias("msg_partition"),
        offset.cast("bigint").alias("msg_offset"),
        F.lit(revoked_offset).cast("bigint").alias("msg_revokes"),
    )


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append a batch of messages. A failed write fails the job."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored in ``root/name``. Publishing is atomic and idempotent per batch name."""

    root: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        write_once(messages, f"{self.path}/{batch_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path, MESSAGE_DDL)

    def stream(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self.path)
        return stream_folder(spark, self.path, MESSAGE_DDL, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    max_messages_per_batch: int = 50_000_000

    def _options(self, **defaults: str | int) -> dict:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **defaults,
            **self.options,
        }

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**self._options(subscribe=self.name))
            .load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.max_messages_per_batch,
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Tasks write in parallel, so message order is stored in a header."""
    origin = F.to_json(
        F.array(F.unix_micros("msg_time"), "msg_partition", "msg_offset", "msg_revokes")
    ).cast("binary")
    headers = F.array(
        F.struct(F.lit(_ORIGIN_HEADER).alias("key"), origin.alias("value"))
    )
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        headers.alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Records from other producers fall back to broker metadata for ordering."""
    header = F.get(
        F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER), 0
    )
    origin = F.from_json(header["value"].cast("string"), "array<bigint>")
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.coalesce(F.timestamp_micros(F.get(origin, 0)), "timestamp").alias("msg_time"),
        F.coalesce(F.get(origin, 1), "partition").alias("msg_partition"),
        F.coalesce(F.get(origin, 2), "offset").alias("msg_offset"),
        F.get(origin, 3).alias("msg_revokes"),
    )
