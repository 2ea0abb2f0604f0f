"""Message topics backed by Kafka in production, or by Parquet files when no broker is available.

All topics expose the same four columns: ``partition_id``, ``msg_offset``, ``arrived_at`` and ``msg_value``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.operators.ordered import assign_sequence_numbers
from twinreel.schemas import ARRIVAL_COLUMNS, MESSAGE_SCHEMA
from twinreel.storage.folders import Folder

MAX_MESSAGES_PER_SEGMENT = 1_000_000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class MessageSource(Protocol):
    """A source of messages for streaming jobs."""

    def read_stream(self, intake_limit: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, at most ``intake_limit`` per trigger."""

    def backlog(self) -> int | None:
        """Return the number of messages available to a new stream, or None if counting them is expensive."""


class Topic(MessageSource, Protocol):
    """A message source that can also be written to."""

    def publish(self, values_df: DataFrame) -> None:
        """Publish each row's binary ``msg_value`` as one message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka-0-10``; ``options`` are passed through to the connector."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, intake_limit: int | None = None) -> dict[str, str]:
        """Build the Kafka reader options. Missing offsets are skipped unless overridden in ``options``."""
        rate_limit_options = (
            {} if intake_limit is None else {"maxOffsetsPerTrigger": str(intake_limit)}
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **rate_limit_options,
            **self.options,
        }

    def read_stream(self, intake_limit: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, at most ``intake_limit`` per trigger."""
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(intake_limit))
            .load()
        )
        return from_kafka_records(records_df)

    def backlog(self) -> None:
        """Return None, because the connector would have to fetch every message to count them."""

    def publish(self, values_df: DataFrame) -> None:
        """Publish messages with at-least-once semantics: a retried task resends its rows."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        values_df.select(F.col("msg_value").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, with arrival times in the session time zone."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class RecordedTopic:
    """A Parquet table of recorded messages, streamed in place as a single backlog."""

    spark: SparkSession
    path: str

    def read_stream(self, intake_limit: int | None = None) -> DataFrame:
        """Stream all messages in the first trigger."""
        if intake_limit is not None:
            raise ValueError(
                "a recording can't be throttled; deliver it to a FolderTopic first"
            )
        # The file stream source treats a plain path as a directory; a glob can also match a single file.
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            f"{parent or '.'}/{{{name}}}"
        )

    def backlog(self) -> int:
        """Return the number of recorded messages."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path).count()


class FolderTopic:
    """A topic stored as Parquet segments of at most ``segment_messages`` messages. Each write is atomic."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_messages: int = MAX_MESSAGES_PER_SEGMENT,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.segment_messages = segment_messages

    def read_stream(self, intake_limit: int | None = None) -> DataFrame:
        """Stream messages oldest segment first, with as many whole segments per trigger as ``intake_limit`` allows."""
        self.folder.create()
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if intake_limit is not None:
            if intake_limit < self.segment_messages:
                raise ValueError(
                    f"the intake limit must allow one segment of {self.segment_messages} messages"
                )
            reader = reader.option(
                "maxFilesPerTrigger", intake_limit // self.segment_messages
            )
        return reader.parquet(self.folder.path)

    def backlog(self) -> int:
        """Return the number of messages currently in the topic."""
        self.folder.create()
        return self.read().count()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )

    def publish(self, values_df: DataFrame) -> None:
        """Append new messages. Each task writes one topic partition, at offsets above those of all earlier writes."""
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        self.deliver(
            values_df.select(
                F.spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + (len(self.folder.names()) << _ROW_BITS)).alias(
                    "msg_offset"
                ),
                F.localtimestamp().alias("arrived_at"),
                "msg_value",
            )
        )

    def deliver(self, messages_df: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        writer = messages_df.write.option("maxRecordsPerFile", self.segment_messages)
        self.folder.publish(self._next_delivery(), writer.parquet)

    def deliver_in_order(self, messages_df: DataFrame) -> None:
        """Append recorded messages in full segments that a rate-limited stream reads in arrival order."""
        arrivals_df, ordering = assign_sequence_numbers(messages_df, ARRIVAL_COLUMNS)
        numbered_df = ordering.with_row_number(arrivals_df, "message_no")
        segment = F.format_string(
            "%012d", F.floor((F.col("message_no") - 1) / self.segment_messages)
        )
        segments_df = numbered_df.select(
            *messages_df.columns, segment.alias("segment")
        ).repartition("segment")

        def write_segments(path: str) -> None:
            segments_df.write.partitionBy("segment").parquet(path)
            staging_dir = Folder(self.spark, path)
            files = [
                f"{name}/{file}"
                for name in staging_dir.names()
                for file in staging_dir.names(name)
            ]
            for epoch_millis, file in enumerate(
                files, start=time.time_ns() // 1_000_000 - len(files)
            ):
                staging_dir.stamp(file, epoch_millis)

        self.folder.publish(self._next_delivery(), write_segments)

    def _next_delivery(self) -> str:
        return f"delivery-{len(self.folder.names()):010d}"
