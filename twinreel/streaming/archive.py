"""An archive of all messages, partitioned by event date, for batch reprocessing."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.clock import midnight
from twinreel.functions.events import event_date, has_ids
from twinreel.operators.codec import decode_messages, message_size
from twinreel.schemas import MESSAGE_SCHEMA, STREAM_EVENT_SCHEMA
from twinreel.sources.topic import MessageSource
from twinreel.streaming.runner import append_to_folder

ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, {STREAM_EVENT_SCHEMA}, event_date date"


class MessageArchive:
    """A message archive made up of two Parquet tables partitioned by event date.

    ``arrivals`` holds the small files written by each trigger. ``days`` holds the same rows compacted into large files.
    Compaction is a second stream over ``arrivals``, so it reads only new files, copies each row exactly once and can
    run alongside ingestion. Once compacted, files in ``arrivals`` can be left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.arrivals = f"{path}/arrivals"
        self.days = f"{path}/days"

    def start(self, source: MessageSource, options: StreamOptions) -> StreamingQuery:
        """Archive all messages, even late or malformed ones. Those without an event time go to the null partition."""
        messages = decode_messages(source.read_stream(options.intake_limit))
        dated_messages = messages.select("*", event_date())
        return append_to_folder(
            dated_messages,
            self.arrivals,
            "archive",
            options,
            partition_by=["event_date"],
        )

    def compact(self, options: StreamOptions) -> None:
        """Compact the files added since the last compaction. Large date partitions are split across several files."""
        messages = (
            self.spark.readStream.schema(ARCHIVE_SCHEMA)
            .parquet(self.arrivals)
            .hint("rebalance", "event_date")
        )
        catch_up_options = replace(options, until_caught_up=True)
        append_to_folder(
            messages,
            self.days,
            "compaction",
            catch_up_options,
            partition_by=["event_date"],
        ).awaitTermination()

    def read(self) -> DataFrame:
        """Return all messages up to the last compaction."""
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.days)

    def late_for(self, day: date) -> DataFrame:
        """Return the messages that arrived on or after ``day`` with an event date before it."""
        return self.read().filter(
            (F.col("event_date") < day) & (F.col("arrived_at") >= midnight(day))
        )

    def inventory(self) -> DataFrame:
        """Return counts, offset ranges and sizes of the compacted messages per event date and topic partition."""
        groups = self.read().groupBy("event_date", "partition_id")
        return groups.agg(
            F.count("*").alias("n_messages"),
            F.count_if(has_ids()).alias("n_with_ids"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(message_size()).alias("n_bytes"),
        )
