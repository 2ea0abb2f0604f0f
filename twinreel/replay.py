"""Helpers for replaying a recorded dataset through a job, isolated from production tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.config import StreamOptions
from twinreel.functions.clock import midnight, week_start
from twinreel.sources.dataset import Dataset
from twinreel.storage.workspace import new_workspace_path
from twinreel.streaming.events import read_events
from twinreel.streaming.runner import append_to_folder


class Replay:
    """A recorded dataset and a new workspace directory on the cluster's shared storage for all job output."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self._folder = new_workspace_path(spark, label)

    def path(self, name: str) -> str:
        """Return the workspace path for a table, topic or model."""
        return f"{self._folder}/{name}"

    def catching_up(self, intake_limit: int | None = None) -> StreamOptions:
        """Return options for a stream that processes all available messages and then terminates."""
        return StreamOptions(
            self.path("checkpoints"), intake_limit=intake_limit, until_caught_up=True
        )

    def following(self) -> StreamOptions:
        """Return options for a stream that processes messages as they arrive until it is stopped."""
        return StreamOptions(self.path("checkpoints"), trigger_seconds=0)

    def events(self) -> DataFrame:
        """Read the recorded topic as a stream of events with non-null user and movie ids."""
        return read_events(self.data.topic(), self.catching_up())

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Append a stream to a table until it has caught up, and read the table back."""
        append_to_folder(
            stream_df, self.path("output"), "output", self.catching_up()
        ).awaitTermination()
        return self.spark.read.schema(stream_df.schema).parquet(self.path("output"))


def split_by_arrival(
    messages: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those that arrived before ``cutoff_date`` and those that arrived on or after it."""
    return messages.filter(_arrived_before(cutoff_date)), messages.filter(
        ~_arrived_before(cutoff_date)
    )


def split_by_arrival_week(messages: DataFrame) -> dict[date, DataFrame]:
    """Split messages by arrival week, keyed by each week's Monday in chronological order."""
    week_starts = sorted(
        start
        for (start,) in messages.select(week_start(F.col("arrived_at")))
        .distinct()
        .collect()
    )
    return {
        start: messages.filter(
            ~_arrived_before(start) & _arrived_before(start + timedelta(weeks=1))
        )
        for start in week_starts
    }


def _arrived_before(cutoff_date: date) -> Column:
    return F.col("arrived_at") < midnight(cutoff_date)
