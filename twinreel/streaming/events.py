"""The input event stream for all streaming views, with watermarking and dropped-event metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from twinreel.config import StreamOptions
from twinreel.functions.clock import interval, to_stream_time
from twinreel.functions.events import has_timestamp
from twinreel.operators.cleaning import drop_without_ids
from twinreel.operators.codec import decode_messages
from twinreel.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from twinreel.sources.topic import MessageSource

_INPUT_OBSERVATION = "intake"
_log = logging.getLogger(__name__)


def read_events(
    source: MessageSource,
    options: StreamOptions,
    origin: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Stream the decoded events that have both ids, keeping the message metadata columns listed in ``origin``."""
    events = decode_messages(source.read_stream(options.intake_limit))
    if options.max_clock_ahead_seconds is not None:
        is_within_clock_skew = F.col("event_time") <= F.col("arrived_at") + interval(
            options.max_clock_ahead_seconds
        )
        events = events.withColumn(
            "event_time", F.when(is_within_clock_skew, F.col("event_time"))
        )
    return drop_without_ids(events).select(*origin, *EVENT_COLUMNS)


def with_watermark(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Add a watermarked ``stream_time`` column. Drop events without a timestamp, as their state would never expire."""
    timestamped = events.filter(has_timestamp()).withColumn(
        "stream_time", to_stream_time(F.col("event_time"))
    )
    return timestamped.withWatermark("stream_time", f"{delay_seconds} seconds")


def observe_input_counts(events: DataFrame) -> DataFrame:
    """Report input event counts as observed metrics in the query progress, for use by :class:`DropMetrics`."""
    return events.observe(
        _INPUT_OBSERVATION,
        F.count("*").alias("n_events"),
        F.count("event_time").alias("n_with_time"),
    )


@dataclass(frozen=True)
class DropMetrics:
    """Drop counts for one trigger. Spark counts late data per group; see :mod:`.lateness` for per-event counts."""

    trigger_no: int
    n_events: int
    n_without_time: int
    n_late_groups: int

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> DropMetrics:
        """Extract the metrics from a trigger's progress report."""
        input_counts = progress.observedMetrics.get(_INPUT_OBSERVATION)
        n_events, n_with_time = (
            (input_counts["n_events"], input_counts["n_with_time"])
            if input_counts
            else (0, 0)
        )
        n_late = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        return cls(progress.batchId, n_events, n_events - n_with_time, n_late)


class DropLogger(StreamingQueryListener):
    """Logs a warning for each trigger that drops events, across all queries in the session."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("query %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        metrics = DropMetrics.of(event.progress)
        if metrics.n_without_time or metrics.n_late_groups:
            _log.warning("query %s dropped events: %s", event.progress.id, metrics)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("query %s ended", event.id)


@contextmanager
def logging_drops(spark: SparkSession) -> Iterator[None]:
    """Register a :class:`DropLogger` for the duration of the block."""
    listener = DropLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
