"""Streaming deduplication of events that a producer sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.schemas import EVENT_COLUMNS
from twinreel.storage.tables import AppendTable
from twinreel.streaming.events import observe_input_counts, with_watermark
from twinreel.streaming.runner import computed_once, for_each_batch


def start_deduplicating(
    events: DataFrame, sink: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Append each event to ``sink`` in the trigger that first sees it. Its state is kept until the watermark passes.

    Spark's built-in deduplication shuffles all duplicates of an event to one task, which a producer stuck in a retry
    loop would overload. Partial aggregation avoids this skew by merging them before the shuffle. The aggregate tracks
    the timestamps of the first and last triggers that saw the event; the event is new if they are equal.
    """
    watermarked = with_watermark(
        observe_input_counts(events).select(*EVENT_COLUMNS), options.watermark_seconds
    )
    grouped = watermarked.withColumn("trigger_time", F.current_timestamp()).groupBy(
        *watermarked.columns
    )
    new_events = grouped.agg(
        (F.min("trigger_time") == F.max("trigger_time")).alias("is_new")
    ).filter("is_new")
    write_batch = computed_once(sink.append)
    return for_each_batch(
        new_events.select(*EVENT_COLUMNS),
        write_batch,
        "distinct_events",
        options,
        mode="update",
    )
