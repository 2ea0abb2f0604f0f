"""Reports on topic delivery and the effect of the streaming job's watermark and rate limit settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.config import TRIGGER_SECONDS, WATERMARK_SECONDS
from twinreel.functions.clock import DAY, interval, seconds_between, time_bucket
from twinreel.functions.events import has_ids, has_timestamp
from twinreel.operators.codec import decode_messages
from twinreel.operators.lookup import large_lookup_join
from twinreel.operators.ordered import SlicedWindow, assign_sequence_numbers
from twinreel.schemas import ARRIVAL_COLUMNS, EVENT_COLUMNS, POSITION_COLUMNS
from twinreel.storage.workspace import cached, staged

CANDIDATE_DELAYS = (5, 20, 60, 600, 3600, 86400)
CANDIDATE_RATE_LIMITS = (2, 20, 200, 2_000, 20_000)
LAG_PERCENTILES = (50, 95, 99)
OFFSETS_PER_SLICE = 1 << 16


def find_offset_gaps(
    messages: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Find missing offset ranges between a partition's messages, with the arrival time of the message after each gap."""
    offset = F.col("msg_offset")
    window = SlicedWindow(
        ["partition_id"], [offset], F.floor(offset / offsets_per_slice)
    )
    with_prev_offset = window.with_previous(
        messages.select(*POSITION_COLUMNS, "arrived_at"), offset, "before"
    )
    return with_prev_offset.filter(F.col("before") + 1 < offset).select(
        "partition_id",
        (F.col("before") + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - F.col("before")).alias("n_missing"),
        F.col("arrived_at").alias("resumed_at"),
    )


def estimate_watermark_loss(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count worst-case dropped events per watermark delay (in seconds), advancing the watermark after every message."""
    # Cache the decoded events: sorting scans its input twice, and decoding is the expensive step.
    with cached(
        decode_messages(messages)
        .filter(has_ids() & has_timestamp())
        .select(*ARRIVAL_COLUMNS, "event_time")
    ) as events:
        arrivals, window = assign_sequence_numbers(events, ARRIVAL_COLUMNS)
    with_max_event_time = window.with_max_before(
        arrivals, F.col("event_time"), "newest_before"
    )
    delay_aggs = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("n_events"),
            F.count_if(
                F.col("event_time") <= F.col("newest_before") - interval(delay)
            ).alias("n_late"),
        )
        for delay in delays
    ]
    late_counts = with_max_event_time.agg(F.array(*delay_aggs).alias("losses")).select(
        F.inline("losses")
    )
    return late_counts.withColumn("late_share", F.try_divide("n_late", "n_events"))


def late_events(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Return the late events dropped from the streaming means, each with the ``watermark`` in effect on arrival.

    Spark only reports the number of dropped rows. This identifies them, assuming the stream keeps up with the topic:
    each trigger's watermark is the maximum event time across all earlier triggers minus the delay.
    """
    decoded = decode_messages(messages).filter(has_ids() & has_timestamp())
    events = staged(
        decoded.select(_trigger_no(trigger_seconds), *POSITION_COLUMNS, *EVENT_COLUMNS),
        "arrivals",
    )
    window = _trigger_window([], trigger_seconds)
    triggers = window.prepared(
        events.groupBy("trigger_no").agg(F.max("event_time").alias("newest"))
    )
    watermarks = window.with_max_before(
        triggers, F.col("newest") - interval(delay_seconds), "watermark"
    ).drop("newest")
    with_watermark = large_lookup_join(
        events, staged(watermarks, "watermarks"), ["trigger_no"]
    )
    return with_watermark.filter(F.col("event_time") <= F.col("watermark")).drop(
        "trigger_no"
    )


def simulate_backlog(
    messages: DataFrame,
    limits: Sequence[int] = CANDIDATE_RATE_LIMITS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Simulate the backlog for recorded arrivals when each trigger reads at most ``intake_limit`` messages.

    ``peak_backlog`` is the largest backlog at the start of a trigger. A message is delayed if it misses the first
    trigger after its arrival, and ``longest_delay_seconds`` is the maximum latency this adds to any message.

    The backlog at a trigger is the maximum excess of arrivals over capacity across all intervals ending there. It is
    computed with a running sum and a running maximum over non-empty triggers, so no iteration is needed.
    """
    trigger = F.col("trigger_no")
    limit = F.col("intake_limit")
    backlog = F.col("backlog")
    arrivals = messages.groupBy(_trigger_no(trigger_seconds)).count()
    global_window = _trigger_window([], trigger_seconds)
    limit_window = _trigger_window(["intake_limit"], trigger_seconds)
    cumulative_arrivals = global_window.with_running_sum(
        global_window.prepared(arrivals), F.col("count"), "arrived"
    )
    backlogs = cumulative_arrivals.withColumn(
        "intake_limit", F.explode(F.lit(list(limits)))
    )

    spare_capacity = limit * trigger - (F.col("arrived") - F.col("count"))
    backlogs = limit_window.with_max_before(
        limit_window.prepared(backlogs), spare_capacity, "most_spare"
    )
    backlogs = backlogs.withColumn(
        "backlog",
        F.col("count") + F.greatest("most_spare", spare_capacity) - spare_capacity,
    )
    return backlogs.groupBy("intake_limit").agg(
        F.sum("count").alias("n_messages"),
        F.sum(F.least("count", F.greatest(backlog - limit, F.lit(0)))).alias(
            "n_delayed"
        ),
        F.max(backlog).alias("peak_backlog"),
        F.max(F.floor((backlog - 1) / limit) * trigger_seconds).alias(
            "longest_delay_seconds"
        ),
    )


def compute_lag_quantiles(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate event-to-topic lag percentiles in seconds per arrival date, with rank error at most 1 / ``accuracy``."""
    lag = seconds_between(F.col("event_time"), F.col("arrived_at")).cast("double")
    by_date = (
        decode_messages(messages)
        .filter(has_timestamp())
        .groupBy(F.col("arrived_at").cast("date").alias("arrival_date"))
    )
    quantiles = F.percentile_approx(
        lag, [percentile / 100 for percentile in LAG_PERCENTILES], accuracy
    )
    return by_date.agg(
        F.count("*").alias("n_messages"),
        *[
            quantiles[i].alias(f"p{percentile}_lag")
            for i, percentile in enumerate(LAG_PERCENTILES)
        ],
        F.max(lag).alias("max_lag"),
    )


def _trigger_no(trigger_seconds: int) -> Column:
    """Return the index of the first trigger after a message's arrival."""
    return time_bucket(F.col("arrived_at"), trigger_seconds).alias("trigger_no")


def _trigger_window(keys: Sequence[str], trigger_seconds: int) -> SlicedWindow:
    """Build a window ordered by trigger and sliced by day, for tables with one row per trigger and ``keys``."""
    return SlicedWindow(
        keys, ["trigger_no"], F.floor(F.col("trigger_no") * trigger_seconds / DAY)
    )
