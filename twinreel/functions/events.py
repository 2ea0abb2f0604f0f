"""Column expressions for filtering and validating watch and rating events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinreel.functions.clock import midnight

WATCH = "watch"
RATE = "rate"
# Inclusive payload range per event type: percent watched for watches, score for ratings.
PAYLOAD_RANGES = {WATCH: (1, 100), RATE: (1, 10)}
KNOWN_EVENT_TYPES = tuple(PAYLOAD_RANGES)
COMPLETION_THRESHOLD_PERCENT = 90


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def has_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_timestamp() -> Column:
    """Check that ``event_time`` is non-null."""
    return F.col("event_time").isNotNull()


def happened_before(day: date) -> Column:
    """Check that ``event_time`` is before the start of ``day``. Nulls match neither this nor its negation."""
    return F.col("event_time") < midnight(day)


def happened_between(start_date: date, end_date: date) -> Column:
    """Check that ``event_time`` is between ``start_date`` (inclusive) and ``end_date`` (exclusive)."""
    return ~happened_before(start_date) & happened_before(end_date)


def event_date() -> Column:
    """Return the date of ``event_time``, aliased as ``event_date``."""
    return F.col("event_time").cast("date").alias("event_date")


def has_type(*event_types: str) -> Column:
    """Check that the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def is_valid(event_type: str) -> Column:
    """Check that the event has the given type and a payload within that type's range."""
    return has_type(event_type) & F.col("event_payload").between(
        *PAYLOAD_RANGES[event_type]
    )


def is_watch_or_rating() -> Column:
    """Check that the event is a valid watch or a valid rating."""
    return is_valid(WATCH) | is_valid(RATE)


def is_out_of_range() -> Column:
    """Check whether the event has a known type and a payload outside that type's range."""
    return has_type(*KNOWN_EVENT_TYPES) & ~is_watch_or_rating()


def has_unknown_type() -> Column:
    """Check whether the event type is null or unrecognized."""
    return ~F.coalesce(has_type(*KNOWN_EVENT_TYPES), F.lit(False))


def payload_for_type(event_type: str) -> Column:
    """Return the payload for events of the given type, otherwise null."""
    return F.when(has_type(event_type), F.col("event_payload"))


def clamp_payload(value: Column, event_type: str) -> Column:
    """Clamp a value to the event type's valid payload range."""
    min_value, max_value = PAYLOAD_RANGES[event_type]
    return F.least(F.greatest(value, F.lit(float(min_value))), F.lit(float(max_value)))
