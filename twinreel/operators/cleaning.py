"""Raw event cleaning: impute missing payloads, drop events without ids and deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import (
    KNOWN_EVENT_TYPES,
    finite_or_null,
    has_ids,
    has_type,
)

FILL_DECIMALS = 1
FILL_SCHEMA = "event_type string, fill_value double"
DEDUP_KEY = ("user_id", "movie_id", "event_type", "event_payload")


def with_finite_payload(events: DataFrame) -> DataFrame:
    """Replace NaN and infinite payloads with null, since a single one would corrupt any mean that includes it."""
    return events.withColumn("event_payload", finite_or_null(F.col("event_payload")))


def drop_without_ids(events: DataFrame) -> DataFrame:
    """Drop events with a missing ``user_id`` or ``movie_id``."""
    return events.filter(has_ids())


def type_means(
    events: DataFrame, types: Sequence[str] = KNOWN_EVENT_TYPES
) -> DataFrame:
    """Compute the event count, payload count and mean payload per event type, plus the fill value for ``types``."""
    mean = F.avg("event_payload")
    return events.groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        F.count("event_payload").alias("n_payloads"),
        mean.alias("avg_payload"),
        F.when(has_type(*types), F.round(mean, FILL_DECIMALS)).alias("fill_value"),
    )


def fill_values(
    events: DataFrame, types: Sequence[str] = KNOWN_EVENT_TYPES
) -> DataFrame:
    """Compute the ``fill_value`` for each of ``types``: its mean payload, rounded half up to one decimal place."""
    return type_means(events.filter(has_type(*types)), types).select(
        "event_type", "fill_value"
    )


def with_fill_value(
    df: DataFrame, fill_lookup: DataFrame, types: Sequence[str] = KNOWN_EVENT_TYPES
) -> DataFrame:
    """Add the ``fill_value`` for each row's event type. The broadcast side has at most one row per type."""
    return df.join(
        F.broadcast(fill_lookup.filter(has_type(*types))), "event_type", "left"
    )


def fill_payloads(
    events: DataFrame, fill_lookup: DataFrame, types: Sequence[str] = KNOWN_EVENT_TYPES
) -> DataFrame:
    """Impute missing payloads with fill values and flag those rows with ``was_filled``. Supports streaming input.

    Payloads of event types outside ``types`` have no known scale and are set to null.
    """
    payload = F.col("event_payload")
    filled_columns = {
        "event_payload": F.when(
            has_type(*types), F.coalesce(payload.cast("double"), F.col("fill_value"))
        ),
        "was_filled": payload.isNull() & F.col("fill_value").isNotNull(),
    }
    return (
        with_fill_value(events, fill_lookup, types)
        .withColumns(filled_columns)
        .select(*events.columns, "was_filled")
    )


def clean_events(
    events: DataFrame, types: Sequence[str] = KNOWN_EVENT_TYPES
) -> DataFrame:
    """Impute missing payloads and drop events without ids. Dropped events still contribute to the fill values."""
    return fill_payloads(drop_without_ids(events), fill_values(events, types), types)


def drop_repeats(events: DataFrame) -> DataFrame:
    """Deduplicate events by user, movie, type and payload, keeping the earliest time and the occurrence count."""
    return events.groupBy(*DEDUP_KEY).agg(
        F.min("event_time").alias("event_time"), F.count("*").alias("n_copies")
    )
