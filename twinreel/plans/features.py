"""Point-in-time features for training recommenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinreel.functions.clock import HOUR, epoch_micros, time_bucket
from twinreel.functions.events import (
    KNOWN_EVENT_TYPES,
    has_ids,
    has_timestamp,
    has_type,
)
from twinreel.operators.lookup import large_lookup_join
from twinreel.operators.means import aggregate_payloads
from twinreel.operators.ordered import SlicedWindow
from twinreel.operators.skew import apply_with_skew_handling
from twinreel.storage.workspace import staged


def with_prior_means(events: DataFrame) -> DataFrame:
    """Add the count and mean of prior payloads per user and per movie to watch and rating events.

    Events missing an id or timestamp are dropped. Only payloads with the same event type and a strictly earlier
    timestamp are included.
    """
    valid_events = events.filter(
        has_ids() & has_timestamp() & has_type(*KNOWN_EVENT_TYPES)
    )
    return _with_prior_mean(
        staged(_with_prior_mean(valid_events, "user"), "user-features"), "movie"
    )


def _with_prior_mean(events: DataFrame, entity: str) -> DataFrame:
    """Add ``<entity>_events`` and ``<entity>_mean``. For hot keys, sort only per-timestamp totals, in hourly slices."""
    keys = [f"{entity}_id", "event_type"]
    timestamp_keys = [*keys, "event_time"]

    def select_features(df: DataFrame, count: Column, total: Column) -> DataFrame:
        mean = F.try_divide(total, count).alias(f"{entity}_mean")
        return df.select(*events.columns, count.alias(f"{entity}_events"), mean)

    def process_regular_keys(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy("micros")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        with_micros = df.withColumn("micros", epoch_micros(F.col("event_time")))
        return select_features(
            with_micros,
            F.count("event_payload").over(window),
            F.sum("event_payload").over(window),
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        window = SlicedWindow(
            keys, ["event_time"], time_bucket(F.col("event_time"), HOUR)
        )
        totals = window.with_sum_before(
            window.prepared(aggregate_payloads(df, timestamp_keys)),
            F.col("n_payloads"),
            "n_before",
        )
        totals = window.with_sum_before(
            window.prepared(totals), F.col("payload_sum"), "sum_before"
        )
        prior_totals = staged(
            totals.select(*timestamp_keys, "n_before", "sum_before"), "moments"
        )
        return select_features(
            large_lookup_join(df, prior_totals, timestamp_keys),
            F.col("n_before"),
            F.col("sum_before"),
        )

    return apply_with_skew_handling(
        events, keys, process_regular_keys, process_hot_keys
    )
