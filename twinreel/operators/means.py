"""Payload means, stored as sums and counts to allow merging and imputation after aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import KNOWN_EVENT_TYPES, has_ids, has_type
from twinreel.operators.cleaning import (
    FILL_DECIMALS,
    drop_without_ids,
    fill_values,
    with_fill_value,
)

TOTALS_COLUMNS = ("n_events", "n_payloads", "payload_sum")
TOTALS_SCHEMA = "n_events bigint, n_payloads bigint, payload_sum double"


def filter_aggregatable_events(events: DataFrame) -> DataFrame:
    """Keep events that can be averaged without cleaning: those with both ids, a known type and a non-null payload."""
    return events.filter(
        has_ids() & has_type(*KNOWN_EVENT_TYPES) & F.col("event_payload").isNotNull()
    )


def aggregate_payloads(
    events: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the event count, payload count, payload sum and ``extra_aggs`` per group. Supports streaming input."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("n_events"),
        F.count("event_payload").alias("n_payloads"),
        F.sum(F.col("event_payload").cast("double")).alias("payload_sum"),
        *extra_aggs,
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial totals grouped by ``keys``."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in TOTALS_COLUMNS], *extra_aggs
    )


def mean_payload() -> Column:
    """Return the mean payload for a row of totals, or null if it has no payloads."""
    return F.try_divide("payload_sum", "n_payloads")


def filled_mean_payload() -> Column:
    """Return the mean payload for a row of totals, imputing missing payloads with ``fill_value``.

    A fill value such as 5.7 has no exact floating-point representation, so the sum is computed in tenths. This keeps
    a mean such as 6.5 exact, so rounding it for storage doesn't depend on row order.
    """
    scale = 10**FILL_DECIMALS
    observed_sum = F.coalesce("payload_sum", F.lit(0.0)) * scale
    imputed_sum = (F.col("n_events") - F.col("n_payloads")) * F.rint(
        F.col("fill_value") * scale
    )
    return F.coalesce(
        (observed_sum + imputed_sum) / (F.col("n_events") * scale), mean_payload()
    )


def with_derived_fill_value(totals: DataFrame) -> DataFrame:
    """Add a ``fill_value`` derived by aggregating ``totals`` per event type."""
    fill_value = F.round(mean_payload(), FILL_DECIMALS).alias("fill_value")
    return with_fill_value(
        totals, merge_totals(totals, ["event_type"]).select("event_type", fill_value)
    )


def compute_filled_means(
    events: DataFrame,
    key: str,
    fill_lookup: DataFrame | None = None,
    types: Sequence[str] = KNOWN_EVENT_TYPES,
) -> DataFrame:
    """Compute ``n_events`` and ``avg_payload`` per ``key`` and event type, as if the raw events were cleaned first.

    Imputation happens after grouping, so the aggregation doesn't have to wait for the fill values. These are computed
    from ``events`` unless ``fill_lookup`` is provided.
    """
    totals = aggregate_payloads(drop_without_ids(events), [key, "event_type"])
    totals = with_fill_value(
        totals,
        fill_values(events, types) if fill_lookup is None else fill_lookup,
        types,
    )
    mean = F.when(has_type(*types), filled_mean_payload())
    return totals.select(key, "event_type", "n_events", mean.alias("avg_payload"))
