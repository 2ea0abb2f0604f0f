"""Reconcile the events received by the batch and stream paths and explain differences between their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.functions.events import KNOWN_EVENT_TYPES, event_date, has_ids, has_type
from twinreel.operators.cleaning import fill_payloads, fill_values
from twinreel.operators.fitting import result_misfit
from twinreel.operators.lookup import with_is_listed
from twinreel.operators.means import (
    filled_mean_payload,
    mean_payload,
    aggregate_payloads,
    with_derived_fill_value,
)
from twinreel.schemas import ALLJOINED_BATCH, ALLJOINED_STREAM, EVENT_COLUMNS, TableSpec
from twinreel.storage.workspace import staged


def count_event_outcomes(
    csv_events: DataFrame, topic_events: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count, per path, the events that reach the joined table and the events dropped at each step.

    Each event gets only the first matching outcome (``fate``), so a path's counts sum to its input row count.
    """

    def classify_events(events: DataFrame, table: TableSpec) -> DataFrame:
        drop_reason = F.when(~has_ids(), "missing_id").when(
            ~F.col("is_listed"), "unknown_movie"
        )
        outcome = F.coalesce(drop_reason, result_misfit(table), F.lit("stored"))
        return with_is_listed(events, movies).select(
            F.lit(table.name).alias("table_name"), outcome.alias("fate")
        )

    parsed = staged(csv_events.select(*EVENT_COLUMNS).drop("event_time"), "csv-events")
    batch = classify_events(fill_payloads(parsed, fill_values(parsed)), ALLJOINED_BATCH)
    outcomes = batch.unionByName(classify_events(topic_events, ALLJOINED_STREAM))
    return outcomes.groupBy("table_name", "fate").agg(F.count("*").alias("n_events"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find CSV files that duplicate an earlier file line by line and would cause its events to be double-counted.

    ``first_file_id`` is the lowest file id with the same content. Header lines are ignored, and files are compared by
    a 128-bit fingerprint aggregated from per-line hashes.
    """
    fingerprint = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text"))
            for seed in range(2)
        ]
    )
    files = lines.filter(F.col("line_no") != 1).groupBy("file_id")
    files = files.agg(F.count("*").alias("n_lines"), fingerprint.alias("fingerprint"))
    originals = files.groupBy("fingerprint", "n_lines").agg(
        F.min("file_id").alias("first_file_id")
    )
    duplicates = files.join(originals, ["fingerprint", "n_lines"]).filter(
        F.col("file_id") > F.col("first_file_id")
    )
    return duplicates.select("file_id", "first_file_id", "n_lines")


def reconcile(csv_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Count events per day found in both the CSV files and the topic, or in only one. Skips events missing an id."""

    def tag_source(events: DataFrame, is_csv: bool) -> DataFrame:
        normalized = events.filter(has_ids()).withColumn(
            "event_payload", F.col("event_payload").cast("double")
        )
        return normalized.select(*EVENT_COLUMNS, F.lit(is_csv).alias("is_csv"))

    grouped = (
        tag_source(csv_events, True)
        .unionByName(tag_source(topic_events, False))
        .groupBy(*EVENT_COLUMNS)
    )
    source_counts = grouped.agg(
        F.count_if("is_csv").alias("in_csv"),
        F.count_if(~F.col("is_csv")).alias("in_topic"),
    )
    n_matched = F.least("in_csv", "in_topic")
    return source_counts.groupBy(event_date()).agg(
        F.sum(n_matched).alias("in_both"),
        F.sum(F.col("in_csv") - n_matched).alias("only_csv"),
        F.sum(F.col("in_topic") - n_matched).alias("only_topic"),
    )


def compute_mean_drift(csv_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Compare per-movie means between the batch path, which imputes payloads, and the stream path, which doesn't."""
    keys = ["movie_id", "event_type"]
    # To parse the files only once, aggregate events missing an id under a null movie, used only for the fill values.
    masked_movie_id = F.when(has_ids(), F.col("movie_id")).alias("movie_id")
    totals = staged(
        aggregate_payloads(
            csv_events.filter(has_type(*KNOWN_EVENT_TYPES)),
            [masked_movie_id, "event_type"],
        ),
        "totals",
    )
    batch = with_derived_fill_value(totals).filter(F.col("movie_id").isNotNull())
    batch = batch.select(
        *keys,
        F.col("n_events").alias("batch_events"),
        filled_mean_payload().alias("batch_mean"),
    )
    stream = aggregate_payloads(
        topic_events.filter(has_ids() & has_type(*KNOWN_EVENT_TYPES)), keys
    )
    stream = stream.select(
        *keys,
        F.col("n_events").alias("stream_events"),
        mean_payload().alias("stream_mean"),
    )
    joined = batch.join(stream, keys, "full").fillna(
        0, ["batch_events", "stream_events"]
    )
    return joined.select(
        *keys, "batch_events", "stream_events", "batch_mean", "stream_mean"
    )
