"""Stateless streaming jobs that enrich, validate and route messages with exactly-once writes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.operators.codec import validate_messages
from twinreel.operators.fitting import split_by_reason
from twinreel.operators.lookup import join_catalog
from twinreel.schemas import (
    MESSAGE_SCHEMA,
    MOVIE_DETAILS_SCHEMA,
    POSITION_SCHEMA,
    STREAM_EVENT_SCHEMA,
)
from twinreel.session import run_concurrently
from twinreel.sources.topic import MessageSource
from twinreel.storage.tables import AppendTable, SnapshotTable
from twinreel.streaming.events import read_events
from twinreel.streaming.runner import computed_once, for_each_batch

ENRICHED_SCHEMA = (
    f"{POSITION_SCHEMA}, {STREAM_EVENT_SCHEMA}, catalog_no int, {MOVIE_DETAILS_SCHEMA}"
)
GOOD_EVENT_SCHEMA = f"{POSITION_SCHEMA}, {STREAM_EVENT_SCHEMA}"
DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"


def start_enriching(
    source: MessageSource,
    catalog: SnapshotTable,
    sink: AppendTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Enrich events that match the catalog with the movie's name, year and score, and append them to ``sink``.

    Each trigger joins the current catalog version, recorded in ``catalog_no``, so a refresh needs no restart.
    """

    def write_batch(events: DataFrame, write_id: str) -> None:
        version = catalog.version()
        sink.append(
            join_catalog(events, catalog.read(version)).withColumn(
                "catalog_no", F.lit(version)
            ),
            write_id,
        )

    return for_each_batch(
        read_events(source, options), write_batch, "enriched_events", options
    )


def start_validating(
    source: MessageSource,
    events: AppendTable,
    dead_letters: AppendTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Route valid messages to ``events`` as typed rows, and the rest to ``dead_letters`` as raw bytes with a reason."""

    @computed_once
    def write_batch(batch: DataFrame, write_id: str) -> None:
        valid_df, invalid_df = split_by_reason(batch)
        writes = [
            partial(events.append, valid_df, write_id),
            partial(dead_letters.append, invalid_df, write_id),
        ]
        run_concurrently(events.spark, writes)

    return for_each_batch(
        validate_messages(source.read_stream(options.intake_limit)),
        write_batch,
        "validation",
        options,
    )
