"""Stream enrichment that defers unmatched events until their movie appears in the catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.operators.cleaning import drop_without_ids
from twinreel.operators.codec import decode_messages
from twinreel.operators.lookup import lookup_join, join_catalog
from twinreel.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_COLUMNS,
    MOVIE_DETAIL_COLUMNS,
    MOVIE_DETAILS_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    STREAM_EVENT_SCHEMA,
)
from twinreel.sources.topic import MessageSource
from twinreel.storage.tables import AppendTable
from twinreel.storage.workspace import cached
from twinreel.streaming.runner import for_each_batch

_SCHEMA = (
    f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, {STREAM_EVENT_SCHEMA}, "
    f"{MOVIE_DETAILS_SCHEMA}, stored_at timestamp_ntz, step string"
)
_PASSED = "passed"
_HELD = "held"
_RELEASED = "released"


class DeferredEnrichment:
    """A table at ``path`` of events enriched with movie details, loaded from ``catalog()`` in each micro-batch.

    Matched events are written as ``passed``. Unmatched events are written as ``held``, then again as ``released`` once
    they match. Each micro-batch writes all three statuses in a single append, so each event is enriched exactly once,
    even if the catalog changes between a crash and the restart. Held events are retried only after startup and when
    the catalog's set of movie IDs changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog: Callable[[], DataFrame]
    ):
        self.table = AppendTable(spark, path, _SCHEMA, partition_by=["step"])
        self._catalog = catalog
        self._movies_seen: tuple | None = None

    def start(self, source: MessageSource, options: StreamOptions) -> StreamingQuery:
        """Start consuming the topic. Events require user and movie IDs, but may have any type and timestamp."""
        messages = decode_messages(source.read_stream(options.intake_limit)).select(
            *ARRIVAL_COLUMNS, *EVENT_COLUMNS
        )
        return for_each_batch(messages, self._store, "awaited_movies", options)

    def stored(self) -> DataFrame:
        """Return the enriched events. ``stored_at`` is the latest arrival time in the micro-batch that wrote them."""
        return self._rows(_PASSED, _RELEASED)

    def waiting(self) -> DataFrame:
        """Return the pending events that have not matched any catalog snapshot since they arrived."""
        return (
            self._rows(_HELD)
            .join(self._rows(_RELEASED), list(POSITION_COLUMNS), "anti")
            .select(*ARRIVAL_COLUMNS, *EVENT_COLUMNS)
        )

    def _rows(self, *steps: str) -> DataFrame:
        return self.table.read().filter(F.col("step").isin(*steps)).drop("step")

    def _store(self, messages: DataFrame, write_id: str) -> None:
        if self.table.holds(write_id):
            return
        with cached(messages), cached(
            self._catalog().select("movie_id", *MOVIE_DETAIL_COLUMNS)
        ) as movies:
            max_arrived_at = F.lit(
                messages.agg(F.max("arrived_at").cast("string")).first()[0]
            )
            catalog_fingerprint = movies.agg(
                F.count("*"), F.bit_xor(F.xxhash64("movie_id"))
            ).first()
            movie_lookup = movies.withColumn("step", F.lit(_PASSED))
            rows = lookup_join(
                drop_without_ids(messages), movie_lookup, ["movie_id"], "left"
            )
            if catalog_fingerprint != self._movies_seen:
                rows = rows.unionByName(
                    join_catalog(self.waiting(), movies).withColumn(
                        "step", F.lit(_RELEASED)
                    )
                )
            rows = rows.withColumn(
                "stored_at", F.when(F.col("step").isNotNull(), max_arrived_at)
            ).fillna(_HELD, ["step"])
            self.table.append(rows, write_id)
        self._movies_seen = catalog_fingerprint
