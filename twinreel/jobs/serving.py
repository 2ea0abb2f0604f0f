"""Serve the current mean per movie by merging batch history before a cutoff with streaming data from the cutoff on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.events import event_date, happened_before
from twinreel.functions.numbers import sum_where
from twinreel.operators.lookup import join_catalog
from twinreel.operators.means import (
    TOTALS_SCHEMA,
    mean_payload,
    filter_aggregatable_events,
    merge_totals,
    aggregate_payloads,
)
from twinreel.storage.tables import SnapshotTable
from twinreel.streaming.views import LiveView

_KEYS = ("movie_id", "event_type")
_VIEW_SCHEMA = f"movie_id bigint, event_type string, {TOTALS_SCHEMA}"


class _StreamedMovieTotals(LiveView):
    """Streaming totals, aggregated per day so a later batch view can supersede days without restarting the stream."""

    name = "streamed_movie_totals"
    schema = f"event_date date, {_VIEW_SCHEMA}"
    keys = ("event_date", *_KEYS)

    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        dated_events = filter_aggregatable_events(events).withColumn(
            "event_date", event_date()
        )
        return aggregate_payloads(dated_events, self.keys)


class ServedMovieMeans:
    """Batch and stream views under ``path`` that store sums and counts and serve non-overlapping date ranges."""

    def __init__(self, spark: SparkSession, path: str, cutoff: date):
        self.cutoff = cutoff
        self.batch_view = SnapshotTable(
            spark, f"{path}/batch_view_before_{cutoff:%Y%m%d}", _VIEW_SCHEMA
        )
        self.stream_view = _StreamedMovieTotals(spark, f"{path}/stream_view")

    def build_batch_view(self, history: DataFrame) -> None:
        """Overwrite the batch view with the totals of historical events before the cutoff."""
        self.batch_view.replace(
            aggregate_payloads(
                filter_aggregatable_events(history).filter(
                    happened_before(self.cutoff)
                ),
                _KEYS,
            )
        )

    def start_stream_view(
        self, events: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start aggregating streaming events on or after the cutoff, no matter how late they arrive."""
        return self.stream_view.start(
            events.filter(~happened_before(self.cutoff)), options
        )

    def read(self, movies: DataFrame) -> DataFrame:
        """Return each view's event count and the combined mean payload per catalog movie and event type."""
        stream_totals = self.stream_view.read().filter(
            F.col("event_date") >= self.cutoff
        )
        is_streamed = F.col("event_date").isNotNull()
        totals = merge_totals(
            self.batch_view.read().unionByName(stream_totals, allowMissingColumns=True),
            _KEYS,
            sum_where(~is_streamed, "n_events").alias("batch_events"),
            sum_where(is_streamed, "n_events").alias("stream_events"),
        )
        enriched = join_catalog(totals, movies, ["movie_name"])
        return enriched.select(
            *_KEYS,
            "movie_name",
            "batch_events",
            "stream_events",
            mean_payload().alias("avg_payload"),
        )
