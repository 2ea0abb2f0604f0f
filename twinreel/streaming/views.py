"""Materialized views maintained by streaming queries.

Each view aggregates in update mode, so Spark's state store holds the running aggregates and each micro-batch emits
only the updated rows. Those are upserted into a keyed table, where writes are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.clock import from_stream_time
from twinreel.functions.events import (
    COMPLETION_THRESHOLD_PERCENT,
    KNOWN_EVENT_TYPES,
    WATCH,
    event_date,
    has_timestamp,
    has_type,
    is_valid,
)
from twinreel.operators.lookup import filter_in_catalog, join_catalog
from twinreel.operators.means import mean_payload, aggregate_payloads
from twinreel.operators.ranking import latest_per_group, top_per_group
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.storage.tables import COMPACT_AT_VERSIONS, KeyedTable
from twinreel.streaming.events import with_watermark
from twinreel.streaming.runner import computed_once, for_each_batch


class LiveView(ABC):
    """A keyed table at ``path`` and the streaming query that maintains it."""

    name: str
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.schema, self.keys)

    @abstractmethod
    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        """Build the streaming aggregation over ``events``."""

    def rows_to_upsert(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert, given the aggregate rows updated in one micro-batch."""
        return updates

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""

        @computed_once
        def upsert_batch(updates: DataFrame, write_id: str) -> None:
            self.table.upsert(self.rows_to_upsert(updates), write_id)
            self.table.compact(COMPACT_AT_VERSIONS)

        return for_each_batch(
            self.changes(events, options),
            upsert_batch,
            self.name,
            options,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Read the view as of the last completed micro-batch."""
        return self.table.read()


class RunningUserMeans(LiveView):
    """Each user's mean watch percentage and mean rating over all events so far, including all late-arriving events."""

    name = "running_user_means"
    schema = "user_id bigint, event_type string, n_events bigint, avg_payload double, last_time timestamp_ntz"
    keys = ("user_id", "event_type")

    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        totals = aggregate_payloads(
            events.filter(has_type(*KNOWN_EVENT_TYPES)),
            self.keys,
            F.max("event_time").alias("last_time"),
        )
        return totals.withColumn("avg_payload", mean_payload())


class ContinueWatching(LiveView):
    """The movies that each user has started but not finished.

    A finished movie is deleted from the table but kept in the state store, so an older event can't reinsert it.
    """

    name = "continue_watching"
    schema = (
        "user_id bigint, movie_id bigint, percent_reached int, last_time timestamp_ntz"
    )
    keys = USER_MOVIE_KEY

    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        progress = events.filter(is_valid(WATCH) & has_timestamp()).select(
            *self.keys,
            F.col("event_payload").alias("percent_reached"),
            F.col("event_time").alias("last_time"),
        )
        latest = latest_per_group(progress, self.keys, ["last_time", "percent_reached"])
        return latest.withColumn(
            "removed", F.col("percent_reached") >= COMPLETION_THRESHOLD_PERCENT
        )


class DailyAudience(LiveView):
    """Event counts and approximate distinct users and movies per day and event type, using two 8 KB HLL sketches."""

    name = "daily_audience"
    schema = "event_date date, event_type string, n_events bigint, approx_users bigint, approx_movies bigint"
    keys = ("event_date", "event_type")
    # 2^14 HyperLogLog registers give a standard error of 0.8%.
    sketch_bits = 14

    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        timestamped_events = events.filter(
            has_type(*KNOWN_EVENT_TYPES) & has_timestamp()
        )
        return timestamped_events.groupBy(event_date(), "event_type").agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", self.sketch_bits)).alias(
                "approx_users"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", self.sketch_bits)).alias(
                "approx_movies"
            ),
        )


class TrendingCharts(LiveView):
    """The most watched catalog movies per sliding window, including windows that are still open."""

    name = "trending_charts"
    schema = "window_start timestamp_ntz, place int, movie_id bigint, movie_name string, n_watches bigint"
    keys = ("window_start", "place")
    length = "24 hours"
    slide = "6 hours"
    places = 10

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame):
        super().__init__(spark, path)
        self.movies = movies

    def changes(self, events: DataFrame, options: StreamOptions) -> DataFrame:
        watches = with_watermark(
            filter_in_catalog(events.filter(has_type(WATCH)), self.movies),
            options.watermark_seconds,
        )
        counts = watches.groupBy(
            F.window("stream_time", self.length, self.slide), "movie_id"
        ).count()
        window_start = from_stream_time(F.col("window.start")).alias("window_start")
        return counts.select(
            window_start, "movie_id", F.col("count").alias("n_watches")
        )

    def rows_to_upsert(self, updates: DataFrame) -> DataFrame:
        """Re-rank each updated window. Counts only increase, so its stored top N and the updated counts suffice."""
        previous_top_movies = self.table.read(
            among=updates.select("window_start").distinct()
        ).select(*updates.columns)
        grouped_counts = updates.unionByName(previous_top_movies).groupBy(
            "window_start", "movie_id"
        )
        candidates = grouped_counts.agg(F.max("n_watches").alias("n_watches"))
        top_movies = top_per_group(
            candidates, ["window_start"], [F.desc("n_watches"), "movie_id"], self.places
        )
        return join_catalog(top_movies, self.movies, ["movie_name"])
