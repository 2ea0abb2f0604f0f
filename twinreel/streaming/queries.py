"""Queries that run each streaming view to the end of a recorded topic.

Every function takes a session and the dataset folder, streams the recorded messages into new tables in the cluster's
shared folder, and returns the results read from those tables. Unless noted otherwise, the topic is replayed as a
single backlog, so no events are late.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.functions.clock import midnight, week_start
from twinreel.functions.events import happened_before
from twinreel.operators.catalog import apply_change_feed
from twinreel.operators.cleaning import fill_payloads, fill_values
from twinreel.operators.codec import message_size
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.replay import Replay, split_by_arrival, split_by_arrival_week
from twinreel.schemas import (
    MOVIE_DETAIL_COLUMNS,
    MOVIE_SCHEMA,
    POSITION_COLUMNS,
    STREAM_EVENT_SCHEMA,
)
from twinreel.sources.topic import FolderTopic
from twinreel.storage.tables import AppendTable, SnapshotTable, rebuild_view
from twinreel.streaming import routing, views
from twinreel.streaming.archive import MessageArchive
from twinreel.streaming.events import read_events
from twinreel.streaming.lateness import AuditedMeans
from twinreel.streaming.repeats import start_deduplicating
from twinreel.streaming.retention import RecentEvents
from twinreel.streaming.runner import running
from twinreel.streaming.waiting import DeferredEnrichment

# Default arrival date at which the recovery scenarios stop and restart their query.
RESTART_DAY = date(2024, 4, 4)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream into a table and return the distinct events."""
    replay = Replay(spark, data_dir, "distinct-events")
    deduplicated = AppendTable(spark, replay.path("events"), STREAM_EVENT_SCHEMA)
    start_deduplicating(
        replay.events(), deduplicated, replay.catching_up()
    ).awaitTermination()
    return deduplicated.read()


def stream_fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the streamed events, imputing missing payloads with the historical mean per event type."""
    replay = Replay(spark, data_dir, "filled-events")
    historical_means = rebuild_view(
        fill_values(replay.data.history()), replay.path("fill_values")
    )
    return replay.drain(fill_payloads(replay.events(), historical_means))


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the ten most watched movies per 24-hour window, sliding every 6 hours."""
    replay = Replay(spark, data_dir, "trending")
    charts = views.TrendingCharts(spark, replay.path("charts"), replay.data.movies())
    charts.start(replay.events(), replay.catching_up()).awaitTermination()
    return charts.read()


def stream_approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return daily event counts and approximate distinct counts of users and movies."""
    replay = Replay(spark, data_dir, "audience")
    audience = views.DailyAudience(spark, replay.path("audience"))
    audience.start(replay.events(), replay.catching_up()).awaitTermination()
    return audience.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every message to an event table or a dead-letter table, and return the dead letters."""
    replay = Replay(spark, data_dir, "dead-letters")
    events = AppendTable(spark, replay.path("events"), routing.GOOD_EVENT_SCHEMA)
    dead_letters = AppendTable(
        spark, replay.path("dead_letters"), routing.DEAD_LETTER_SCHEMA
    )
    routing.start_validating(
        replay.data.topic(), events, dead_letters, replay.catching_up()
    ).awaitTermination()
    return dead_letters.read().select(
        *POSITION_COLUMNS, "arrived_at", message_size().alias("n_bytes"), "reason"
    )


def stream_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages by event date, compact the partitions, and return the archive's inventory."""
    replay = Replay(spark, data_dir, "archive")
    archive = MessageArchive(spark, replay.path("archive"))
    archive.start(replay.data.topic(), replay.catching_up()).awaitTermination()
    archive.compact(replay.catching_up())
    return archive.inventory()


def stream_running_means(
    spark: SparkSession, data_dir: str, restart_day: date = RESTART_DAY
) -> DataFrame:
    """Maintain and return each user's running means, restarting the query on ``restart_day``."""
    replay = Replay(spark, data_dir, "running-means")
    topic = FolderTopic(spark, replay.path("topic"))
    options = replay.catching_up()
    means = views.RunningUserMeans(spark, replay.path("means"))
    for messages in split_by_arrival(replay.data.messages(), restart_day):
        topic.deliver(messages)
        means.start(read_events(topic, options), options).awaitTermination()
    return means.read()


def stream_continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return each user's unfinished movies, with one trigger per arrival week."""
    replay = Replay(spark, data_dir, "continue-watching")
    topic = FolderTopic(spark, replay.path("topic"))
    options = replay.following()
    unfinished = views.ContinueWatching(spark, replay.path("unfinished"))
    weekly_batches = split_by_arrival_week(replay.data.messages()).values()
    _run_trigger_per_delivery(
        weekly_batches, topic, unfinished.start(read_events(topic, options), options)
    )
    return unfinished.read()


def stream_user_means_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return per-second user means, with one trigger per arrival week and a restart after the first.

    Events behind the watermark are dropped. Each trigger records its drop counts by reason alongside the means.
    """
    return _replay_means_by_week(
        Replay(spark, data_dir, "late-user-means"), ["user_id"]
    ).means("user_id")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-second user and movie means in weekly batches, and return the late events excluded from them."""
    return _replay_means_by_week(
        Replay(spark, data_dir, "late-events"), USER_MOVIE_KEY
    ).late_events.read()


def stream_restate_late_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored late events into the per-second movie means, and return the restated means."""
    audited_means = _replay_means_by_week(
        Replay(spark, data_dir, "restated-means"), ["movie_id"]
    )
    audited_means.restate()
    return audited_means.means("movie_id")


def stream_await_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events from a catalog refreshed weekly, buffering them until their movie appears, and return them all."""
    replay = Replay(spark, data_dir, "awaited-movies")
    catalog = SnapshotTable(spark, replay.path("catalog"), MOVIE_SCHEMA)
    topic = FolderTopic(spark, replay.path("topic"))
    enrichment = DeferredEnrichment(spark, replay.path("events"), catalog.read)
    with running(enrichment.start(topic, replay.following())) as query:
        for monday, messages in split_by_arrival_week(replay.data.messages()).items():
            changes = replay.data.movie_feed().filter(
                F.col("changed_at") < midnight(monday + timedelta(weeks=1))
            )
            catalog.replace(apply_change_feed(replay.data.movies(), changes))
            topic.deliver(messages)
            query.processAllAvailable()
    week_cols = week_start(F.col("arrived_at")).alias("arrival_week"), week_start(
        F.col("stored_at")
    ).alias("stored_week")
    all_events = enrichment.stored().unionByName(
        enrichment.waiting(), allowMissingColumns=True
    )
    return all_events.select(
        *POSITION_COLUMNS, *USER_MOVIE_KEY, *week_cols, *MOVIE_DETAIL_COLUMNS
    )


def stream_table_upkeep(
    spark: SparkSession, data_dir: str, days_to_keep: int = 10
) -> DataFrame:
    """Retain recent events and roll up older ones in weekly batches, then return each movie's means."""
    replay = Replay(spark, data_dir, "table-upkeep")
    topic = FolderTopic(spark, replay.path("topic"))
    events = RecentEvents(spark, replay.path("events"), days_to_keep)
    weekly_batches = split_by_arrival_week(replay.data.messages()).values()
    _run_trigger_per_delivery(
        weekly_batches, topic, events.start(topic, replay.following())
    )
    return events.movie_means()


def stream_catalog_refresh(
    spark: SparkSession, data_dir: str, refresh_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Enrich the stream across a catalog refresh on ``refresh_day``, and return each event with its catalog version."""
    replay = Replay(spark, data_dir, "catalog-refresh")
    topic = FolderTopic(spark, replay.path("topic"))
    catalog = _create_initial_catalog(replay)
    enriched = AppendTable(spark, replay.path("enriched"), routing.ENRICHED_SCHEMA)
    before_refresh, after_refresh = split_by_arrival(
        replay.data.messages(), refresh_day
    )
    changes = replay.data.movie_feed().filter(
        F.col("changed_at") < midnight(refresh_day)
    )
    with running(
        routing.start_enriching(topic, catalog, enriched, replay.following())
    ) as query:
        topic.deliver(before_refresh)
        query.processAllAvailable()
        catalog.replace(apply_change_feed(catalog.read(), changes))
        topic.deliver(after_refresh)
        query.processAllAvailable()
    return enriched.read().select(
        *POSITION_COLUMNS, "user_id", "movie_id", "catalog_no", *MOVIE_DETAIL_COLUMNS
    )


def stream_enrich_restart(
    spark: SparkSession, data_dir: str, restart_day: date = RESTART_DAY
) -> DataFrame:
    """Enrich the stream across an injected failure and restart, and return the events, each written exactly once.

    The first run fails on ``restart_day`` after writing its rows but before committing the batch to the checkpoint.
    """
    replay = Replay(spark, data_dir, "enrich-restart")
    topic = FolderTopic(spark, replay.path("topic"))
    catalog = _create_initial_catalog(replay)
    before_restart, after_restart = split_by_arrival(
        replay.data.messages(), restart_day
    )

    topic.deliver(before_restart)
    failing_table = _FailAfterAppendTable(
        spark, replay.path("enriched"), routing.ENRICHED_SCHEMA
    )
    try:
        routing.start_enriching(
            topic, catalog, failing_table, replay.catching_up()
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_table.has_failed:
            raise

    topic.deliver(after_restart)
    enriched = AppendTable(spark, replay.path("enriched"), routing.ENRICHED_SCHEMA)
    routing.start_enriching(
        topic, catalog, enriched, replay.catching_up()
    ).awaitTermination()
    return enriched.read().select(
        *POSITION_COLUMNS,
        "user_id",
        *MOVIE_DETAIL_COLUMNS,
        "event_type",
        "event_payload",
        "event_time",
    )


class _FailAfterAppendTable(AppendTable):
    has_failed = False

    def append(self, df: DataFrame, write_id: str) -> None:
        super().append(df, write_id)
        self.has_failed = True
        raise InterruptedError("recovery drill: planned failure after a write")


def _create_initial_catalog(replay: Replay) -> SnapshotTable:
    catalog = SnapshotTable(replay.spark, replay.path("catalog"), MOVIE_SCHEMA)
    catalog.replace(replay.data.movies())
    return catalog


def _replay_means_by_week(replay: Replay, keys: Sequence[str]) -> AuditedMeans:
    """Run :class:`AuditedMeans` with one trigger per arrival week, restarting the query after the first week."""
    topic = FolderTopic(replay.spark, replay.path("topic"))
    weekly_batches = list(split_by_arrival_week(replay.data.messages()).values())
    for batches in (weekly_batches[:1], weekly_batches[1:]):
        means = AuditedMeans(replay.spark, replay.path("means"), keys)
        _run_trigger_per_delivery(
            batches, topic, means.start(topic, replay.following())
        )
    return means


def _run_trigger_per_delivery(
    batches: Iterable[DataFrame], topic: FolderTopic, query: StreamingQuery
) -> None:
    with running(query):
        for messages in batches:
            topic.deliver(messages)
            query.processAllAvailable()
