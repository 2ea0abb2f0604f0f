"""An event table with time-based retention that rolls up expired events to keep all-time means exact."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.operators.cleaning import drop_without_ids
from twinreel.operators.codec import decode_messages
from twinreel.operators.means import (
    TOTALS_SCHEMA,
    mean_payload,
    merge_totals,
    aggregate_payloads,
)
from twinreel.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_COLUMNS,
    POSITION_SCHEMA,
    STREAM_EVENT_SCHEMA,
)
from twinreel.session import run_concurrently, create_literal_df
from twinreel.sources.topic import MessageSource
from twinreel.storage.folders import Folder
from twinreel.storage.tables import AppendTable, SnapshotTable
from twinreel.storage.workspace import cached
from twinreel.streaming.runner import for_each_batch

_EVENT_SCHEMA = f"arrived_at timestamp_ntz, {POSITION_SCHEMA}, {STREAM_EVENT_SCHEMA}"
_KEYS = ["movie_id", "event_type"]


class RecentEvents:
    """Stores events from the last ``days_to_keep`` arrival days, and totals of all older events, under ``path``.

    Each day is a separate table that compacts its small files as it grows. The totals are labeled with the last day
    they include, and readers load only later days. Expiry is thus a single atomic rename, so stopping at any point
    neither loses nor double-counts an event. Files of expired days and superseded totals are then removed if this run
    wrote them; :meth:`prune` lists those left by earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, days_to_keep: int):
        self.spark = spark
        self.days_to_keep = days_to_keep
        self.totals = SnapshotTable(
            spark,
            f"{path}/totals",
            f"movie_id bigint, event_type string, {TOTALS_SCHEMA}",
        )
        self._folder = Folder(spark, f"{path}/days")
        self._tables: dict[date, AppendTable] = {}

    def start(self, source: MessageSource, options: StreamOptions) -> StreamingQuery:
        """Consume the topic. Only events with both ids are stored, but any message can advance the retention cutoff."""
        messages = decode_messages(source.read_stream(options.intake_limit)).select(
            *ARRIVAL_COLUMNS, *EVENT_COLUMNS
        )
        return for_each_batch(messages, self._store, "recent_events", options)

    def read(self) -> DataFrame:
        """Return the events within the retention period."""
        return self._events(self._last_expiry()[0], date.max)

    def movie_means(self) -> DataFrame:
        """Return retained and expired counts, earliest retained arrival and all-time mean per movie and event type."""
        retained_aggs = F.count("*").alias("n_kept"), F.min("arrived_at").alias(
            "oldest_kept"
        )
        totals = aggregate_payloads(self.read(), _KEYS, *retained_aggs).unionByName(
            self.totals.read(), allowMissingColumns=True
        )
        merge_aggs = F.sum(F.coalesce("n_kept", F.lit(0))).alias("n_kept"), F.min(
            "oldest_kept"
        ).alias("oldest_kept")
        n_expired = (F.col("n_events") - F.col("n_kept")).alias("n_expired")
        mean = mean_payload().alias("avg_payload")
        return merge_totals(totals, _KEYS, *merge_aggs).select(
            *_KEYS, "n_kept", n_expired, "oldest_kept", mean
        )

    def prune(self) -> list[str]:
        """Remove obsolete folders written by this run, and return those from other runs, which are safe to remove."""
        expired_days = self._days(date.min, self._last_expiry()[0])
        for day in expired_days:
            self._folder.withdraw(str(day))
            self._tables.pop(day, None)
        return [
            self._folder.child(str(day))
            for day in expired_days
            if self._folder.exists(str(day))
        ] + self.totals.prune()

    def _store(self, messages: DataFrame, write_id: str) -> None:
        arrival_day, (prev_cutoff, prev_write_id) = (
            F.col("arrived_at").cast("date"),
            self._last_expiry(),
        )
        with cached(messages):
            days = [day for (day,) in messages.select(arrival_day).distinct().collect()]
            cutoff = max(
                [prev_cutoff, *(day - timedelta(self.days_to_keep) for day in days)]
            )
            events = drop_without_ids(messages)
            retained = {
                day: events.filter(arrival_day == day).hint("rebalance")
                for day in days
                if day > cutoff
            }
            run_concurrently(
                self.spark,
                [
                    partial(self._created(day).append, df, write_id)
                    for day, df in retained.items()
                ],
            )

            if prev_write_id != write_id and (
                cutoff > prev_cutoff or len(retained) < len(days)
            ):
                expired_events = self._events(prev_cutoff, cutoff).unionByName(
                    events.filter(arrival_day <= cutoff)
                )
                totals = merge_totals(
                    self.totals.read().unionByName(
                        aggregate_payloads(expired_events, _KEYS)
                    ),
                    _KEYS,
                )
                self.totals.replace(totals, label=f"{cutoff}_{write_id}")
        self.prune()

    def _last_expiry(self) -> tuple[date, str]:
        """Return the last day included in the totals and the id of the write that produced them."""
        day, _, write_id = self.totals.label().partition("_")
        return date.fromisoformat(day) if day else date.min, write_id

    def _days(self, after: date, until: date) -> list[date]:
        return [
            day
            for day in map(date.fromisoformat, self._folder.names())
            if after < day <= until
        ]

    def _events(self, after: date, until: date) -> DataFrame:
        daily_dfs = [self._table(day).read() for day in self._days(after, until)]
        return reduce(
            DataFrame.union,
            daily_dfs or [create_literal_df(self.spark, [], _EVENT_SCHEMA)],
        )

    def _table(self, day: date) -> AppendTable:
        if day not in self._tables:
            self._tables[day] = AppendTable(
                self.spark, self._folder.child(str(day)), _EVENT_SCHEMA
            )
        return self._tables[day]

    def _created(self, day: date) -> AppendTable:
        if not self._folder.exists(str(day)):
            self._folder.publish(
                str(day), lambda staging_path: Folder(self.spark, staging_path).create()
            )
        return self._table(day)
