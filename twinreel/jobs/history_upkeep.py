"""Tables initialized from the event history and updated incrementally as new events arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.functions.clock import month_start
from twinreel.functions.events import event_date, has_ids, has_timestamp
from twinreel.operators.means import (
    TOTALS_SCHEMA,
    mean_payload,
    filter_aggregatable_events,
    merge_totals,
    aggregate_payloads,
)
from twinreel.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from twinreel.storage.tables import (
    COMPACT_AT_VERSIONS,
    AppendTable,
    KeyedTable,
    PartitionedTable,
)
from twinreel.storage.workspace import cached, staged_briefly


class EventHistory:
    """The full event history, partitioned by month, with each event tagged with its ``origin``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EVENT_SCHEMA}, origin string, event_month date"
        self.table = AppendTable(
            spark, path, schema, partition_by=["event_month"], cluster_by=event_date()
        )

    def start_from(self, events: DataFrame) -> None:
        """Load the historical events as is, including duplicates."""
        self._append(events, "history", write_id="history")

    def merge(self, events: DataFrame, origin: str) -> None:
        """Insert distinct events that have both IDs and a timestamp and are not already in the history.

        Only the incoming events' month partitions are read, and only their dates are compared.
        """
        with cached(
            events.filter(has_ids() & has_timestamp()).select(*EVENT_COLUMNS)
        ) as incoming:
            days = [
                day for (day,) in incoming.select(event_date()).distinct().collect()
            ]
            date_filter = F.col("event_month").isin(
                {day.replace(day=1) for day in days}
            ) & event_date().isin(days)
            existing = (
                self.table.read()
                .filter(date_filter)
                .select(*EVENT_COLUMNS, F.lit(True).alias("is_stored"))
            )
            # Unlike an anti join, an aggregation treats nulls as equal and deduplicates before the shuffle.
            merged = incoming.withColumn("is_stored", F.lit(False)).unionByName(
                existing
            )
            new = (
                merged.groupBy(*EVENT_COLUMNS)
                .agg(F.max("is_stored").alias("is_stored"))
                .filter(~F.col("is_stored"))
            )
            self._append(new, origin, write_id=uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Return the full event history."""
        return self.table.read().drop("event_month")

    def _append(self, events: DataFrame, origin: str, write_id: str) -> None:
        metadata_columns = {
            "origin": F.lit(origin),
            "event_month": month_start(F.col("event_time")),
        }
        self.table.append(events.withColumns(metadata_columns), write_id)


class IncrementalUserMeans:
    """Mean payload per user and event type, without imputation, updated from numbered event batches."""

    _KEYS = ("user_id", "event_type")

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"user_id bigint, event_type string, {TOTALS_SCHEMA}, last_delivery int"
        )
        self.table = KeyedTable(spark, path, schema, self._KEYS)

    def add(self, events: DataFrame, delivery_no: int) -> None:
        """Upsert running totals for only the users in this batch. Skip a ``delivery_no`` that was already applied."""
        write_id = f"delivery-{delivery_no}"
        if self.table.holds(write_id):
            return
        with staged_briefly(
            aggregate_payloads(filter_aggregatable_events(events), self._KEYS),
            "delivery",
        ) as deltas:
            totals = self.table.read(among=deltas).unionByName(
                deltas, allowMissingColumns=True
            )
            self.table.upsert(
                merge_totals(totals, self._KEYS).withColumn(
                    "last_delivery", F.lit(delivery_no)
                ),
                write_id,
            )
        self.table.compact(COMPACT_AT_VERSIONS, prune=False)

    def read(self) -> DataFrame:
        """Return the means, each with the number of the last batch that updated it."""
        return self.table.read().select(
            *self._KEYS,
            "n_events",
            mean_payload().alias("avg_payload"),
            "last_delivery",
        )


class DailyMovieMeans:
    """Mean payload per movie, day and event type, without imputation, partitioned by date.

    Each row tracks on-time (historical) and late totals separately. A backfill overwrites the late totals instead of
    incrementing them, which makes it idempotent.
    """

    _KEYS = ("event_date", "movie_id", "event_type")
    _SCHEMA = (
        "event_date date, movie_id bigint, event_type string, "
        "n_timely bigint, timely_sum double, n_late bigint, late_sum double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, self._SCHEMA, "event_date")

    def is_empty(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.table.folder.names()

    def start_from(self, events: DataFrame) -> None:
        """Initialize the daily partitions from historical events."""
        late_defaults = {"n_late": F.lit(0), "late_sum": F.lit(0.0)}
        self.table.replace_partitions(
            self._daily(events, "timely").withColumns(late_defaults)
        )

    def backfill(self, late_events: DataFrame) -> None:
        """Overwrite the affected partitions. ``late_events`` must include all late events so far for those dates."""
        with cached(self._daily(late_events, "late")) as late_totals:
            days = [
                day for (day,) in late_totals.select("event_date").distinct().collect()
            ]
            existing = self.table.read(only=days).drop("n_late", "late_sum")
            updated = existing.join(late_totals, list(self._KEYS), "full")
            self.table.replace_partitions(
                updated.fillna(0, ["n_timely", "timely_sum", "n_late", "late_sum"])
            )

    def read(self) -> DataFrame:
        """Return the means over on-time and late events combined, with the late event count."""
        n_events = F.col("n_timely") + F.col("n_late")
        mean = (F.col("timely_sum") + F.col("late_sum")) / n_events
        return self.table.read().select(
            *self._KEYS, n_events.alias("n_events"), "n_late", mean.alias("avg_payload")
        )

    def _daily(self, events: DataFrame, label: str) -> DataFrame:
        dated = (
            filter_aggregatable_events(events)
            .filter(has_timestamp())
            .withColumn("event_date", event_date())
        )
        payload = F.col("event_payload").cast("double")
        return dated.groupBy(*self._KEYS).agg(
            F.count("*").alias(f"n_{label}"), F.sum(payload).alias(f"{label}_sum")
        )
