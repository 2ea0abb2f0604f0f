"""Watermarked mean aggregations, with an exact audit trail of the events they exclude."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import StreamOptions
from twinreel.functions.clock import interval
from twinreel.functions.events import has_timestamp
from twinreel.operators.means import (
    TOTALS_SCHEMA,
    mean_payload,
    merge_totals,
    aggregate_payloads,
)
from twinreel.operators.viewing import USER_MOVIE_KEY
from twinreel.schemas import ARRIVAL_COLUMNS, POSITION_SCHEMA, STREAM_EVENT_SCHEMA
from twinreel.session import run_concurrently, create_literal_df
from twinreel.sources.topic import MessageSource
from twinreel.storage.tables import AppendTable, SnapshotTable, parse_trigger_no
from twinreel.storage.workspace import cached
from twinreel.streaming.events import read_events
from twinreel.streaming.runner import for_each_batch
from twinreel.streaming.windows import totals_per_second

_PER_SECOND_TOTALS_SCHEMA = (
    f"event_type string, event_time timestamp_ntz, {TOTALS_SCHEMA}"
)
_LATE_EVENT_SCHEMA = f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, {STREAM_EVENT_SCHEMA}, watermark_time timestamp_ntz"
_REPORT_SCHEMA = "trigger_no bigint, n_events bigint, n_without_time bigint, n_late bigint, newest_time timestamp_ntz"


class AuditedMeans:
    """Maintains per-second ``totals`` for each of ``keys``, plus ``late_events`` and a ``report``, under ``path``.

    Every event with both ids is aggregated, stored as late, or counted as missing a timestamp. The report has one row
    per trigger with events, which accounts for all three cases and records the maximum event time. Each trigger derives
    its watermark from earlier report rows, as Spark does from its checkpoint, so the two agree after any restart. The
    tables are tied to a single checkpoint.

    Means are stored as sums and counts, so :meth:`restate` can merge in late events without rereading the topic.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = USER_MOVIE_KEY
    ):
        self.spark = spark
        schemas = {key: f"{key} bigint, {_PER_SECOND_TOTALS_SCHEMA}" for key in keys}
        self.totals = {
            key: AppendTable(spark, f"{path}/by_{key}", schemas[key]) for key in keys
        }
        self.corrections = {
            key: SnapshotTable(spark, f"{path}/restated_by_{key}", schemas[key])
            for key in keys
        }
        self.late_events = AppendTable(spark, f"{path}/late_events", _LATE_EVENT_SCHEMA)
        self.report = AppendTable(spark, f"{path}/report", _REPORT_SCHEMA)

    def start(self, source: MessageSource, options: StreamOptions) -> StreamingQuery:
        """Start a single query that consumes the topic and writes the totals, late events and report."""
        events = read_events(source, options, origin=ARRIVAL_COLUMNS)
        totals = totals_per_second(events, list(self.totals), options.watermark_seconds)
        combined = events.unionByName(totals, allowMissingColumns=True)
        return for_each_batch(
            combined,
            partial(self._store, options.watermark_seconds),
            "accounted_means",
            options,
        )

    def means(self, key: str) -> DataFrame:
        """Return counts and means per ``key``, event type and finalized second, with the latest restatement applied."""
        corrections = self.corrections[key].read()
        totals = _join_on_group(
            self.totals[key].read(), corrections, key, "anti"
        ).unionByName(corrections)
        return totals.select(
            *_get_group_columns(key), "n_events", mean_payload().alias("avg_payload")
        )

    def restate(self) -> None:
        """Write corrected totals for every second that has late events, as if they had arrived on time.

        Only the affected rows are aggregated, and they go to tables that the stream never writes to. This is therefore
        idempotent and safe to run concurrently with the stream.
        """
        for key, corrections in self.corrections.items():
            with cached(
                aggregate_payloads(self.late_events.read(), _get_group_columns(key))
            ) as late_totals:
                on_time_totals = _join_on_group(
                    self.totals[key].read(), late_totals, key, "semi"
                )
                corrections.replace(
                    merge_totals(
                        on_time_totals.unionByName(late_totals), _get_group_columns(key)
                    )
                )

    def _store(self, delay_seconds: int, batch: DataFrame, write_id: str) -> None:
        trigger_no = parse_trigger_no(write_id)
        is_event = F.col("n_events").isNull()
        watermark = self._newest_time_before(trigger_no) - interval(delay_seconds)
        is_late = is_event & (F.col("event_time") <= watermark)
        with cached(batch):
            # This action also updates the state store, which is required even if all writes committed before a crash.
            n_totals, *summary = batch.agg(
                *map(
                    F.count_if,
                    (~is_event, is_event, is_event & ~has_timestamp(), is_late),
                ),
                F.max(F.when(is_event, F.col("event_time"))).cast("string"),
            ).first()
            n_events, _, n_late, _ = summary
            writes = [
                *[
                    (table, batch.filter(~is_event).dropna(subset=key), n_totals)
                    for key, table in self.totals.items()
                ],
                (
                    self.late_events,
                    batch.filter(is_late).withColumn("watermark_time", watermark),
                    n_late,
                ),
                (
                    self.report,
                    create_literal_df(
                        self.spark, [(trigger_no, *summary)], _REPORT_SCHEMA
                    ),
                    n_events,
                ),
            ]
            run_concurrently(
                self.spark,
                [
                    partial(table.append, df, write_id)
                    for table, df, count in writes
                    if count
                ],
            )

    def _newest_time_before(self, trigger_no: int) -> Column:
        prior_reports = self.report.read().filter(F.col("trigger_no") < trigger_no)
        return F.lit(
            prior_reports.agg(F.max("newest_time").cast("string")).first()[0]
        ).cast("timestamp_ntz")


def _get_group_columns(key: str) -> list[str]:
    return [key, "event_type", "event_time"]


def _join_on_group(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join on the group columns, treating null event types as equal. Groups are unique on both sides."""
    return left.join(
        right,
        [left[name].eqNullSafe(right[name]) for name in _get_group_columns(key)],
        how,
    )
