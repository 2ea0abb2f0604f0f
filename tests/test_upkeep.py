"""Failure recovery tests for late events, deferred enrichment, retention and erasure."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    delete_last_commit,
    create_df,
    publish_events,
)
from twinreel.jobs.erasure import ErasableHistory
from twinreel.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, MOVIE_SCHEMA
from twinreel.session import settings
from twinreel.storage.folders import Folder
from twinreel.storage.tables import SnapshotTable
from twinreel.streaming.lateness import AuditedMeans
from twinreel.streaming.retention import RecentEvents
from twinreel.streaming.waiting import DeferredEnrichment

DAY = 86_400


def create_catalog_df(spark, *movie_ids):
    return create_df(
        spark,
        [(movie_id, f"Movie {movie_id}", 1999, 7.5, None) for movie_id in movie_ids],
        MOVIE_SCHEMA,
    )


def test_late_events_are_counted_and_stored_across_crashes(
    spark, tmp_path, topic, options
):
    def run_stream():
        means = AuditedMeans(spark, str(tmp_path / "means"))
        with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
            query = means.start(topic, options)
        query.awaitTermination()
        return means

    publish_events(
        topic, (1, 1, "rate", 2, 0), (1, 1, "rate", 4, 60), (1, 1, "rate", 4, None)
    )
    run_stream()
    publish_events(
        topic,
        *[(3, 1, "rate", 7, 40)] * 3,
        (4, 1, "rate", 8, 41),
        (None, 1, "rate", 1, 0),
        (5, 2, "rate", 1, 61),
    )
    run_stream()
    delete_last_commit(Path(options.checkpoint))
    publish_events(topic, (6, 1, None, None, 41))
    run_stream()
    delete_last_commit(Path(options.checkpoint))
    means = run_stream()

    assert_same_rows(
        means.report.read().drop("trigger_no"),
        [
            (3, 1, 0, after_noon(60)),
            (5, 0, 3, after_noon(61)),
            (1, 0, 1, after_noon(41)),
        ],
    )
    assert_same_rows(
        means.late_events.read().select("user_id", "watermark_time"),
        [(3, after_noon(40))] * 3 + [(6, after_noon(41))],
    )
    assert_same_rows(
        means.means("user_id"),
        [(1, "rate", after_noon(0), 1, 2.0), (4, "rate", after_noon(41), 1, 8.0)],
    )
    assert_same_rows(
        means.means("movie_id"),
        [(1, "rate", after_noon(0), 1, 2.0), (1, "rate", after_noon(41), 1, 8.0)],
    )


def test_repeated_restatement_counts_each_late_event_once(
    spark, tmp_path, topic, options
):
    def ingest_and_restate(*events):
        publish_events(topic, *events)
        means.start(topic, options).awaitTermination()
        means.restate()
        return means.means("movie_id")

    means = AuditedMeans(spark, str(tmp_path / "means"), ["movie_id"])
    on_time_events = [
        (1, 1, "rate", 2, 0),
        (1, 1, "rate", None, 0),
        (1, 1, None, 1, 0),
        (1, 1, "rate", 4, 60),
    ]
    assert_same_rows(
        ingest_and_restate(*on_time_events),
        [(1, "rate", after_noon(0), 2, 2.0), (1, None, after_noon(0), 1, 1.0)],
    )
    assert_same_rows(
        ingest_and_restate((2, 1, "rate", 7, 0)),
        [(1, "rate", after_noon(0), 3, 4.5), (1, None, after_noon(0), 1, 1.0)],
    )
    expected = [
        (1, "rate", after_noon(0), 3, 4.5),
        (1, None, after_noon(0), 2, 2.0),
        (2, "watch", after_noon(5), 1, None),
    ]
    assert_same_rows(
        ingest_and_restate((2, 1, None, 3, 0), (2, 2, "watch", None, 5)), expected
    )


def test_deferred_event_is_emitted_once_when_catalog_changes_before_replay(
    spark, tmp_path, topic, options
):
    def run_stream(*movie_ids):
        enrichment = DeferredEnrichment(
            spark,
            str(tmp_path / "events"),
            lambda: create_catalog_df(spark, *movie_ids),
        )
        enrichment.start(topic, options).awaitTermination()
        return [
            sorted(row.user_id for row in df.collect())
            for df in (enrichment.stored(), enrichment.waiting())
        ]

    publish_events(
        topic,
        (10, 1, "rate", 5, 0),
        (20, 2, "rate", 5, None),
        (20, 2, "rate", 5, None),
        (30, 3, None, None, 0),
    )
    assert run_stream(1) == [[10], [20, 20, 30]]
    publish_events(topic, (None, None, None, None, None))
    assert run_stream(2) == [[10, 20, 20], [30]]
    delete_last_commit(Path(options.checkpoint))
    publish_events(topic, (40, 2, "rate", 5, 0))
    assert run_stream(3) == [[10, 20, 20, 30], [40]]


@pytest.mark.parametrize(
    ("owner", "step"), [(SnapshotTable, "replace"), (Folder, "withdraw")]
)
def test_crash_during_expiry_preserves_means(
    spark, tmp_path, topic, options, monkeypatch, owner, step
):
    recent_events = RecentEvents(spark, str(tmp_path / "events"), days_to_keep=2)

    def run_stream(*arrivals):
        messages = [
            (0, day, after_noon(day * DAY), f"1,1,rate,{payload},".encode())
            for day, payload in arrivals
        ]
        topic.deliver(create_df(spark, messages, MESSAGE_SCHEMA))
        recent_events.start(topic, options).awaitTermination()

    run_stream((0, 1), (1, 2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, None)
        run_stream((2, 6))
    assert_same_rows(
        recent_events.movie_means().selectExpr("n_kept + n_expired", "avg_payload"),
        [(3, 3.0)],
    )
    run_stream((3, 7), (0, 9))
    assert_same_rows(
        recent_events.movie_means(), [(1, "rate", 2, 3, after_noon(2 * DAY), 5.0)]
    )
    assert recent_events.prune() == []
    assert [
        len(list(tmp_path.glob(f"events/{name}/*"))) for name in ("days", "totals")
    ] == [2, 1]


@pytest.fixture
def history(spark, tmp_path):
    events = [
        (1, 1, "rate", 2.0),
        (2, 1, "rate", None),
        (2**32 + 1, 1, "rate", 8.0),
        (None, 1, "rate", 4.0),
    ]
    events += [(1, None, "pause", 1.0)]
    history = ErasableHistory(spark, str(tmp_path / "history"), str(tmp_path / "means"))
    history.start_from(
        create_df(spark, [(*event, NOON) for event in events], EVENT_SCHEMA),
        create_catalog_df(spark, 1),
    )
    return history


def test_retry_completes_interrupted_erasure_and_purges_user_data(
    spark, tmp_path, history, monkeypatch
):
    requests_df = create_df(spark, [(1,), (1,), (None,), (77,)], "user_id bigint")
    movies_df = create_catalog_df(spark, 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SnapshotTable, "replace", None)
        history.erase(requests_df, movies_df)
    assert history.erase(requests_df, movies_df) == []
    files = sorted(tmp_path.rglob("*.parquet"))
    assert (
        history.erase(requests_df, movies_df) == []
        and sorted(tmp_path.rglob("*.parquet")) == files
    )

    expected_means = [
        ("type", None, 3, 6.0),
        ("user", 2, 1, 6.0),
        ("user", 2**32 + 1, 1, 8.0),
        ("movie", 1, 2, 7.0),
    ]
    assert_same_rows(history.means.read().drop("event_type"), expected_means)
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(rows) == 3 + len(expected_means) and all(
        row.get("user_id") != 1 for row in rows
    )


def test_later_run_reports_exactly_the_folders_still_containing_erased_rows(
    spark, tmp_path, history
):
    reopened_history = ErasableHistory(
        spark, history.events.folder.path, history.means.folder.path
    )
    stale_folders = reopened_history.erase(
        create_df(spark, [(2,)], "user_id bigint"), create_catalog_df(spark, 1)
    )
    assert reopened_history.events.read().filter("user_id = 2").isEmpty()

    def contains_erased_user(file):
        return any(
            2 in (row.get("user_id"), row.get("id_value"))
            for row in pq.ParquetFile(file).read().to_pylist()
        )

    assert set(stale_folders) == {
        str(file.parent)
        for file in tmp_path.rglob("*.parquet")
        if contains_erased_user(file)
    }
