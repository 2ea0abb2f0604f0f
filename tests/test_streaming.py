"""Tests for streaming views across multiple micro-batches, restarting the query between batches."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_same_rows,
    after_noon,
    delete_last_commit,
    create_df,
    collect_sorted_rows,
    publish_events,
)
from twinreel.schemas import MESSAGE_SCHEMA, MOVIE_SCHEMA, STREAM_EVENT_SCHEMA
from twinreel.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from twinreel.storage.tables import AppendTable
from twinreel.streaming import routing, views
from twinreel.streaming.archive import MessageArchive
from twinreel.streaming.events import read_events
from twinreel.streaming.repeats import start_deduplicating
from twinreel.streaming.runner import append_to_folder, for_each_batch, await_queries

HOUR, DAY = 3600, 86_400


@pytest.fixture
def events(topic, options):
    return read_events(topic, options)


@pytest.fixture
def movies(spark):
    return create_df(
        spark,
        [(movie_id, f"Movie {movie_id}", 1999, 7.5, None) for movie_id in range(1, 20)],
        MOVIE_SCHEMA,
    )


@pytest.fixture
def run(spark, topic, options, tmp_path):
    """Publish events, run an append-mode stream until it has caught up, and return the query and its full output."""

    def run_once(stream_df, *input_events):
        publish_events(topic, *input_events)
        query = append_to_folder(stream_df, str(tmp_path / "output"), "view", options)
        query.awaitTermination()
        return query, spark.read.schema(stream_df.schema).parquet(
            str(tmp_path / "output")
        )

    return run_once


@pytest.fixture
def update(topic, options, events):
    """Publish events and update a view, then restart the query to replay its last micro-batch."""

    def update_and_replay(view, *input_events):
        publish_events(topic, *input_events)
        view.start(events, options).awaitTermination()
        delete_last_commit(Path(options.checkpoint))
        view.start(events, options).awaitTermination()
        return view.read()

    return update_and_replay


def count_state_rows(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


@pytest.fixture
def deduplicate(spark, topic, options, events, tmp_path):
    """Publish events, deduplicate until the stream has caught up, and return the query and its full output."""
    deduplicated_table = AppendTable(
        spark, str(tmp_path / "distinct"), STREAM_EVENT_SCHEMA
    )

    def run_once(*input_events):
        publish_events(topic, *input_events)
        query = start_deduplicating(events, deduplicated_table, options)
        query.awaitTermination()
        return query, deduplicated_table.read()

    return run_once


def test_deduplication_state_survives_restart_then_expires(deduplicate):
    deduplicate((1, 1, None, None, 0), (1, 1, None, None, 0))
    query, stored_df = deduplicate((" 01", 1, None, None, 0), (1, 1, None, None, 100))
    assert_same_rows(
        stored_df.select("event_time"), [(after_noon(0),), (after_noon(100),)]
    )
    assert count_state_rows(query) == 1
    assert deduplicate((1, 1, None, None, 0), (1, 1, None, None, 100))[1].count() == 2


def test_deduplication_keeps_event_when_failed_batch_is_retried(
    deduplicate, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", None)
        deduplicate((1, 1, "rate", 5, 0))
    assert_same_rows(deduplicate((1, 1, "rate", 5, 0))[1], [(1, 1, "rate", 5, NOON)])


def test_all_job_queries_stop_when_one_fails(spark, events, topic, options):
    def fail_write(batch_df, write_id):
        raise ConnectionError("store went away")

    publish_events(topic, (1, 1, "rate", 5, 0))
    long_running_options = replace(options, until_caught_up=False, trigger_seconds=0.1)
    writers = {"healthy": lambda batch_df, write_id: None, "failing": fail_write}
    with pytest.raises(StreamingQueryException, match="store went away"):
        await_queries(
            (
                for_each_batch(events, write, name, long_running_options)
                for name, write in writers.items()
            ),
            long_running_options,
        )
    assert spark.streams.active == []


def test_running_means_include_late_and_null_timestamp_events(spark, tmp_path, update):
    view = views.RunningUserMeans(spark, str(tmp_path / "view"))
    assert_same_rows(
        update(view, (1, 1, "rate", None, None)), [(1, "rate", 1, None, None)]
    )
    update(view, (1, 1, "rate", 2, DAY))
    assert_same_rows(
        update(view, (1, 1, "rate", 5, 0)), [(1, "rate", 3, 3.5, after_noon(DAY))]
    )


def test_out_of_order_watch_event_does_not_relist_finished_movie(
    spark, tmp_path, update
):
    view = views.ContinueWatching(spark, str(tmp_path / "view"))
    for percent, offset_seconds, is_listed in [
        (30, 0, True),
        (90, 100, False),
        (60, 50, False),
        (5, 101, True),
    ]:
        assert_same_rows(
            update(view, (1, 1, "watch", percent, offset_seconds)),
            [(1, 1, percent, after_noon(offset_seconds))] * is_listed,
        )


def test_trending_rank_includes_watches_from_earlier_batches(
    spark, tmp_path, movies, update
):
    view = views.TrendingCharts(spark, str(tmp_path / "view"), movies)
    update(
        view, *[(1, movie_id, "watch", 5, 0) for movie_id in (*range(1, 13), 99, 99)]
    )
    charts_df = update(view, (1, 12, "watch", 5, 1))
    expected_ranking = [
        (1, 12, 2),
        *[(movie_id + 1, movie_id, 1) for movie_id in range(1, 10)],
    ]
    expected = [
        (after_noon(-6 * HOUR * window_offset), *row)
        for window_offset in range(4)
        for row in expected_ranking
    ]
    assert_same_rows(charts_df.drop("movie_name"), expected)


def test_each_message_is_routed_exactly_once_after_batch_replay(
    spark, tmp_path, topic, options
):
    valid_table = AppendTable(spark, str(tmp_path / "good"), routing.GOOD_EVENT_SCHEMA)
    dead_letter_table = AppendTable(
        spark, str(tmp_path / "dead"), routing.DEAD_LETTER_SCHEMA
    )
    for user_id in (1, 2):
        publish_events(topic, (user_id, 1, "rate", 5, 0), (user_id, 1, "rate", 11, 0))
        routing.start_validating(
            topic, valid_table, dead_letter_table, options
        ).awaitTermination()
        delete_last_commit(Path(options.checkpoint))
    assert_same_rows(
        valid_table.read().select("user_id", "event_payload"), [(1, 5), (2, 5)]
    )
    assert_same_rows(
        dead_letter_table.read().select("msg_value"),
        [(f"{user_id},1,rate,11,{NOON}".encode(),) for user_id in (1, 2)],
    )


def test_compaction_copies_each_archived_message_once(spark, tmp_path, topic, options):
    archive = MessageArchive(spark, str(tmp_path / "archive"))
    for compaction_count in (1, 2):
        for _ in range(2):
            publish_events(topic, (1, 1, "rate", 5, 0), (1, None, "rate", 5, None))
            archive.start(topic, options).awaitTermination()
            delete_last_commit(Path(options.checkpoint))
        archive.compact(options)
        assert (
            len(list(Path(archive.days).glob("event_date=2024-04-02/*.parquet")))
            == compaction_count
        )
    assert_same_rows(archive.read().select(*topic.read().columns), topic.read())
    daily_counts_df = archive.inventory().select(
        "event_date", "n_messages", "n_with_ids"
    )
    assert_same_rows(daily_counts_df, [(date(2024, 4, 2), 4, 4), (None, 4, 0)])


def test_rate_limited_stream_caps_batch_size_and_reads_in_arrival_order(
    spark, tmp_path, options
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), segment_messages=10)
    batches = []
    topic.deliver_in_order(
        create_df(
            spark,
            [(n % 3, 100 - n, after_noon(7 * n), b"") for n in range(50)],
            MESSAGE_SCHEMA,
        )
    )
    arrivals_df = topic.read_stream(intake_limit=20).select("arrived_at")
    for_each_batch(
        arrivals_df,
        lambda batch_df, _: batches.append(batch_df.collect()),
        "intake",
        options,
    ).awaitTermination()
    assert [sorted(batch) for batch in batches] == [
        [(after_noon(7 * n),) for n in range(start, min(start + 20, 50))]
        for start in (0, 20, 40)
    ]
    with pytest.raises(ValueError, match="one segment"):
        topic.read_stream(intake_limit=9)


def test_batch_from_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, topic, options, events
):
    table = AppendTable(spark, str(tmp_path / "table"), "user_id bigint")
    publish_events(topic, (1, 1, "rate", 5, 0))
    for name in ("first", "second"):
        run_options = replace(options, checkpoint=str(tmp_path / name))
        for_each_batch(events, table.append, "users", run_options).awaitTermination()
    assert table.read().count() == 2


def test_kafka_reader_options_set_earliest_offsets_and_rate_limit(spark):
    assert KafkaTopic(spark, "broker.example.com:9092", "events").reader_options(
        intake_limit=20
    ) == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "20",
    }
    strict_options = KafkaTopic(
        spark, "broker.example.com:9092", "events", {"failOnDataLoss": "true"}
    ).reader_options()
    assert strict_options["failOnDataLoss"] == "true"
    assert "maxOffsetsPerTrigger" not in strict_options


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp_ntz"
    records_df = create_df(spark, [(b"1,2", 3, 2**40, NOON)], schema)
    messages_df = from_kafka_records(
        records_df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    )
    assert messages_df.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages_df) == [(3, 2**40, NOON, b"1,2")]
