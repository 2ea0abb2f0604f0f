"""Tests for jobs on small inputs, covering restarts, reruns and failures."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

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
from tests.synthetic import CSV_HEADER
from twinreel.jobs.catalog_upkeep import MergedCatalog
from twinreel.jobs.csv_intake import FileLoader, LineQuarantine
from twinreel.jobs.history_upkeep import DailyMovieMeans
from twinreel.jobs.serving import ServedMovieMeans
from twinreel.operators.codec import parse_csv_lines
from twinreel.plans.queries import event_fates
from twinreel.schemas import EVENT_SCHEMA, FEED_SCHEMA, MOVIE_SCHEMA
from twinreel.session import settings
from twinreel.sources.dataset import Dataset
from twinreel.streaming.events import read_events

KILN = ("Kiln", 1999, 7.5)
CSV = f"""{CSV_HEADER}
1,2,watch,50,{NOON}
1,2,watch,50,{after_noon(5)}
,3,watch,80,{NOON}
1,2,watch
1,9,rate,7,{NOON}
1,2,trailer,7,{NOON}
"""


@pytest.fixture
def movies(spark):
    return create_df(spark, [(2, *KILN, "Zed")], MOVIE_SCHEMA)


@pytest.fixture
def csv_path(tmp_path):
    (tmp_path / "events.csv").write_text(CSV)
    return str(tmp_path / "events.csv")


def test_loader_ingests_file_exactly_once_after_ledger_write_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "day [1] 50%.csv").write_text(CSV)
    loader = FileLoader(
        spark, str(landing_dir), str(tmp_path / "tables"), files_per_batch=2
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loader.ledger, "append", None)
        loader.load_new_files(1)
    assert loader.events.read().count() == 5

    for filename, content in {
        "copy.csv": CSV,
        "header.csv": CSV_HEADER,
        "more.csv": CSV,
    }.items():
        (landing_dir / filename).write_text(content)
    loader.load_new_files(2)
    (landing_dir / "restored.csv").write_text(CSV)
    os.utime(landing_dir / "restored.csv", (1e9, 1e9))
    for run_no in (3, 4):
        loader.load_new_files(run_no)
    assert_same_rows(
        loader.report().drop("source_file"), [(2, 6, 5)] * 3 + [(2, 0, 0), (3, 6, 5)]
    )


def test_loader_skips_empty_file(spark, tmp_path):
    loader = FileLoader(spark, str(tmp_path / "landing"), str(tmp_path / "tables"))
    loader.landing.write_note("empty.csv", "")
    loader.load_new_files(1)
    assert loader.events.read().isEmpty()


def test_every_line_is_accepted_or_quarantined(spark, tmp_path, hostile):
    lines_df = Dataset(spark, hostile).csv_lines()
    quarantine = LineQuarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.sort(lines_df, "delivery")
    accepted_df, quarantined_df = (
        table.read().select("file_id", "line_no")
        for table in (quarantine.accepted, quarantine.quarantined)
    )
    assert_same_rows(
        accepted_df.union(quarantined_df),
        parse_csv_lines(lines_df).select("file_id", "line_no"),
    )


def test_stale_change_does_not_restore_withdrawn_movie(spark, tmp_path, movies):
    catalog = MergedCatalog(spark, str(tmp_path))
    catalog.start_from(movies)
    for change_id, withdrawn, offset_seconds, expected in [
        (5, True, 10, []),
        (9, False, 9, []),
        (6, None, 10, [(2, 6)]),
    ]:
        catalog.merge(
            create_df(
                spark,
                [(change_id, 2, *KILN, None, withdrawn, after_noon(offset_seconds))],
                FEED_SCHEMA,
            ),
            str(change_id),
        )
        assert_same_rows(catalog.read().select("movie_id", "change_id"), expected)


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def make_rating(day, payload):
        return 1, 2, "rate", payload, datetime(2024, 3, day)

    daily_means = DailyMovieMeans(spark, str(tmp_path))
    daily_means.start_from(
        create_df(spark, [make_rating(1, 2.0), make_rating(2, 4.0)], EVENT_SCHEMA)
    )
    for _ in range(2):
        daily_means.backfill(
            create_df(
                spark,
                [make_rating(2, 7.0), make_rating(2, 7.0), make_rating(3, 9.0)],
                EVENT_SCHEMA,
            )
        )
        expected = [
            (date(2024, 3, 1), 1, 0, 2.0),
            (date(2024, 3, 2), 3, 2, 6.0),
            (date(2024, 3, 3), 1, 1, 9.0),
        ]
        assert_same_rows(daily_means.read().drop("movie_id", "event_type"), expected)
    assert len(list(tmp_path.glob("*/event_date=2024-03-01"))) == 1


def test_advancing_cutoff_moves_days_from_stream_view_to_batch_view(
    spark, tmp_path, movies, topic, options
):
    history_df = create_df(
        spark,
        [(1, 2, "rate", 2.0, after_noon(-86_400)), (1, 2, "rate", 4.0, NOON)],
        EVENT_SCHEMA,
    )
    publish_events(
        topic,
        (1, 2, "rate", 2, -86_400),
        (1, 2, "rate", 4, 0),
        (1, 2, "rate", 9, 86_400),
    )
    for cutoff, expected_counts in [
        (date(2024, 4, 2), (1, 2)),
        (date(2024, 4, 3), (2, 1)),
    ]:
        served_means = ServedMovieMeans(spark, str(tmp_path / "views"), cutoff)
        served_means.build_batch_view(history_df)
        served_means.start_stream_view(
            read_events(topic, options), options
        ).awaitTermination()
        assert_same_rows(
            served_means.read(movies), [(2, "rate", "Kiln", *expected_counts, 5.0)]
        )
        delete_last_commit(Path(options.checkpoint))
