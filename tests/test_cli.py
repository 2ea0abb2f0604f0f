"""Tests for the CLI and job configuration."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from twinreel.cli import main
from twinreel.config import ConfigError, JobConfig
from twinreel.jobs.csv_intake import LineQuarantine
from twinreel.jobs.history_upkeep import (
    DailyMovieMeans,
    EventHistory,
    IncrementalUserMeans,
)
from twinreel.jobs.services import VIEW_NAMES
from twinreel.jobs.serving import ServedMovieMeans
from twinreel.queries import all_queries
from twinreel.sources.csv_files import restore_files
from twinreel.sources.dataset import Dataset
from twinreel.sources.topic import FolderTopic, KafkaTopic
from twinreel.statements import load_statement
from twinreel.streaming.retention import RecentEvents

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def cli(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test SparkSession and stores tables, topics and checkpoints in tmp_path."""
    monkeypatch.setattr("twinreel.cli.build_session", lambda name, conf: spark)
    config = {
        "store": {
            "path": str(tmp_path / "tables"),
            "tables": {"alljoined_batch": "batch_events"},
        },
        "topic": {"path": str(tmp_path / "topics"), "name": "events"},
        "batch": {"csv_path": str(tmp_path / "csv")},
        "stream": {
            "checkpoint": str(tmp_path / "checkpoints"),
            "until_caught_up": True,
        },
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    return lambda *args: main(
        [*map(str, args), "--config", str(tmp_path / "config.json")]
    )


def test_batch_and_stream_pipelines_end_to_end(cli, tmp_path, recorded, capsys):
    events_path = f"{recorded}/interactions.parquet"
    assert cli("audit") == 1
    assert (
        "missing or unreadable tables: movies, batch_events" in capsys.readouterr().err
    )

    assert cli("setup", "--delivery", f"{recorded}/movies.parquet") == 0
    assert cli("export", "--events", events_path, "--output", tmp_path / "csv") == 0
    assert cli("publish", "--events", events_path) == 0
    assert [
        cli(command) for command in ("batch", "stream", "batch", "stream", "audit")
    ] == [0] * 5

    counts = {
        name: int(count)
        for name, count in re.findall(r"\|(\w+) *\|(\d+)", capsys.readouterr().out)
    }
    joined_count_sql = """
        SELECT count(user_id) FROM interactions JOIN movies USING (movie_id)
        WHERE coalesce(length(event_type), 0) <= 6"""
    assert (
        [(counts["batch_events"],)]
        == [(counts["alljoined_stream"],)]
        == collect_sorted_rows(run_sql(recorded, joined_count_sql))
    )
    assert len(counts) == 7 and all(counts.values())

    assert cli("audit", "--rejects") == 0
    assert re.search(r"\|batch_events *\|event_type_too_long", capsys.readouterr().out)


def test_follow_populates_every_view(spark, cli, tmp_path, hostile):
    cli("setup", "--delivery", f"{hostile}/movies.parquet")
    cli("publish", "--events", f"{hostile}/interactions.parquet")
    assert (
        cli(
            "train",
            "--events",
            f"{hostile}/interactions.parquet",
            "--models",
            tmp_path / "models",
        )
        == 0
    )
    assert (
        cli(
            "follow", *VIEW_NAMES, "--output", tmp_path, "--models", tmp_path / "models"
        )
        == 0
    )
    for view in VIEW_NAMES:
        assert (
            spark.read.parquet(*map(str, (tmp_path / view).rglob("*.parquet"))).count()
            > 0
        )
    assert cli("restate", "--means", tmp_path / "late_events") == 0
    assert (tmp_path / "late_events" / "restated_by_user_id").exists()
    assert cli("compact", "--archive", tmp_path / "archive") == 0
    assert spark.read.parquet(str(tmp_path / "archive" / "days")).count() > 0
    assert (
        cli(
            "recommend", "--models", tmp_path / "models", "--output", tmp_path / "lists"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "lists")).count() > 0


def test_follow_fails_when_required_models_are_missing(cli, tmp_path, capsys):
    assert cli("follow", "filled_events", "--output", tmp_path) == 1
    assert (
        cli(
            "follow",
            "rating_alerts",
            "--output",
            tmp_path,
            "--models",
            tmp_path / "models",
        )
        == 1
    )
    assert re.search(
        "needs the folder of the models\n.*no trained models", capsys.readouterr().err
    )


def test_csv_ingestion_is_idempotent(spark, cli, tmp_path, hostile):
    restore_files(Dataset(spark, hostile).csv_lines(), str(tmp_path / "csv"))
    input_args = [
        "--csv",
        tmp_path / "csv",
        "--start-from",
        f"{hostile}/interactions.parquet",
    ]
    for _ in range(2):
        assert cli("merge-history", *input_args, "--output", tmp_path / "history") == 0
        assert (
            cli(
                "update-user-means",
                *input_args,
                "--delivery-no",
                1,
                "--output",
                tmp_path / "means",
            )
            == 0
        )
        assert (
            cli(
                "validate",
                "--lines",
                f"{hostile}/csv_lines.parquet",
                "--delivery-id",
                1,
                "--output",
                tmp_path,
            )
            == 0
        )

    history = EventHistory(spark, str(tmp_path / "history"))
    quarantine = LineQuarantine(spark, str(tmp_path))
    assert_same_rows(history.read(), run_sql(hostile, load_statement("history_merge")))
    assert_same_rows(
        quarantine.quarantined.read(),
        run_sql(hostile, load_statement("csv_validate_quarantine")),
    )
    means_sql = """
        -- uses: history, csv_events
        SELECT user_id, event_type, count(*), avg(event_payload) FROM (FROM history UNION ALL BY NAME FROM csv_events)
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_payload IS NOT NULL
          AND event_type IN ('watch', 'rate') GROUP BY ALL"""
    means_df = IncrementalUserMeans(spark, str(tmp_path / "means")).read()
    assert_same_rows(means_df.drop("last_delivery"), run_sql(hostile, means_sql))


def test_backfill_and_serve_merge_topic_events_into_historical_means(
    spark, cli, tmp_path, hostile
):
    dataset = Dataset(spark, hostile)
    events_path = f"{hostile}/interactions.parquet"
    archive_path = tmp_path / "archive"
    FolderTopic(spark, str(tmp_path / "topics" / "events")).deliver(dataset.messages())
    cli("setup", "--delivery", f"{hostile}/movies.parquet")
    cli("follow", "archive", "--output", tmp_path)
    cli("compact", "--archive", archive_path)
    input_args = [
        "--archive",
        archive_path,
        "--history-end",
        "2024-04-01",
        "--start-from",
        events_path,
    ]
    for _ in range(2):
        assert cli("backfill", *input_args, "--output", tmp_path / "daily") == 0
        assert (
            cli(
                "serve",
                "--events",
                events_path,
                "--cutoff",
                "2024-04-01",
                "--output",
                tmp_path / "served",
            )
            == 0
        )

    daily_means = DailyMovieMeans(spark, str(tmp_path / "daily"))
    assert_same_rows(
        daily_means.read(), run_sql(hostile, load_statement("late_event_backfill"))
    )
    served_means = ServedMovieMeans(spark, str(tmp_path / "served"), date(2024, 4, 1))
    assert_same_rows(
        served_means.read(dataset.movies()),
        run_sql(hostile, load_statement("serving_movie_means")),
    )


def test_event_retention_and_user_erasure(spark, cli, tmp_path, hostile):
    FolderTopic(spark, str(tmp_path / "topics" / "events")).deliver(
        Dataset(spark, hostile).messages()
    )
    cli("setup", "--delivery", f"{hostile}/movies.parquet")
    assert cli("retain", "--days", 10, "--output", tmp_path / "recent") == 0
    recent_events = RecentEvents(spark, str(tmp_path / "recent"), 10)
    assert_same_rows(
        recent_events.movie_means(),
        run_sql(hostile, load_statement("stream_table_upkeep")),
    )

    table_args = ["--history", tmp_path / "history", "--means", tmp_path / "means"]
    input_args = [
        "--requests",
        f"{hostile}/erasure_requests.parquet",
        "--start-from",
        f"{hostile}/interactions.parquet",
    ]
    assert cli("erase", *table_args, *input_args) == 0
    means_df = spark.read.parquet(str(tmp_path / "means")).drop("version")
    assert_same_rows(means_df, run_sql(hostile, load_statement("user_erasure")))


def test_arguments_override_the_configured_topic_and_tables(cli, tmp_path, hostile):
    overrides = ["--topic", "other", "--tables", tmp_path / "elsewhere"]
    cli("publish", "--events", f"{hostile}/interactions.parquet", *overrides)
    assert [topic_dir.name for topic_dir in (tmp_path / "topics").iterdir()] == [
        "other"
    ]
    assert (tmp_path / "elsewhere").exists() and not (tmp_path / "tables").exists()


def test_exported_files_can_be_loaded(spark, cli, tmp_path, hostile):
    cli(
        "export",
        "--events",
        f"{hostile}/interactions.parquet",
        "--output",
        tmp_path / "csv",
    )
    assert (
        cli(
            "load",
            "--landing",
            tmp_path / "csv",
            "--output",
            tmp_path / "loaded",
            "--run-no",
            1,
        )
        == 0
    )
    expected = run_sql(
        hostile, "SELECT count(user_id) FROM interactions WHERE movie_id IS NOT NULL"
    )
    assert_same_rows(
        [(spark.read.parquet(str(tmp_path / "loaded" / "events")).count(),)], expected
    )


def test_queries_can_be_listed_and_run(spark, cli, tmp_path, hostile, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        cli("query", "type_means", "--data", hostile, "--output", tmp_path / "result")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(hostile, load_statement("type_means")),
    )


def test_live_config_reads_password_from_environment(spark, monkeypatch):
    config = JobConfig.load(str(REPO_ROOT / "conf" / "live.json"))
    monkeypatch.delenv(config.store.password_env, raising=False)
    with pytest.raises(ConfigError, match="is not set"):
        config.store.open(spark)
    # Dummy password for this test.
    monkeypatch.setenv(config.store.password_env, "made-up")
    database = config.store.open(spark).database
    assert database.options["password"] == "made-up" and "made-up" not in repr(database)
    assert isinstance(config.topic.open(spark), KafkaTopic)
    assert (
        config.stream.intake_limit,
        config.stream.trigger_seconds,
        config.stream.until_caught_up,
    ) == (20, 10, False)


@pytest.mark.parametrize(
    ("sections", "needed", "complaint"),
    [
        ({"stor": {}}, "store", "unknown sections: stor"),
        ({}, "batch", "needs a section 'batch'"),
        ({"store": {}}, "store", "either a path or a url"),
        (
            {"store": {"path": "tables", "tables": {"films": "x"}}},
            "store",
            "unknown tables: films",
        ),
        ({"topic": {"name": "events"}}, "topic", "either brokers or a path"),
        ({"stream": {"checkpoint": "here", "trigger": 5}}, "stream", "trigger"),
        ({"stream": {}}, "stream", "checkpoint"),
        ({"stream": {"checkpoint": "here", "intake_limit": 0}}, "stream", "at least 1"),
        (
            {"batch": {"csv_path": "files", "archive_path": "archive"}},
            "batch",
            "either a csv_path or an archive_path",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(sections, needed, complaint):
    with pytest.raises(ConfigError, match=complaint):
        getattr(JobConfig(sections), needed)
