"""Tests for tables, stores and the shared staging folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, assert_same_rows, create_df, get_physical_plan
from twinreel.schemas import MOVIE_SCHEMA
from twinreel.storage import tables
from twinreel.storage.folders import Folder
from twinreel.storage.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
    format_trigger_id,
)
from twinreel.storage.workspace import (
    clustered,
    removing_workspaces,
    get_shared_folder,
    staged,
    staged_briefly,
)

KEY_VALUE_SCHEMA = "key int, value string"
JOINED_ROWS = [
    (2**40, ' A "B", かな ', 1999, 7.5, "évalué", -3, NOON),
    (None,) * 7,
    (1, "", 0, 0.0, "", 0, NOON),
]


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("lost")).isNull())


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    df = create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    with pytest.raises(Exception, match="lost"):
        table.append(inject_failure(df), "day/1")
    for write_id in ("day/1", "day/1", "2"):
        table.append(df, write_id)
    assert_same_rows(table.read(), [(1, "a"), (1, "a")])
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2
    assert not list(tmp_path.glob("table/_draft*"))


def test_failed_replace_preserves_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(table.read()))
    assert_same_rows(table.read(), [(1, "old")])
    table.replace(table.read().withColumn("value", F.lit("new")))
    assert_same_rows(table.read(), [(1, "new")])
    assert_same_rows(table.read(version=1), [(1, "old")])


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.replace_partitions(
        create_df(spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], KEY_VALUE_SCHEMA)
    )
    table.replace_partitions(create_df(spark, [(2, "e"), (3, "f")], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "e"), (3, "f"), (None, "d")])
    assert_same_rows(table.read(only=[2, 9]), [(2, "e")])
    assert (
        len(list(tmp_path.glob("*/key=1"))) == len(list(tmp_path.glob("*/key=2"))) == 1
    )


def test_partition_can_be_emptied_and_prune_only_reports_files_from_earlier_run(
    spark, tmp_path
):
    PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key").replace_partitions(
        create_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA)
    )
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.replace_partitions(create_df(spark, [], KEY_VALUE_SCHEMA), including=[2])
    assert_same_rows(table.read(), [(1, "a")])
    assert (
        table.prune()
        == [str(file.parent) for file in tmp_path.glob("*/key=2/*.parquet")]
        != []
    )


def test_compaction_bounds_folder_count_and_keeps_appends_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    df = spark.range(1, numPartitions=1)
    for batch_id in range(1, 113):
        table.append(
            df.withColumn("id", F.lit(batch_id)),
            format_trigger_id("stream-1", batch_id),
        )
        assert len(table.folder.names()) < 2 * tables.MERGE_AT_FOLDERS
    reopened_table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 57, 100, 110, 112):
        reopened_table.append(df, format_trigger_id("stream-1", batch_id))
    assert len(list(tmp_path.glob("*/*.parquet"))) == 4
    assert not reopened_table.holds(
        format_trigger_id("stream-1", 113)
    ) and not reopened_table.holds(format_trigger_id("stream-2", 57))
    for stored_df in (
        reopened_table.read(),
        spark.read.parquet(str(tmp_path)).select("id"),
    ):
        assert_same_rows(stored_df, spark.range(1, 113))


def test_read_survives_compaction_within_grace_period(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AT_FOLDERS", 2)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, grace_seconds=3_600)
    table.append(
        create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), format_trigger_id("stream", 1)
    )
    pre_compaction_df = table.read()
    table.append(
        create_df(spark, [(2, "b")], KEY_VALUE_SCHEMA), format_trigger_id("stream", 2)
    )
    assert (
        pre_compaction_df.count(),
        table.read().count(),
        len(table.read().inputFiles()),
    ) == (1, 2, 1)


def test_crash_during_compaction_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AT_FOLDERS", 2)
    monkeypatch.setattr(Folder, "withdraw", None)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"])
    with pytest.raises(TypeError):
        for batch_id in (1, 3):
            table.append(
                create_df(spark, [(batch_id, "a")], KEY_VALUE_SCHEMA),
                format_trigger_id("stream", batch_id),
            )
    assert_same_rows(table.read(), [(1, "a"), (3, "a")])
    assert len(table.leftovers()) == 2


def test_upsert_inserts_updates_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for step in range(12):
        changes = [(step % 5, f"v{step}", False), ((step + 2) % 5, None, step % 2 == 0)]
        table.upsert(
            create_df(spark, changes, f"{KEY_VALUE_SCHEMA}, removed boolean"),
            f"write-{step}",
        )
        table.compact(min_versions=4)
        table.upsert(
            create_df(spark, [(99, "repeat")], KEY_VALUE_SCHEMA), f"write-{step}"
        )
        expected.update({key: (value, removed) for key, value, removed in changes})
        assert_same_rows(
            table.read(),
            [(key, value) for key, (value, removed) in expected.items() if not removed],
        )
    assert len(table.folder.names()) <= 8


def test_compaction_retains_versions_from_earlier_runs(spark, tmp_path):
    df = create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(df, "earlier")
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for step in range(3):
        table.upsert(df, f"later-{step}")
        table.compact()
    assert table.holds("earlier")
    assert not table.holds("later-0")


def test_compaction_without_pruning_retains_write_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for step in range(3):
        table.upsert(
            create_df(spark, [(1, f"v{step}")], KEY_VALUE_SCHEMA), f"write-{step}"
        )
        table.compact(prune=False)
    assert table.holds("write-0")
    assert_same_rows(table.read(), [(1, "v2")])


def test_publish_rejects_existing_name(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("version", spark.range(1).write.parquet)
    with pytest.raises(FileExistsError):
        folder.publish("version", spark.range(5).write.parquet)
    assert spark.read.parquet(folder.child("version")).count() == 1


def test_intermediate_results_are_staged_in_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in staged(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_staging_table_is_deleted_on_failure(spark):
    with pytest.raises(KeyError), staged_briefly(
        spark.range(3), "numbers"
    ) as staged_df:
        folder = Folder(spark, staged_df.inputFiles()[0].rpartition("/")[0])
        assert folder.exists() and staged_df.count() == 3
        raise KeyError
    assert not folder.exists()


def test_cleanup_removes_only_workspaces_created_inside_context(spark):
    outer_df = staged(spark.range(3), "numbers")
    with removing_workspaces():
        folder = Folder(
            spark, staged(outer_df, "copy").inputFiles()[0].rpartition("/")[0]
        )
        assert folder.exists()
    assert not folder.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_grouping_by_clustering_key_avoids_shuffle(spark):
    clustered_df = clustered(
        spark.range(100).withColumn("key", F.col("id") % 7), ["key"], 3
    )
    assert "Exchange" not in get_physical_plan(clustered_df.groupBy("key").count())
