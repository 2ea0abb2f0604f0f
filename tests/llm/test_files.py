"""Files that tasks write come from exactly one attempt of each task."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from twinreel.llm import files


def write_with_dying_workers(path: str) -> None:
    """Each task's first worker dies amid its third file, and the second attempt needs only one file."""

    def write(place, batches):
        attempt = TaskContext.get().attemptNumber()
        n_rows = sum(map(len, batches))
        for number in range(1 if attempt else 3):
            name = files.part_file_name(number, ".txt")
            with files.open_output_file(f"{place}/{name}") as stream:
                stream.write(f"attempt {attempt}, {n_rows} rows".encode())
                if number == 2:
                    os._exit(1)
            yield pa.record_batch({"name": [name]})

    spark = (
        SparkSession.builder.master("local[2,2]")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    rows = spark.range(10, numPartitions=2)
    files.publish_folder(
        spark,
        path,
        lambda folder: files.write_partitions(rows, folder, write, "name string"),
    )


def test_nothing_is_left_of_an_attempt_whose_worker_died(tmp_path):
    # The shared session doesn't retry tasks, so this takes a process of its own.
    program = f"import {__name__} as tests; tests.write_with_dying_workers({str(tmp_path / 'a b')!r})"
    subprocess.run(
        [sys.executable, "-c", program],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=300,
    )
    found = {file.name: file.read_text() for file in (tmp_path / "a b").iterdir()}
    assert found == dict.fromkeys(
        ["part-0000000-00000.txt", "part-0000001-00000.txt"], "attempt 1, 5 rows"
    )
    assert os.listdir(tmp_path) == ["a b"]


def test_a_move_can_be_repeated_but_a_missing_file_is_an_error(tmp_path):
    def move(name):
        list(
            files._move_files(
                folder, [pa.record_batch({"place": [f"{folder}/_try"], "name": [name]})]
            )
        )

    folder = f"file:{tmp_path}"
    with files.open_output_file(f"{folder}/_try/part") as stream:
        stream.write(b"whole")
    for _ in range(2):
        move("part")
        assert (tmp_path / "part").read_bytes() == b"whole"
    with pytest.raises(OSError):
        move("other")
