"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import synthetic
from twinreel.config import StreamOptions
from twinreel.operators.skew import MIN_SKEWED_ROWS_CONF
from twinreel.sources.topic import FolderTopic


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a DST gap on 2024-03-31, to expose any time zone dependence.

    Skewed keys are detected by their fraction of rows alone, so small tables take the same code paths as large ones.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .appName("twinreel-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config(MIN_SKEWED_ROWS_CONF, "0")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    """A recorded dataset that is large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data sets sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small synthetic dataset with many ties, hot keys and malformed values."""
    return synthetic.write_dataset(
        tmp_path_factory.mktemp("hostile"), **synthetic.generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset whose tables have no rows."""
    return synthetic.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    """An empty topic."""
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def options(tmp_path: Path) -> StreamOptions:
    """Options for a stream that stops when it has caught up, so that every run after the first is a restart."""
    return StreamOptions(str(tmp_path / "checkpoints"), until_caught_up=True)
