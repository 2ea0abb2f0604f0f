"""CSV ingestion: exactly-once file loading, and line validation with a quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.config import StreamOptions
from twinreel.operators.cleaning import drop_without_ids
from twinreel.operators.codec import validate_csv_lines
from twinreel.operators.fitting import split_by_reason
from twinreel.schemas import EVENT_SCHEMA
from twinreel.session import run_concurrently
from twinreel.sources.csv_files import (
    FILE_LISTING_SCHEMA,
    escape_glob_path,
    reading_event_files,
)
from twinreel.storage.folders import Folder
from twinreel.storage.tables import AppendTable
from twinreel.streaming.runner import for_each_batch


class FileLoader:
    """Loads each new file in the ``landing`` directory into an event table under ``path`` exactly once.

    A stream over the directory listing discovers new files in micro-batches of at most ``files_per_batch`` and
    replays the unfinished batch after a crash. The event and ledger writes are both idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        path: str,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.landing = Folder(spark, landing)
        self.files_per_batch = files_per_batch
        self.events = AppendTable(
            spark, f"{path}/events", f"source_file string, {EVENT_SCHEMA}"
        )
        self.ledger = AppendTable(
            spark,
            f"{path}/loaded_files",
            "source_file string, run_no int, rows_read bigint",
        )
        self._options = StreamOptions(f"{path}/checkpoints", until_caught_up=True)

    def load_new_files(self, run_no: int) -> None:
        """Load unprocessed files, dropping events with a missing ID, and record the files under ``run_no``."""
        self.landing.create()
        reader = self.spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
        # By default Spark ignores files over a week older than the newest one, which could skip restored files.
        reader = reader.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        )
        files = reader.load(self.landing.path).select(
            "path", F.col("_metadata.file_path").alias("source_file")
        )
        for_each_batch(
            files, partial(self._load, run_no), "new_files", self._options
        ).awaitTermination()

    def report(self) -> DataFrame:
        """Return the run number, rows read and rows stored for each loaded file."""
        stored_counts = (
            self.events.read()
            .groupBy("source_file")
            .agg(F.count("*").alias("rows_stored"))
        )
        return (
            self.ledger.read()
            .join(stored_counts, "source_file", "left")
            .fillna(0, ["rows_stored"])
        )

    def _load(self, run_no: int, files: DataFrame, write_id: str) -> None:
        paths = [escape_glob_path(file.path) for file in files.collect()]
        if not paths:
            return
        with reading_event_files(self.spark, paths) as events:
            self.events.append(drop_without_ids(events), write_id)
            read_counts = events.groupBy("source_file").agg(
                F.count("*").alias("rows_read")
            )
            loaded_files = files.join(read_counts, "source_file", "left").fillna(
                0, ["rows_read"]
            )
            self.ledger.append(
                loaded_files.withColumn("run_no", F.lit(run_no)), write_id
            )


class LineQuarantine:
    """Two tables under ``path``: events parsed from valid CSV lines, and raw invalid lines with a rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        key_schema = "file_id bigint, line_no bigint"
        self.accepted = AppendTable(
            spark, f"{path}/accepted", f"{key_schema}, {EVENT_SCHEMA}"
        )
        self.quarantined = AppendTable(
            spark,
            f"{path}/quarantined",
            f"{key_schema}, reason string, line_text string",
        )

    def sort(self, lines: DataFrame, delivery_id: str) -> None:
        """Route each event line to either the accepted or the quarantine table. Idempotent per ``delivery_id``."""
        valid, invalid = split_by_reason(validate_csv_lines(lines))
        writes = [
            partial(self.accepted.append, valid, delivery_id),
            partial(self.quarantined.append, invalid, delivery_id),
        ]
        run_concurrently(self.spark, writes)
