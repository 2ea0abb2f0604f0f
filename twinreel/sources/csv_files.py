"""Readers and writers for CSV event files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinreel.functions.clock import format_time
from twinreel.functions.events import finite_or_null
from twinreel.functions.text import empty_to_null
from twinreel.operators.codec import is_blank_line, with_csv_event
from twinreel.schemas import EVENT_COLUMNS
from twinreel.session import estimate_rows_per_chunk
from twinreel.storage.workspace import staged, staged_briefly

# Column names in the CSV header.
HEADER = ("user_id", "movie_id", "event_type", "event_payload", "timestamp")
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Quotes inside a quoted field are escaped by doubling; there is no other escape character.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_CRLF = "\r\n"


def read_event_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read typed events from CSV files, directories or glob patterns, adding a ``source_file`` column.

    Lines end with LF or CRLF. Each file's first line is its header, and lines containing only spaces are skipped. Every
    other line yields one event, even if malformed. Files are parsed once and staged in the shared directory.
    """
    return _events(staged(_read_parsed_lines(spark, paths), "csv-lines"))


@contextmanager
def reading_event_files(
    spark: SparkSession, paths: str | Sequence[str]
) -> Iterator[DataFrame]:
    """Read events like :func:`read_event_files`, deleting the staged data when the context exits."""
    with staged_briefly(_read_parsed_lines(spark, paths), "csv-lines") as lines_df:
        yield _events(lines_df)


def append_event_files(events_df: DataFrame, path: str) -> None:
    """Append events to a directory as CSV files that :func:`read_event_files` can read.

    Line breaks in ``event_type`` become spaces, so each event stays on one line and large files remain splittable.
    """
    formatted_df = events_df.select(
        "user_id",
        "movie_id",
        empty_to_null(F.translate("event_type", "\r\n", "  ")),
        finite_or_null(F.col("event_payload")),
        format_time(F.col("event_time")),
    )
    writer = (
        formatted_df.toDF(*HEADER)
        .write.mode("append")
        .options(header=True, **_CSV_OPTIONS)
    )
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        path
    )


def restore_files(
    lines_df: DataFrame, path: str, lines_per_part: int | None = None
) -> None:
    """Rebuild CSV files from recorded lines and append them to ``path``, one ``file_id=N`` subdirectory per file.

    Large files are written in parallel as parts of ``lines_per_part`` lines, by default half the lines per task.
    The first part keeps the original header; the other parts get the standard header.
    """
    lines_per_part = lines_per_part or estimate_rows_per_chunk(
        lines_df.sparkSession, lines_df.count()
    )
    parts_df = lines_df.withColumn(
        "part", F.floor((F.col("line_no") - 1) / lines_per_part)
    )
    is_first_in_part = (
        F.row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no"))
        == 1
    )
    header = F.when(is_first_in_part & (F.col("line_no") != 1), ",".join(HEADER))
    text_df = parts_df.withColumn("text", F.concat_ws(_CRLF, header, "line_text"))
    text_df = text_df.sortWithinPartitions("file_id", "part", "line_no").select(
        "file_id", "part", "text"
    )
    text_df.write.mode("append").options(
        maxRecordsPerFile=0, lineSep=_CRLF
    ).partitionBy("file_id", "part").text(path)


def extract_restored_file_id(source_file: Column) -> Column:
    """Extract the original file ID from the path of a part written by :func:`restore_files`."""
    return F.regexp_extract(source_file, r"/file_id=(-?\d+)/part=[^/]*/[^/]*$", 1).cast(
        "bigint"
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``path`` is added, removed or modified."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count}-files-{digest or 0}"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _read_parsed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Spark's CSV reader splits at a bare CR, skips lines of tabs and fails on very many fields, so lines come as text.

    Text has no line numbers. The lines of a file's first block get a ``line_id`` that rises within their task.
    """
    reader = spark.read.schema("value string").options(
        recursiveFileLookup=True, lineSep="\n"
    )
    line = F.make_valid_utf8("value")
    line_without_cr = F.when(
        F.col("value").endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    lines_df = reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("line_id"),
        line_without_cr.alias("line_text"),
    )
    return (
        with_csv_event(lines_df)
        .withColumn("is_blank", is_blank_line())
        .drop("line_text")
    )


def _events(staged_df: DataFrame) -> DataFrame:
    """Select the events from staged lines, dropping headers and blank lines.

    A header has the lowest ``line_id`` in its file. Collecting one ID per file costs less than Spark's file listing.
    """
    headers = (
        staged_df.groupBy("source_file")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
        .collect()
    )
    is_header = F.expr(
        f"coalesce(line_id IN ({', '.join(str(row.line_id) for row in headers) or 'NULL'}), false)"
    )
    return staged_df.filter(~is_header & ~F.col("is_blank")).select(
        "source_file", *EVENT_COLUMNS
    )
