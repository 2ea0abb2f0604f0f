"""Read and write WARC archives as one row per record chunk, keeping rows and buffers bounded for any payload size.

The chunk table is keyed by ``record_id`` and a zero-based ``chunk_no``. ``data`` holds the chunk's payload bytes, and
``warc_head`` and ``http_head`` hold the record's headers. A record without a payload has one empty chunk.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinreel.llm.files import (
    open_output_file,
    open_input_file,
    part_file_name,
    publish_folder,
    write_partitions,
)
from twinreel.llm.rows import stored
from twinreel.llm.tasks import map_partitions
from twinreel.llm.warc_format import (
    LINE_END,
    Chunk,
    field_pattern,
    read_chunks,
    write_record,
)
from twinreel.operators.lookup import large_lookup_join

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
PAGE_ID_FIELD = "X-Page-ID"

_READ_SCHEMA = """
    file string, record_id string, chunk_no bigint, warc_head string, http_head binary, data binary,
    is_last boolean, bytes_so_far bigint, digest_so_far string, is_intact boolean
"""
_BYTES_PER_BATCH = 4 << 20
# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Convert each row of ``pages`` (``page_id``, ``url``, ``html``) to a chunked WARC record dated ``date`` or now.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes the ``response``, and the rest become ``revisit`` records that
    refer to it and have no payload. Null IDs sort lowest and ties go to the larger URL. Among duplicate rows, only one
    becomes the response. A missing URL is written as ``about:blank``, and line breaks, tabs and spaces in URLs are
    percent-encoded.

    Payloads are shuffled only once, after map-side deduplication. Revisit records are built from digests alone.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload,
    )
    is_dedup_candidate = (
        F.length("payload") >= min_revisit_bytes if min_revisit_bytes else F.lit(True)
    )
    # Use SHA-256 as the deduplication key, because SHA-1 collisions can be crafted.
    candidates = payloads.where(is_dedup_candidate).withColumn(
        "content", F.sha2("payload", 256)
    )
    originals = candidates.groupBy("content").agg(
        F.max("page").alias("page"), F.first("payload").alias("payload")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    small_payloads = payloads.where(~is_dedup_candidate).withColumn(
        "content", _hash_columns(F.col("page"), F.sha1("payload"), row_id)
    )
    responses = originals.unionByName(small_payloads).withColumns(
        {**_payload_metadata_columns(), "record_id": _record_id(F.col("content"))}
    )

    page_key = F.struct("page", row_id).alias("copy")
    digests = stored(
        candidates.withColumns(_payload_metadata_columns()).select(
            "content", *_payload_metadata_columns(), page_key
        ),
        "payload-digests",
    )
    payload_counts = digests.groupBy("content").agg(
        F.max("copy").alias("original"), F.count("*").alias("n_copies")
    )
    duplicates = large_lookup_join(
        digests,
        stored(payload_counts.where(F.col("n_copies") > 1), "repeated-payloads"),
        ["content"],
    )
    revisits = duplicates.where(
        F.col("copy.serial") != F.col("original.serial")
    ).select(
        "copy.page",
        *_payload_metadata_columns(),
        F.lit(b"").alias("payload"),
        _record_id(_hash_columns(F.col("content"), F.col("copy"))).alias("record_id"),
        _record_id(F.col("content")).alias("refers_to"),
        _target_uri(F.col("original.page.url")).alias("original_url"),
    )
    return _split_into_chunks(
        responses.unionByName(revisits, allowMissingColumns=True),
        chunk_bytes,
        date or datetime.now(),
    )


def write_page_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write the records from :func:`pages_to_chunks` to the new folder ``path``. Empty input gives an empty folder."""
    write_archives(
        pages_to_chunks(pages, min_revisit_bytes, chunk_bytes), path, in_order=True
    )


def write_archives(
    chunks: DataFrame,
    path: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 4,
) -> None:
    """Write a chunk table to the new folder ``path`` as ``.warc.gz`` files that roll over after ``archive_bytes``.

    Chunks are repartitioned and sorted by record unless ``in_order`` indicates they are already ordered within their
    partitions, as in the output of :func:`pages_to_chunks` and :func:`read_archives`. Each record is one gzip member
    at compression ``level``, and its length and digest are validated during the write. The folder is published only
    when complete and contains each record exactly once, even if tasks are retried.
    """
    chunks = chunks.select(*Chunk._fields)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_dataset(folder: str) -> None:
        write_partitions(
            chunks, folder, partial(_write_files, archive_bytes, level), "name string"
        )

    publish_folder(chunks.sparkSession, path, write_dataset)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all plain or gzipped WARC files at ``path`` into a chunk table that includes the source ``file``.

    ``bytes_so_far`` and the base32 SHA-1 ``digest_so_far`` are cumulative over the payload, so the ``is_last`` row
    describes the whole record. On that row, ``is_intact`` indicates whether the digest matches the declared one, and
    is null if it can't be verified. A truncated or non-WARC file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))
    return map_partitions(
        files, partial(_read_files, schema, chunk_bytes), _READ_SCHEMA
    )


def warc_field(name: str) -> Column:
    """Extract a header field from ``warc_head`` by case-insensitive name, or null if it is missing or empty."""
    return F.nullif(
        F.rtrim(F.regexp_extract("warc_head", field_pattern(name), 1)), F.lit("")
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and digest are computed from the bytes read. A revisit takes them from the referenced response, whose page ID
    is in ``refers_to``. All three are null if that response is missing.
    """
    records = chunks.where("is_last").select(
        warc_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field("WARC-Target-URI").alias("url"),
        F.coalesce(warc_field("WARC-Refers-To"), "record_id").alias("holder"),
    )
    records = stored(records, "archived-records")
    responses = records.where(F.col("record_type") == "response")
    response_lookup = responses.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    revisits = records.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    pages = large_lookup_join(
        revisits, response_lookup, ["holder"], "left"
    ).unionByName(responses, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _payload_metadata_columns() -> dict[str, Column]:
    return {"payload_bytes": F.length("payload"), "sha1": F.sha1("payload")}


def _hash_columns(*columns: Column) -> Column:
    return F.sha2(F.struct(*columns).cast("string"), 256)


def _record_id(hex_digest: Column) -> Column:
    """Build a UUIDv8 (the version for custom hashes) URN from the leading digits of a hex digest."""
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(_DEFAULT_URL))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert every ten hex digits to eight base32 digits, then map Spark's alphabet to the RFC 4648 alphabet."""
    digits = F.concat(
        *[
            F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def _split_into_chunks(
    records: DataFrame, chunk_bytes: int, date: datetime
) -> DataFrame:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("payload_bytes"),
    }
    records = records.withColumn(
        "http_head", _format_header("HTTP/1.1 200 OK", http_fields).cast("binary")
    )
    is_revisit = F.col("refers_to").isNotNull()
    timestamp = f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(F.col("page.url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        PAGE_ID_FIELD: F.col("page.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("http_head").cast("long") + F.length("payload"),
    }
    with_headers = records.select(
        "record_id",
        _format_header("WARC/1.1", warc_fields).alias("warc_head"),
        "http_head",
        "payload",
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    exploded = with_headers.select(
        "*", F.posexplode(chunk_starts).alias("chunk_no", "start")
    )
    data = F.substring("payload", F.col("start"), chunk_bytes).alias("data")
    return exploded.select(
        "record_id", F.col("chunk_no").cast("long"), "warc_head", "http_head", data
    )


def _write_files(
    archive_bytes: int, level: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(max_chunksize=16)
    )
    chunks = (
        Chunk(**row) for sub_batch in sub_batches for row in sub_batch.to_pylist()
    )
    for file_index, first_chunk in enumerate(chunks):
        name = part_file_name(file_index, ".warc.gz")
        with open_output_file(f"{folder}/{name}") as stream:
            write_record(stream, first_chunk, chunks, level)
            while stream.tell() < archive_bytes and (next_chunk := next(chunks, None)):
                write_record(stream, next_chunk, chunks, level)
        yield pa.record_batch({"name": [name]})


def _read_files(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_input_file(path) as file:
            for fields in read_chunks(file, chunk_bytes):
                rows.append((path, *fields))
                buffered_bytes += sum(
                    len(field) for field in fields if isinstance(field, (bytes, str))
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
