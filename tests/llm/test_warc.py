"""Test that pages round-trip through WARC archives byte for byte, in chunks of bounded size."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from twinreel.llm import warc
from twinreel.llm.warc_format import Chunk, read_chunks, write_record

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE_TEXT = "é" + generate_text(1, 60_000)
# Synthetic test data, including a URL and a page body that attempt WARC header injection.
EDGE_CASE_PAGES = [
    (
        1,
        "http://a.example/x y\r\nWARC-Type: forged",
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/é", LARGE_TEXT),
    (5, "http://b.example/", LARGE_TEXT),
    (None, "http://c.example/", LARGE_TEXT),
    (6, "http://d.example/", "twice"),
    (6, "http://d.example/", "twice"),
    (6, "http://d.example/", "x" * 100_000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def described(page: tuple, refers_to: int | None = None) -> tuple:
    payload = (page[2] or "").encode()
    return (
        page[0],
        len(payload),
        digest(payload),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def build_resource_record(payload: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Record-ID: <a>",
        f"content-length:{len(payload)}",
        *extra_headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "odd pages"
    warc.write_page_archives(
        with_clashing_columns(create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)),
        str(path),
        chunk_bytes=50_000,
    )
    return path


@pytest.mark.usefixtures("either_join")
def test_duplicate_payloads_are_written_as_revisit_records(spark, archives):
    pages_df = warc.summarize_archived_pages(warc.read_archives(spark, str(archives)))
    refers_to_ids = [None, 3, None, 5, None, 5, None, 6, None]
    assert_same_rows(
        pages_df.drop("url"), map(described, EDGE_CASE_PAGES, refers_to_ids)
    )
    assert {"about:blank", "http://a.example/x%20y%0D%0AWARC-Type:%20forged"} < {
        row.url for row in pages_df.collect()
    }


def test_each_gzip_member_is_a_valid_warc_record(archives):
    record_ids = []
    for content in (file.read_bytes() for file in archives.glob("*.warc.gz")):
        while content:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            content = decompressor.unused_data
            assert version == "WARC/1.1" and re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"]
            )
            assert (
                block.startswith(b"HTTP/1.1 200")
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert (
                ("WARC-Profile" in fields)
                == ("WARC-Refers-To" in fields)
                == (fields["WARC-Type"] == "revisit")
            )
            record_ids.append(uuid.UUID(fields["WARC-Record-ID"].strip("<>")))
    assert len(set(record_ids)) == len(record_ids) == len(EDGE_CASE_PAGES)


def test_chunks_include_cumulative_digest(spark, archives):
    chunks_df = warc.read_archives(spark, str(archives), chunk_bytes=30_001).filter(
        warc.warc_field("x-page-id") == "5"
    )
    accumulated = b""
    for chunk_no, chunk in enumerate(chunks_df.orderBy("chunk_no").collect()):
        accumulated += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            chunk_no,
            len(accumulated),
            digest(accumulated),
        )
        assert len(chunk.data) <= 30_001 and chunk.is_last == bool(chunk.is_intact) == (
            accumulated == LARGE_TEXT.encode()
        )
    assert accumulated == LARGE_TEXT.encode()


def test_shuffled_chunks_round_trip(spark, archives, tmp_path):
    chunks_df = warc.read_archives(spark, str(archives), chunk_bytes=20_000)
    warc.write_archives(
        chunks_df.repartition(3, "chunk_no"), str(tmp_path / "copy"), archive_bytes=1
    )
    assert len(list((tmp_path / "copy").iterdir())) == len(EDGE_CASE_PAGES)
    copied_df = warc.read_archives(spark, str(tmp_path / "copy"), chunk_bytes=20_000)
    assert collect_sorted_rows(copied_df.drop("file")) == collect_sorted_rows(
        chunks_df.drop("file")
    )


def test_missing_chunk_fails_write_and_leaves_no_output_dir(spark, archives, tmp_path):
    chunks_df = warc.read_archives(spark, str(archives), chunk_bytes=20_000).filter(
        F.col("chunk_no") != 1
    )
    with pytest.raises(Exception, match="lacks chunk 1"):
        warc.write_archives(chunks_df, str(tmp_path / "copy"))
    assert not (tmp_path / "copy").exists()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_page_archives(
        create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        str(tmp_path / "pages"),
        min_revisit_bytes=6,
    )
    chunks_df = warc.read_archives(spark, str(tmp_path / "pages"))
    refers_to_ids = [None, None, None, 5, None, 5, None, None, None]
    assert_same_rows(
        warc.summarize_archived_pages(chunks_df).drop("url"),
        map(described, EDGE_CASE_PAGES, refers_to_ids),
    )
    assert chunks_df.select("record_id").distinct().count() == len(EDGE_CASE_PAGES)


def test_large_record_is_written_and_read_with_bounded_memory(tmp_path):
    header = f"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: {1_000 << 16}\r\n\r\n"
    chunks = (
        Chunk("<a>", chunk_no, header, b"", bytes(1 << 16)) for chunk_no in range(1_000)
    )
    tracemalloc.start()
    with open(tmp_path / "huge", "wb") as stream:
        write_record(stream, next(chunks), chunks, level=1)
    with open(tmp_path / "huge", "rb", buffering=0) as file:
        n_chunks = sum(1 for _ in read_chunks(file, 1 << 16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 1_000 and peak_bytes < 4 << 20


def test_reads_uncompressed_third_party_files_and_verifies_digests():
    digest_header = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'abc').hexdigest()}"
    content = (
        build_resource_record(b"abc", digest_header)
        + build_resource_record(b"abd", digest_header)
        + build_resource_record(b"")
    )
    assert [(row[4], row[-1]) for row in read_chunks(io.BytesIO(content), 9)] == [
        (b"abc", True),
        (b"abd", False),
        (b"", None),
    ]


# Deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        build_resource_record(b"abcdef")[:-7],
        gzip.compress(build_resource_record(b"abc"))[:-12],
        b"<html>",
    ],
)
def test_corrupt_file_raises(content):
    with pytest.raises((EOFError, ValueError)):
        list(read_chunks(io.BytesIO(content), 4))


def test_empty_table_produces_no_records(spark, tmp_path):
    warc.write_page_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
