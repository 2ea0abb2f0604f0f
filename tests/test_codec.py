"""Tests for encoding and decoding messages and CSV lines. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import NOON, assert_same_rows, create_df, collect_sorted_rows
from tests.synthetic import CSV_HEADER
from twinreel import session
from twinreel.operators import codec
from twinreel.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LINE_SCHEMA,
    STREAM_EVENT_SCHEMA,
)
from twinreel.sources.csv_files import (
    append_event_files,
    fingerprint_files,
    read_event_files,
    restore_files,
)

TIMESTAMP_TEXT = "2024-04-02 12:00:00"
NULL_EVENT = (None,) * 5

MESSAGE_CASES = [
    (f"1,2,watch,50,{TIMESTAMP_TEXT}".encode(), (1, 2, "watch", 50, NOON), None),
    (f" +1 ,-2,rate, 07 ,{TIMESTAMP_TEXT}".encode(), (1, -2, "rate", 7, NOON), None),
    (f"1,2,rate,,{TIMESTAMP_TEXT}".encode(), (1, 2, "rate", None, NOON), None),
    (
        b"1,2,rate,3,2024-03-31 02:30:00",
        (1, 2, "rate", 3, datetime(2024, 3, 31, 2, 30)),
        None,
    ),
    (None, NULL_EVENT, "empty"),
    (b"", NULL_EVENT, "empty"),
    (f"1,2,watch,50,{TIMESTAMP_TEXT},".encode() + b"\xff", NULL_EVENT, "encoding"),
    (b"1,2,watch", (1, 2, "watch", None, None), "field_count"),
    (
        f"1,2,watch,50,{TIMESTAMP_TEXT},tv,v2".encode(),
        (1, 2, "watch", 50, NOON),
        "field_count",
    ),
    (
        f'"1",2,rate,7.5,{TIMESTAMP_TEXT}'.encode(),
        (None, 2, "rate", None, NOON),
        "unreadable",
    ),
    (
        f"{2**63},{2**63 - 1},rate,{2**31},{TIMESTAMP_TEXT}".encode(),
        (None, 2**63 - 1, "rate", None, NOON),
        "unreadable",
    ),
    (f"1,2,rate,3,{TIMESTAMP_TEXT}\n".encode(), (1, 2, "rate", 3, None), "unreadable"),
    (b"1,2,rate,3,2023-02-29 12:00:00", (1, 2, "rate", 3, None), "unreadable"),
    (b",2,,,", (None, 2, None, None, None), "missing_id"),
    (b"1,2,pause,3,", (1, 2, "pause", 3, None), "missing_time"),
    (
        f"1,2, rate,3,{TIMESTAMP_TEXT}".encode(),
        (1, 2, " rate", 3, NOON),
        "unknown_type",
    ),
    (f"1,2,,3,{TIMESTAMP_TEXT}".encode(), (1, 2, None, 3, NOON), "unknown_type"),
    (
        f"1,2,rate,11,{TIMESTAMP_TEXT}".encode(),
        (1, 2, "rate", 11, NOON),
        "out_of_range",
    ),
]

CSV_LINE_CASES = [
    (f"1,2,watch,99.5,{TIMESTAMP_TEXT}", (1, 2, "watch", 99.5, NOON), None),
    (f'"1","2","rate"," 7 ","{TIMESTAMP_TEXT}"', (1, 2, "rate", 7.0, NOON), None),
    (f'1,2,rate,"",{TIMESTAMP_TEXT}', (1, 2, "rate", None, NOON), None),
    ("5,6,watch", (5, 6, "watch", None, None), "field_count"),
    (f"1;2;rate;7;{TIMESTAMP_TEXT}", NULL_EVENT, "field_count"),
    (
        f"1,2,rate,7,{TIMESTAMP_TEXT}" + "," * 30_000,
        (1, 2, "rate", 7.0, NOON),
        "field_count",
    ),
    ("x,4,rate,7,bad", (None, 4, "rate", 7.0, None), "unreadable"),
    (f" 1,2,rate,NaN,{TIMESTAMP_TEXT}", (None, 2, "rate", None, NOON), "unreadable"),
    (f"#1,2,rate,1e39,{TIMESTAMP_TEXT}", (None, 2, "rate", None, NOON), "unreadable"),
    (CSV_HEADER, (None, None, "event_type", None, None), "unreadable"),
    (",,,,", NULL_EVENT, "missing_id"),
    (
        f'1,2,"watch,rate",7,{TIMESTAMP_TEXT}',
        (1, 2, "watch,rate", 7.0, NOON),
        "unknown_type",
    ),
    (
        f'1,2,"say ""hi"", \\",7,{TIMESTAMP_TEXT}',
        (1, 2, 'say "hi", \\', 7.0, NOON),
        "unknown_type",
    ),
    (f"1,2,watch,.5,{TIMESTAMP_TEXT}", (1, 2, "watch", 0.5, NOON), "out_of_range"),
]

ids = st.none() | st.integers(-(2**63), 2**63 - 1)
times = st.none() | st.datetimes(datetime(1, 1, 1)).map(
    lambda time: time.replace(microsecond=0, fold=0)
)
# Skip shrinking: each example builds a full table and runs a Spark job, so it would be too slow.
few_examples = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def create_lines_df(spark, lines, file_id=1):
    return create_df(
        spark,
        [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )


def test_messages_are_decoded_field_by_field(spark):
    messages_df = create_df(
        spark,
        [(i, value) for i, (value, _, _) in enumerate(MESSAGE_CASES)],
        "no int, msg_value binary",
    )
    expected = [
        (i, *event, reason) for i, (_, event, reason) in enumerate(MESSAGE_CASES)
    ]
    assert_same_rows(codec.validate_messages(messages_df).drop("msg_value"), expected)


def test_lines_are_parsed_field_by_field(spark):
    lines_df = create_lines_df(
        spark, [CSV_HEADER, "", "  ", *[line for line, _, _ in CSV_LINE_CASES]]
    )
    validated_df = codec.validate_csv_lines(lines_df).select(*EVENT_COLUMNS, "reason")
    assert_same_rows(
        validated_df, [(*event, reason) for _, event, reason in CSV_LINE_CASES]
    )


def test_file_reader_matches_line_parser(spark, tmp_path):
    (tmp_path / "events.csv").write_bytes(
        "\r\n".join(
            [CSV_HEADER, "", "  ", *[line for line, _, _ in CSV_LINE_CASES]]
        ).encode()
    )
    assert_same_rows(
        read_event_files(spark, str(tmp_path)).select(*EVENT_COLUMNS),
        [event for _, event, _ in CSV_LINE_CASES],
    )


def test_tab_only_line_in_line_table_parses_as_null_event(spark):
    assert_same_rows(
        codec.parse_csv_lines(create_lines_df(spark, [CSV_HEADER, "\t"])).select(
            *EVENT_COLUMNS
        ),
        [NULL_EVENT],
    )


def test_tab_only_line_in_restored_file_parses_as_null_event(spark, tmp_path):
    restore_files(
        create_lines_df(spark, [CSV_HEADER, "\t", " \t ", " "]), str(tmp_path)
    )
    assert_same_rows(
        read_event_files(spark, str(tmp_path)).select(*EVENT_COLUMNS), [NULL_EVENT] * 2
    )


@pytest.mark.parametrize(
    ("line", "event"),
    [
        pytest.param(b"\t\t", NULL_EVENT, id="tabs"),
        pytest.param(
            f"1,2,wa\rtch,5,{TIMESTAMP_TEXT}".encode(),
            (1, 2, "wa\rtch", 5.0, NOON),
            id="a bare carriage return",
        ),
        pytest.param(
            f"1,2,rate,5,{TIMESTAMP_TEXT}".encode() + b"," * 300_000,
            (1, 2, "rate", 5.0, NOON),
            id="very many fields",
        ),
        # Deliberately corrupted for the test.
        pytest.param(b"1,2,r\xe9te,5", (1, 2, "r\ufffdte", 5.0, None), id="not UTF-8"),
    ],
)
def test_malformed_line_yields_exactly_one_event(spark, tmp_path, line, event):
    (tmp_path / "events.csv").write_bytes(CSV_HEADER.encode() + b"\n" + line + b"\n")
    assert_same_rows(
        read_event_files(spark, str(tmp_path)).select(*EVENT_COLUMNS), [event]
    )


@pytest.mark.parametrize("split_bytes", ["100", "1m"])
def test_only_first_line_is_header_regardless_of_partitioning(
    spark, tmp_path, split_bytes
):
    for file_no, header in enumerate([CSV_HEADER, "", "7,7,rate"] * 4):
        (tmp_path / f"{file_no}.csv").write_text(
            "\n".join([header, *[f"1,2,rate,5,{TIMESTAMP_TEXT}", CSV_HEADER] * 5])
        )
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with session.settings(spark, partition_conf):
        events_df = read_event_files(spark, str(tmp_path))
    assert_same_rows(
        events_df.groupBy("event_type").count(), [("rate", 60), ("event_type", 60)]
    )


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        f'{CSV_HEADER}\n1,2,"watch,5,{TIMESTAMP_TEXT}\n3,4,wa"tch,5\n5,6,rate,7,{TIMESTAMP_TEXT}\n'
    )
    events = collect_sorted_rows(
        read_event_files(spark, str(tmp_path)).select(*EVENT_COLUMNS)
    )
    assert len(events) == 3
    assert (5, 6, "rate", 7.0, NOON) in events


def test_restore_splits_large_file_without_data_loss(spark, tmp_path):
    lines = [
        "",
        *[
            f"{user_id},1,rate,5,{TIMESTAMP_TEXT}" if user_id % 4 else ""
            for user_id in range(1, 30)
        ],
    ]
    restore_files(create_lines_df(spark, lines), str(tmp_path), lines_per_part=4)
    assert len(list(tmp_path.glob("file_id=1/part=*"))) == 8
    assert_same_rows(
        read_event_files(spark, str(tmp_path)).select("user_id"),
        [(n,) for n in range(30) if n % 4],
    )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER)
    original_fingerprint = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n1,2")
    assert fingerprint_files(spark, str(tmp_path)) != original_fingerprint


def test_encoding_rounds_half_to_even_and_keeps_empty_fields(spark):
    payloads = [6.5, 7.5, -0.4, 3e9, float("nan"), None]
    events_df = create_df(
        spark,
        [(None, -2, "None", p, NOON.replace(microsecond=999_999)) for p in payloads],
        EVENT_SCHEMA,
    )
    expected = [
        (f",-2,None,{text},{TIMESTAMP_TEXT}",) for text in ("6", "8", "0", "", "", "")
    ]
    assert_same_rows(events_df.select(codec.encode_message()), expected)


@few_examples
@given(
    events=st.lists(
        st.tuples(
            ids,
            ids,
            st.none()
            | st.text(st.characters(codec="utf-8", exclude_characters=","), min_size=1),
            st.none() | st.integers(-(2**31), 2**31 - 1),
            times,
        ),
        min_size=60,
        max_size=60,
    )
)
def test_message_encoding_round_trip(spark, events):
    value_col = codec.encode_message().cast("binary").alias("msg_value")
    messages_df = create_df(spark, events, STREAM_EVENT_SCHEMA).select(value_col)
    assert_same_rows(codec.decode_messages(messages_df).select(*EVENT_COLUMNS), events)


@few_examples
@given(
    events=st.lists(
        st.tuples(
            ids,
            ids,
            st.none() | st.text(" ,\"\\\t\0#;'aé🎬", min_size=1, max_size=6),
            st.none() | st.floats(width=32, allow_nan=False, allow_infinity=False),
            times,
        ),
        min_size=100,
        max_size=100,
    )
)
def test_csv_export_round_trip(spark, tmp_path_factory, events):
    export_dir = str(tmp_path_factory.mktemp("export"))
    append_event_files(create_df(spark, events, EVENT_SCHEMA), export_dir)
    assert_same_rows(
        read_event_files(spark, export_dir).select(*EVENT_COLUMNS), events, tolerance=0
    )


def test_second_export_preserves_existing_files(spark, tmp_path):
    events_df = create_df(spark, [(1, 2, "rate", 7.0, NOON)], EVENT_SCHEMA)
    append_event_files(events_df, str(tmp_path))
    files_before = {file: file.read_text() for file in tmp_path.glob("*.csv")}
    append_event_files(
        events_df.withColumn("user_id", F.lit(None).cast("bigint")), str(tmp_path)
    )
    files_after = {file: file.read_text() for file in tmp_path.glob("*.csv")}
    assert files_before.items() < files_after.items()
    assert set(files_after.values()) == {
        f"{CSV_HEADER}\n{user_id},2,rate,7.0,{TIMESTAMP_TEXT}\n"
        for user_id in ("1", "")
    }
