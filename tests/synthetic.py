"""Synthetic test datasets. All values, including the corrupted ones, are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID, _TIME = pa.int64(), pa.timestamp("us")
_MOVIE_FIELDS = {
    "movie_id": _ID,
    "movie_name": pa.string(),
    "movie_year": pa.int32(),
    "movie_score": pa.float32(),
    "movie_language": pa.string(),
}
SCHEMAS = {
    "interactions": pa.schema(
        {
            "user_id": _ID,
            "movie_id": _ID,
            "event_type": pa.string(),
            "event_payload": pa.float32(),
            "event_time": _TIME,
        }
    ),
    "csv_lines": pa.schema({"file_id": _ID, "line_no": _ID, "line_text": pa.string()}),
    "topic_messages": pa.schema(
        {
            "partition_id": _ID,
            "msg_offset": _ID,
            "arrived_at": _TIME,
            "msg_value": pa.binary(),
        }
    ),
    "movies": pa.schema(_MOVIE_FIELDS),
    "movie_feed": pa.schema(
        {
            "change_id": _ID,
            **_MOVIE_FIELDS,
            "withdrawn": pa.bool_(),
            "changed_at": _TIME,
        }
    ),
    "erasure_requests": pa.schema(
        {"request_id": _ID, "user_id": _ID, "requested_at": _TIME}
    ),
}
CSV_HEADER = "user_id,movie_id,event_type,event_payload,timestamp"

_USER_IDS = [*range(1, 90), 0, -4, 2**40, 2**63 - 1, -(2**63)]
_ERASURE_USER_IDS = [2, None, 2**40, 1, 2, 12_345, -4]
_MOVIE_IDS = [*range(1, 60), 0, -3, -6, 2**35, 2**63 - 1]
_UNKNOWN_MOVIE_IDS = [900, 901, 902, -900]
_MOVIE_NAMES = ["Kiln", " kiln ", "KILN", "The  Loom", "the loom", "Lóom"]
_MOVIE_NAMES += ['A "B", C', "かな", "a\tb", "", "  ", None, "🎬" * 40]
_LANGUAGES = ["Velmish", "velmish ", "Tólvic", "TÓLVIC", "Zed", "", " ", None]
_EDGE_CASE_EVENT_TYPES = ["Watch", " rate", "None", "évalué", "trailer", "", None]
_EDGE_CASE_EVENT_TYPES += ["a,b", 'say "hi"', '"', "a\r\nb", "\\", " ", "🎬" * 6]
_EDGE_CASE_PAYLOADS = [
    None,
    None,
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.4,
    -1.0,
    0.5,
    6.5,
    7.5,
    90.0,
    99.5,
    101.0,
    255.0,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 3, 30),
    datetime(2024, 3, 18),
    datetime(2024, 3, 25),
    datetime(2024, 4, 1),
    datetime(2024, 3, 31, 23, 59, 59),
]
_EDGE_CASE_NUMBER_STRINGS = [" 7", "7 ", "+7", "-0", "007", "7.", ".5", "7.5"]
_EDGE_CASE_NUMBER_STRINGS += ["7f", "0x7", "NaN", "٧", "\t7", "1_0", "-", " ", "9" * 45]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    "2024-02-30 10:00:00",
    "2024-04-02 24:00:00",
    "2024-04-02 10:00:60",
    "2024-4-2 10:00:00",
    "2024-04-02T10:00:00",
    "2024-04-02 10:00:00 ",
    "2024-04-02 10:00:00.5",
    "2024-04-02",
    "0000-00-00 00:00:00",
]


def to_arrow_table(rows: Iterable[Sequence[object]], schema: pa.Schema) -> pa.Table:
    """Convert rows to an Arrow table with the given schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_dataset(data_dir: Path, **tables: Sequence[Sequence[object]]) -> str:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                to_arrow_table(rows[part::2], schema),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all six tables with skewed keys and coarse-grained timestamps.

    One user and one movie each account for about a third of the events.
    """
    rng = random.Random(seed)
    history = _events(rng, 6_000, datetime(2024, 1, 1), days=91)
    timestamped_events = [event for event in history[:60] if event[4]]
    history += [
        (*event[:4], event[4] + timedelta(microseconds=rng.choice([1, 999_999])))
        for event in timestamped_events
    ]
    history += [
        (5, 6, "watch", 50.0, datetime(2031, 1, 1)),
        (5, 6, "pause", 3e9, None),
        (None,) * 5,
    ]
    recent_events = _events(rng, 2_500, datetime(2024, 3, 25), days=21)
    history += recent_events[:300]
    return {
        "interactions": rng.sample(history, len(history)),
        "csv_lines": _generate_csv_lines(rng, recent_events[:-200]),
        "topic_messages": _generate_messages(rng, recent_events[200:]),
        "movies": [
            (movie_id, *_generate_movie_attributes(rng)) for movie_id in _MOVIE_IDS
        ],
        "movie_feed": _generate_catalog_changes(rng, 300),
        "erasure_requests": [
            (n, user_id, datetime(2024, 4, 1 + n))
            for n, user_id in enumerate(_ERASURE_USER_IDS)
        ]
        * 2,
    }


def _events(rng: random.Random, count: int, start: datetime, days: int) -> list[tuple]:
    events: list[tuple] = []
    while len(events) < count:
        user_id = 1 if rng.random() < 1 / 3 else rng.choice(_USER_IDS)
        candidate_movie_ids = (
            (_MOVIE_IDS + _UNKNOWN_MOVIE_IDS)[user_id % 6 :: 6]
            if user_id != 1
            else _MOVIE_IDS
        )
        event_time = start + timedelta(
            days=rng.randrange(days), minutes=rng.choice([0, 59, 60, 720, 1410, 1439])
        )
        gap_seconds = (
            [0, 1, 3] if rng.random() < 0.03 else [0, 1, 20, 60, 1800, 1801, 3600]
        )
        for _ in range(rng.randint(1, 6) if len(gap_seconds) > 3 else 45):
            movie_id = 17 if rng.random() < 1 / 3 else rng.choice(candidate_movie_ids)
            event_type = rng.choice(["watch", "watch", "rate"])
            payload = float(
                rng.randint(1, 100)
                if event_type == "watch"
                else rng.randint(1, 3 if event_time.day % 5 == 0 else 10)
            )
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            edge_cases = (
                [None],
                [None],
                _EDGE_CASE_EVENT_TYPES,
                _EDGE_CASE_PAYLOADS,
                _EDGE_CASE_TIMESTAMPS,
            )
            base_event = (user_id, movie_id, event_type, payload, event_time)
            event = tuple(
                _maybe_replace(rng, value, replacements)
                for value, replacements in zip(base_event, edge_cases)
            )
            events += [event] * rng.choice([1] * 9 + [3])
    return events


def _maybe_replace(
    rng: random.Random,
    value: object,
    replacements: Sequence[object],
    probability: float = 0.06,
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_text_fields(rng: random.Random, event: tuple) -> list[str]:
    user_id, movie_id, event_type, payload, event_time = (
        "" if value is None else str(value) for value in event
    )
    event_type = event_type.replace("\r\n", " ").replace('"', "")
    numeric_fields = [
        _maybe_replace(rng, text, _EDGE_CASE_NUMBER_STRINGS, 0.02)
        for text in (user_id, movie_id, payload.removesuffix(".0"))
    ]
    fields = [
        *numeric_fields[:2],
        event_type,
        numeric_fields[2],
        _maybe_replace(rng, event_time, _EDGE_CASE_TIMESTAMP_STRINGS, 0.02),
    ]
    return _maybe_replace(
        rng,
        fields,
        [fields[:3], [*fields, ""], [*fields, "tv", "x" * 5_000], [";".join(fields)]],
        0.03,
    )


def _generate_csv_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    lines_by_file: dict[int, list[str]] = {
        file_id: [CSV_HEADER] for file_id in (-3, -2, 0, 1, 2, 7, 2**40)
    }
    for event in events:
        fields = [
            f'"{field}"' if "," in field or rng.random() < 0.03 else field
            for field in _generate_text_fields(rng, event)
        ]
        lines_by_file[rng.choice([-3, -2, 0, 1, 1, 1, 2])].append(
            _maybe_replace(rng, ",".join(fields), ["", "  ", CSV_HEADER], 0.02)
        )
    lines_by_file[2] += [
        f"77,5,watch,{payload},2024-04-02 10:00:00"
        for payload in ("3000000000", "-3000000000")
    ]
    lines_by_file[2] += [
        f"{user_id},6,rate,{payload},2024-04-02 10:00:00"
        for user_id, payload in ((701, 2**31), (702, -(2**31)))
    ]
    lines_by_file[2**40] = lines_by_file[0]
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    offsets = {0: 0, 1: 2**33 - 40, 2: 65_500, 7: 12}
    messages = []
    for event in events:
        partition = rng.choice([0, 0, 1, 2, 7])
        offsets[partition] += _maybe_replace(rng, 1, [2, 9, 200_000], 0.02)
        sent_at = max(event[4] or datetime(2024, 4, 4), datetime(2024, 3, 25, 1))
        arrived_at = sent_at + timedelta(
            seconds=rng.choice([0, 0, 0.25, 0.5, -5, 5, 20, 21, 700, 400_000])
        )
        value = ",".join(_generate_text_fields(rng, event)).encode()
        value = _maybe_replace(
            rng,
            value,
            [None, b"", value + b"\xff", b"\xed\xa0\x80" + value, value + b"\n"],
            0.03,
        )
        messages.append((partition, offsets[partition], arrived_at, value))
    return messages


def _generate_movie_attributes(rng: random.Random) -> tuple:
    return (
        rng.choice(_MOVIE_NAMES),
        rng.choice([1999, 2020, None]),
        rng.choice([7.3, 1.0, None]),
        rng.choice(_LANGUAGES),
    )


def _generate_catalog_changes(rng: random.Random, count: int) -> list[tuple]:
    movie_states = [_generate_movie_attributes(rng) for _ in range(4)]
    movie_states += [(None,) * 4, ("é" * 64, 2001, 5.0, "é" * 32)]
    movie_states += [("n" * 65, 2001, 5.0, "Zed"), ("Kiln", 2001, 5.0, "l" * 33)]
    changes = []
    for change_id in range(-10, count):
        movie_id = (
            17
            if rng.random() < 1 / 3
            else rng.choice([*_MOVIE_IDS[::2], *_UNKNOWN_MOVIE_IDS[1:], None])
        )
        changed_at = datetime(2024, 1, 1) + timedelta(
            days=7 * rng.randrange(15), minutes=rng.choice([0, 0, 60, 720])
        )
        change = (
            change_id,
            movie_id,
            *rng.choice(movie_states),
            rng.choice([False, False, None, True]),
            changed_at,
        )
        changes += [change] * rng.randint(1, 2)
    return changes
