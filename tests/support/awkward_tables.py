"""Generate a full set of input tables by sampling from small pools of edge-case values.

All names, records and malformed strings are synthetic. The low cardinality produces many ties,
duplicates and values exactly at thresholds. The data is skewed: one object has over a third of rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from nadirkit.schemas import INPUT_SCHEMAS, POSITION_FIELDS
from tests.support.rows import at, catalog_row, position, write_parquet

NAMES = ["A", "A", "A", "a", "A ", "", 'q"\\', "é", "é", "🛰", "￿", "null", None]
IDS = [1, 1, 1, 1, 1, 2, 3, 4, 5, 100_001, 2**31 - 1, None]
TYPES = ["stations", "active", "debris", "Debris", "", "null", None]
EPOCHS = [
    *(f"2025-03-{day:02}T06:00:00" for day in range(2, 14)),
    "2025-03-09",
    "2025-03-09T02:00:00+02:00",
    "2025-02-30",
    "2025",
    None,
]
LINES = (
    "1 00001U 25001A   25068.00000000  .00004485  00000+0  40240-4 0  2974",
    "2 00001  44.8512  67.7788 0018590 282.6830 329.3892 15.17361991616177",
)


def _random_position(choice) -> tuple:
    timestamp = at(
        hours=choice([-26, -24, -23, 0]),
        seconds=30 * choice(range(-6, 7)) + choice([0, 0, 1]),
    )
    return (
        choice(NAMES),
        choice(IDS),
        choice([0.0, 0.0, 0.01, -0.01, 6.0, -84.05, 90.0, -90.0, 90.0001, None]),
        choice([0.0, 0.0, 179.99, -179.99, 180.0, -180.0, 91.0, 180.5, None]),
        choice([400.0, 400.05, 409.99, 200.0, 199.99, 220.0, 219.99, 0.0, -0.05, None]),
        choice([timestamp] * 8 + [timestamp + timedelta(microseconds=1), None]),
    )


def _random_entry(choice) -> dict:
    entry = dict(zip(POSITION_FIELDS, _random_position(choice)))
    if timestamp := entry["timestamp"]:
        tz = timezone(timedelta(minutes=choice([0, 0, -480, 330, -30])))
        entry["timestamp"] = timestamp.astimezone(tz).isoformat(choice("T "))
    return entry


def _maybe_corrupt_record(choice, record: dict) -> dict:
    key = choice(list(record))
    without_key = {name: value for name, value in record.items() if name != key}
    with_bad_value = record | {key: choice(["7", 7, 7.5, True, [], {}, 2**31, None])}
    corrupted = [
        without_key,
        with_bad_value,
        without_key | {key.upper(): 1},
        record | {"more": [{}]},
    ]
    return choice([record] * 12 + corrupted)


def _maybe_corrupt_json(choice, value) -> str | None:
    text = json.dumps(
        value, ensure_ascii=choice([True, False]), indent=choice([None, None, 1])
    )
    corrupted = [
        text[:-1],
        text + " x",
        text + text,
        f"[{text}]",
        "",
        "null",
        "[1]",
        "[null]",
        None,
    ]
    return choice([text] * 5 + [choice(corrupted)])


def _random_catalog_row(choice) -> dict:
    return catalog_row(
        choice(IDS),
        object_name=choice(NAMES[:4] + [None]),
        epoch=choice(EPOCHS),
        mean_motion=choice([15.0, 15.0, 15.01, 14.9, 6.4, 1.0, 0.0, None]),
        eccentricity=choice([0.0, 0.001, 0.001, 0.1, 0.7, 1.0]),
        inclination=choice([53.0, 53.2, 53.4, 0.0, 180.0]),
        object_type=choice(TYPES),
        fetched_at=at(
            days=choice([-9, -6, -5, -3, -1]), microseconds=choice([0, 0, 1, -1])
        ),
    )


def _maybe_corrupt_tle_line(choice, line: str) -> str | None:
    column = choice(range(69))
    corrupted = line[:column] + choice("0 9-?") + line[column + 1 :]
    return choice(
        [
            line,
            line,
            line + "\r",
            corrupted,
            corrupted,
            corrupted,
            choice([line[:68], None]),
        ]
    )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    choice = random.Random(seed).choice

    def make_element_record(load_id: int) -> str | None:
        fields = _random_catalog_row(choice)
        del fields["fetched_at"]
        return (
            _maybe_corrupt_json(choice, _maybe_corrupt_record(choice, fields))
            if load_id == 3
            else json.dumps(fields)
        )

    def make_message(message_id: int) -> tuple:
        payload = _maybe_corrupt_json(
            choice, _maybe_corrupt_record(choice, _random_entry(choice))
        )
        received_at = at(hours=choice([-23, 0, 1, 2, 3]), seconds=choice([0, 60, -1]))
        return message_id, received_at, payload and payload.encode()

    def make_staging_document() -> dict:
        objects = [
            {
                "norad_cat_id": choice(IDS),
                "object_name": choice(NAMES),
                "object_type": choice(TYPES),
            }
            for _ in range(choice([0, 1, 8]))
        ]
        satellites = [_maybe_corrupt_record(choice, item) for item in objects]
        return _maybe_corrupt_record(
            choice, {"fetched_at": choice(EPOCHS), "satellites": satellites}
        )

    def make_position_log() -> list:
        return [
            _maybe_corrupt_record(choice, _random_entry(choice))
            for _ in range(choice([0, 1, 6]))
        ]

    duplicates = [_random_position(choice)] * 150
    last_reports = [
        position(seconds, norad_id=k)
        for k, seconds in enumerate([800, 200, 199.999999], 7)
    ]
    docked_rows = [
        catalog_row(k, mean_anomaly=angle)
        for k, angle in enumerate([30, 30, 30.05], 20)
    ]
    decaying_row = catalog_row(
        30, mean_motion=16.3, eccentricity=0.04, mean_anomaly=200.0
    )
    tables = {
        "satellite_positions": [_random_position(choice) for _ in range(900)]
        + duplicates
        + last_reports,
        "position_messages": [make_message(message_id) for message_id in range(900)],
        "raw_satellites": [_random_catalog_row(choice) for _ in range(120)]
        + [*docked_rows, decaying_row],
        "catalog_loads": [
            (1, at(-9)),
            (2, at(-9)),
            (3, at(-1)),
            (4, at(days=-3)),
            (5, at()),
        ],
        "element_records": [
            (k, n, make_element_record(n))
            for k, n in enumerate([1, 2, 3, 3, 5, 9] * 15)
        ],
        "tle_sets": [
            (k, choice(NAMES[:4]), *(_maybe_corrupt_tle_line(choice, s) for s in LINES))
            for k in range(300)
        ],
        "feed_ticks": [(1, at()), (2, at()), (3, at(420))],
        "staging_documents": [
            (k, _maybe_corrupt_json(choice, make_staging_document()))
            for k in range(150)
        ],
        "position_logs": [
            (k, _maybe_corrupt_json(choice, make_position_log())) for k in range(150)
        ],
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", INPUT_SCHEMAS[name], rows)
    return str(data_dir)


def write_boundary_value_tables(data_dir: Path) -> str:
    """Write the edge-case tables, plus position and catalog rows with each type's extreme values."""
    write_edge_case_tables(data_dir)
    extreme_doubles = [
        math.nan,
        math.inf,
        -math.inf,
        1.7e308,
        -1.7e308,
        1e19,
        5e-324,
        -0.0,
    ]
    extremes = {
        "DOUBLE": extreme_doubles,
        "BIGINT": [2**63 - 1, -(2**63), 0],
        "TIMESTAMP": [datetime(year, 6, 1, tzinfo=UTC) for year in (1, 1969, 9999)],
        "STRING": ["0001-06-01", "9999-06-01", "x" * 100_000],
    }
    row_factories = {
        "satellite_positions": lambda k, n: dict(
            zip(POSITION_FIELDS, position(10 * n, norad_id=k))
        ),
        "raw_satellites": lambda k, n: catalog_row(
            k, epoch=EPOCHS[4 * n], fetched_at=at(n - 9)
        ),
    }
    for name, make_row in row_factories.items():
        overrides = [
            {key: value}
            for key, dtype in INPUT_SCHEMAS[name].items()
            for value in extremes[dtype]
        ]
        rows = pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for k, override in enumerate(overrides, start=100):
            rows += [
                make_row(k, 0),
                make_row(k, 1) | override,
                make_row(k, 2) | override,
            ]
        write_parquet(data_dir / f"{name}.parquet", INPUT_SCHEMAS[name], rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name, fields in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", fields, [])
    return str(data_dir)
