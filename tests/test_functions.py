import json
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nadirkit.functions import numbers, times
from nadirkit.operators.messages import (
    select_valid_positions,
    decode_messages,
    encode_messages,
)
from nadirkit.schemas import MESSAGE_FIELDS
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import BASE_TIME, frame, positions


def test_parse_iso_accepts_only_supported_formats(spark):
    valid = {
        "2025-03-14": (0, 0),
        "2025-03-14T10:11": (10, 11),
        "2025-03-14 10:11Z": (10, 11),
        "2025-03-14T10:11+01:00": (9, 11),
        "2025-03-14T10:11:12.5-00:30": (10, 41, 12, 500000),
        "2025-03-13T10:11:12.000001-23:59": (10, 10, 12, 1),
    }
    invalid = [
        "",
        "2025",
        "12:30:00",
        "20250314T101112",
        "2025-3-14",
        "2025-02-30",
        "0000-01-01",
        " 2025-03-14",
        "2025-03-14\n",
        "2025-03-14Z",
        "2025-03-14T10",
        "2025-03-14T24:00:00",
        "2025-03-14T10:11:60",
        "2025-03-14T10:11:12.1234567",
        "2025-03-14T10:11:12+0100",
        "2025-03-14T10:11:12+24:00",
    ]
    df = frame(spark, {"text": "STRING"}, [(text,) for text in [*valid, *invalid]])
    expected = {
        text: datetime(2025, 3, 14, *time, tzinfo=UTC) for text, time in valid.items()
    }
    actual = dict(collect_tuples(df.select("text", times.parse_iso("text"))))
    assert actual == expected | dict.fromkeys(invalid)


def test_rounded_mean_matches_decimal_rounding_across_partitions(spark):
    rng = random.Random(0)
    groups = [
        [rng.randrange(-40, 40) / 20 + base for _ in "ab"]
        for base in [-400, 0, 400] * 100
    ]
    groups += [[0.15] * 1001, [-0.04], [0.1234567891, 0.2], [3e12, 1.0], [99999999.95]]
    rows = [(k, round(value, 10)) for k, group in enumerate(groups) for value in group]
    rows += [(0, None), (-1, None)]
    df = frame(spark, {"k": "INT", "v": "DOUBLE"}, rows).repartition(7)
    expected = {-1: None}
    for k, group in enumerate(groups):
        mean = sum(Decimal(str(round(value, 10))) for value in group) / len(group)
        expected[k] = float(mean.quantize(Decimal("0.1"), ROUND_HALF_UP))
    means_df = (
        df.groupBy("k")
        .agg(*numbers.partial_mean_aggs("v"))
        .select("k", numbers.rounded_mean("v"))
    )
    assert dict(collect_tuples(means_df)) == expected


def test_rounded_mean_handles_decimal_overflow_and_non_finite_values(spark):
    rows = list(enumerate([1e300, float("inf"), float("nan")]))
    df = frame(spark, {"k": "INT", "v": "DOUBLE"}, rows)
    partials_df = df.groupBy("k").agg(*numbers.partial_mean_aggs("v"))
    assert_same_rows(partials_df.select("k", numbers.rounded_mean("v")), rows)


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    # The invalid messages are synthetic.
    valid_message = {
        "name": "A",
        "norad_id": 1,
        "latitude": 10.5,
        "longitude": -20.25,
        "altitude_km": 410.12,
        "timestamp": "2025-03-15T00:00:00.123456+00:00",
    }
    payload = json.dumps(valid_message).encode()

    def make_payload(**overrides) -> bytes:
        return json.dumps(
            {k: v for k, v in (valid_message | overrides).items() if v is not ...}
        ).encode()

    cases = {
        None: [
            payload,
            b" \n" + payload + b"\n",
            make_payload(name=None, norad_id=None, altitude_km=None),
            make_payload(latitude=123, norad_id=-(2**31), longitude=1e-7, name='"\\\n'),
            make_payload(sender={"name": 7}, _seal="x"),
            payload.replace(b"{", b'{"name": 7, '),
        ],
        "malformed": [
            None,
            b"",
            b"null",
            b"17",
            b"[" + payload + b"]",
            payload[:-1],
            payload + b" x",
            payload + b"]",
            payload + b"," + payload,
            payload + b',{"_seal":0}]',
            payload.replace(b"A", b"\xc9\xff"),
            payload.replace(b"A", b"\t"),
            payload.replace(b'"', b"'"),
            payload.replace(b"}", b",}"),
            payload.replace(b"10.5", b"010.5"),
            payload.replace(b"10.5", b"10."),
            make_payload(latitude=float("nan"), name=...),
        ],
        "missing_key": [
            b"{}",
            make_payload(latitude=..., Latitude=1),
            make_payload(name=..., timestamp="x"),
        ],
        "bad_timestamp": [
            make_payload(timestamp=None),
            make_payload(timestamp="2025"),
            make_payload(timestamp=1741996734, name=7),
        ],
        "bad_value": [
            make_payload(name=7),
            make_payload(norad_id=2**31),
            make_payload(norad_id=10**30),
            make_payload(norad_id=7.0),
            make_payload(norad_id="7"),
            make_payload(latitude="12.5"),
            make_payload(longitude=[1]),
            make_payload(altitude_km=True),
        ],
    }
    expected = {value: reason for reason, values in cases.items() for value in values}
    decoded_df = decode_messages(
        frame(spark, MESSAGE_FIELDS, [(0, BASE_TIME, value) for value in expected])
    )
    assert dict(collect_tuples(decoded_df.select("value", "reason"))) == expected


NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)
POSITIONS = st.tuples(
    st.none() | st.text(max_size=8),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    NUMBERS,
    NUMBERS,
    NUMBERS,
    st.datetimes(datetime(1957, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(POSITIONS, min_size=40, max_size=40))
def test_positions_round_trip_through_message_encoding(spark, rows):
    assert_same_rows(
        select_valid_positions(
            decode_messages(encode_messages(positions(spark, rows)))
        ),
        rows,
        0,
    )
