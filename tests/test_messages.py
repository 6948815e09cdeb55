"""Tests for message decoding, validation and encoding. Payloads are synthetic, many invalid."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from junctionflow.operators import messages
from junctionflow.operators.ingest import check_constraints
from junctionflow.operators.messages import MEASUREMENT_COLUMNS
from junctionflow.schemas import MESSAGES, TableSpec
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    create_dataframe,
    message,
    collect_dicts,
    create_isolated_session,
    collect_tuples,
)

VALID_FIELDS = {
    "sensor_id": '"J2_B"',
    "timestamp": '"2026-05-09T06:34:59.999999+00:00"',
    "vehicle_count": "90",
    "avg_speed_kmh": "30.125",
}


def make_raw_payload(**overrides: str | None) -> bytes:
    """Build a payload from `VALID_FIELDS` with raw JSON overrides. Pass None to omit a field."""
    fields = {**VALID_FIELDS, **overrides}
    members = [
        f'"{name}": {value}' for name, value in fields.items() if value is not None
    ]
    return ("{" + ", ".join(members) + "}").encode()


VALID_PAYLOAD = make_raw_payload()

PAYLOADS_BY_REJECTION_REASON = {
    None: [
        VALID_PAYLOAD,
        b" \n" + VALID_PAYLOAD + b"\r\n",
        make_raw_payload(sensor_id="9001"),
        make_raw_payload(sensor_id='"true"'),
        make_raw_payload(sensor_id='"{}"'),
        make_raw_payload(sensor_id='""'),
        make_raw_payload(sensor_id='"' + "\U0001f6a6" * 50 + '"'),
        make_raw_payload(timestamp='"2024-02-29T23:59:59Z"'),
        make_raw_payload(vehicle_count="-2147483648"),
        make_raw_payload(avg_speed_kmh="-999.994"),
        make_raw_payload(avg_speed_kmh="3e1"),
        make_raw_payload(diag='{"sensor_id": null, "volts": [1, {"a": "}"}]}'),
    ],
    "malformed": [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"[" + VALID_PAYLOAD + b"]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + b"}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + b", " + VALID_PAYLOAD,
        VALID_PAYLOAD + b" trailing",
        VALID_PAYLOAD + b', {"seal": 0}]',
        VALID_PAYLOAD.replace(b"J2_B", b"J2_\xff"),
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.decode().encode("utf-16"),
        make_raw_payload(vehicle_count="090"),
        make_raw_payload(extra="tru"),
    ],
    "sensor_id": [
        b"{}",
        *[
            make_raw_payload(sensor_id=bad)
            for bad in (None, "null", "1.5", "true", "[]", '{"a": 1}')
        ],
        make_raw_payload(sensor_id='"' + "X" * 51 + '"'),
        make_raw_payload(sensor_id=None, Sensor_ID='"J1"'),
        make_raw_payload(sensor_id=None, timestamp=None),
    ],
    "timestamp": [
        make_raw_payload(timestamp=bad)
        for bad in (
            None,
            "1746772499",
            '"2026-05-09"',
            '"2026-05-09T06:34:59"',
            '"now"',
        )
    ]
    + [make_raw_payload(timestamp='"2025-02-29T00:00:00Z"')],
    "vehicle_count": [
        make_raw_payload(vehicle_count=bad)
        for bad in (None, '"7"', "7.0", "1e2", "2147483648", "NaN")
    ],
    "avg_speed_kmh": [
        make_raw_payload(avg_speed_kmh=bad)
        for bad in (
            None,
            '"30"',
            "NaN",
            '"NaN"',
            '"Infinity"',
            "1e999",
            "999.995",
            "[30]",
        )
    ],
}


def create_messages_df(spark, values):
    return create_dataframe(
        spark, MESSAGES, [message(offset, value) for offset, value in enumerate(values)]
    )


@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECTION_REASON)
def test_rejection_reason_is_first_failed_check(spark, reason):
    values = PAYLOADS_BY_REJECTION_REASON[reason]
    result_df = messages.validate(create_messages_df(spark, values)).select(
        "msg_offset", "reason"
    )
    assert {
        values[offset]: actual for offset, actual in result_df.collect()
    } == dict.fromkeys(values, reason)


def test_every_message_is_accepted_or_rejected_with_raw_payload(spark):
    values = [
        value for group in PAYLOADS_BY_REJECTION_REASON.values() for value in group
    ]
    validated_df = messages.validate(create_messages_df(spark, values))
    accepted_offsets = {
        row.msg_offset
        for row in messages.get_valid_measurements(validated_df).collect()
    }
    rejected_payloads = dict(
        collect_tuples(
            messages.get_rejected_messages(validated_df).select(
                "msg_offset", "msg_value"
            )
        )
    )
    assert accepted_offsets == set(range(len(PAYLOADS_BY_REJECTION_REASON[None])))
    assert rejected_payloads == {
        n: value for n, value in enumerate(values) if n not in accepted_offsets
    }


def reference_decode_payload(value: bytes) -> tuple:
    try:
        fields = json.loads(value.decode())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None, None
    sensor_id, time, count, speed = map(fields.get, VALID_FIELDS)
    return (
        True,
        str(sensor_id) if type(sensor_id) in (str, int) else None,
        reference_parse_timestamp(time) if isinstance(time, str) else None,
        count if type(count) is int and -(2**31) <= count < 2**31 else None,
        float(speed) if type(speed) in (int, float) and math.isfinite(speed) else None,
    )


def reference_parse_timestamp(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)"
    try:
        return (
            datetime.fromisoformat(text).astimezone(UTC)
            if re.fullmatch(pattern, text)
            else None
        )
    except ValueError:
        return None


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    seed_payloads = [
        VALID_PAYLOAD,
        make_raw_payload(sensor_id="12", diag='{"a": [1.5, "x\\"y", null]}'),
    ]
    fuzz_tokens = [
        b"",
        b" ",
        b"\n",
        b"\xc3",
        *[bytes([byte]) for byte in b'{}[]",:\\-.01ex'],
    ]
    values = [payload[:end] for payload in seed_payloads for end in range(len(payload))]
    for _ in range(6000):
        payload = rng.choice(seed_payloads)
        start = rng.randrange(len(payload))
        values.append(
            payload[:start]
            + rng.choice(fuzz_tokens)
            + payload[start + rng.randrange(3) :]
        )

    decoded_df = messages.decode(
        create_messages_df(
            create_isolated_session(spark, NON_DEFAULT_SPARK_CONF), values
        )
    )
    for value, *fields in collect_tuples(
        decoded_df.select("msg_value", "is_object", *MEASUREMENT_COLUMNS)
    ):
        assert tuple(fields) == reference_decode_payload(value), value


def test_check_constraints_reports_first_violating_column(spark):
    table = TableSpec(
        "t", {"sensor_id": "string", "count": "int", "speed": "decimal(5,2)"}
    )
    cases = [
        ("J1", -5, -999.99, None),
        (None, None, 1.0, "sensor_id"),
        ("X" * 51, 1, 1.0, "sensor_id"),
        ("J1", 2**31, 1.0, "count"),
        ("J1", 1, 999.995, "speed"),
        ("J1", 1, math.nan, "speed"),
    ]
    df = spark.createDataFrame(
        cases, "sensor_id string, count long, speed double, wanted string"
    )
    for row in collect_dicts(check_constraints(df, table)):
        assert row["violation"] == row["wanted"]
