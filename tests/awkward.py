"""Synthetic tables with ties, boundary values, bad records and a hot sensor (40% of the rows)."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from junctionflow.schemas import READINGS
from tests.support import local, message, payload, reading, window

HOT_SENSOR = "J1_GRAND_ORLEVANE"
OTHER_SENSORS = [
    "J2_JETTY",
    "j2_jetty",
    "J2_JETTY ",
    'J3, "LOWER"',
    "J4_東口_ÉSKØ",
    "J5_\U0001f6a6" + "X" * 46,
    "J5_\uffeeTWO\nLINES\\",
    "PORTABLE_J",
    "9001",
    "",
]

# Times near midnight, the retention cutoff, the training cutoff, "now" and a clock reset.
_STORED_TIMES = [
    "2025-02-12 18:50",
    "2025-03-01 08:00",
    "2025-03-05 08:00",
    "2025-03-06 03:55",
    "2025-03-07 23:40",
    "2025-03-12 23:45",
    "2025-03-13 23:50",
    "2025-03-14 08:00",
    "2025-03-14 10:00",
    "2025-03-14 16:45",
]
_BACKLOG_TIMES = ["2025-03-14 16:45", "2025-03-14 23:45", "2025-03-16 23:50"]
_CLOCK_SKEW_TIMES = ["2000-01-01 05:55", "2025-03-16 08:00"]

_COUNTS = [0, 10, 10, 60, 90, 150]
_SPEEDS = [
    "0",
    "5",
    "9.99",
    "10",
    "12.45",
    "14.99",
    "15",
    "30",
    "30",
    "35",
    "60",
    "90.05",
]

# Synthetic payloads that are intentionally malformed.
_BAD_PAYLOADS = [None, b"", b"null", b"[1]", b"\xff\xfe", b'{"sensor_id": "J', b"{}"]

# Synthetic export lines that are intentionally malformed.
_TIME = "2025-02-03 08:15:02+05:30"
MALFORMED_LINES = [
    f"-1,J1,{_TIME},{_TIME},7,9.50,2025-02-03 08:15:0",
    f"-2,J1,{_TIME},{_TIME},7,9.50,2025-02-03 08:15:02",
    f"-3,J1,{_TIME},{_TIME},7,9.50,{_TIME},extra",
    f"-4,,{_TIME},{_TIME},7,9.50,{_TIME}",
    f"-5,J1,{_TIME},{_TIME},{2**31},9.50,{_TIME}",
    f"-6,J1,{_TIME},{_TIME},7,9.5,{_TIME}",
    f"-7,J1,2025-02-30 08:15:02+05:30,{_TIME},7,9.50,{_TIME}",
    f"-8,{'X' * 51},{_TIME},{_TIME},7,9.50,{_TIME}",
    f'-9,"J1,{_TIME},{_TIME},7,9.50,{_TIME}',
    f"{2**63},J1,{_TIME},{_TIME},7,9.50,{_TIME}",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    return {
        "sensor_readings": readings,
        "critical_alerts": _alerts(rng, readings),
        "congestion_windows": _make_windows(rng),
        "traffic_messages": _make_messages(rng, readings),
        "junctions": _make_junctions(),
        "reading_export_lines": _make_export_lines(readings),
    }


def _random_sensor(rng: random.Random) -> str:
    return HOT_SENSOR if rng.random() < 0.4 else rng.choice(OTHER_SENSORS)


def _random_time(rng: random.Random, start_times: list[str]) -> datetime:
    start = local(rng.choice(_CLOCK_SKEW_TIMES if rng.random() < 0.01 else start_times))
    offset = timedelta(minutes=rng.choice([0, 1, 5, 5, 10, 10, 15, 20, 30, 60]))
    return (
        start + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 120_000]))
    )


def _random_count(rng: random.Random) -> int:
    return rng.choice([-10, 151, 2**31 - 1] if rng.random() < 0.03 else _COUNTS)


def _random_speed(rng: random.Random) -> str:
    return rng.choice(["-1", "-0.04", "999.99"] if rng.random() < 0.03 else _SPEEDS)


def _make_readings(rng: random.Random) -> list[dict]:
    values = [
        (
            _random_sensor(rng),
            _random_time(rng, _STORED_TIMES),
            _random_count(rng),
            _random_speed(rng),
        )
        for _ in range(1200)
    ]
    values += rng.choices(values, k=100) + [values[0]] * 200
    stuck_runs = [
        (HOT_SENSOR, "01:00", 150),
        (HOT_SENSOR, "14:00", 9),
        ("J9_STUCK", "01:00", 10),
    ]
    for sensor_id, start, length in stuck_runs:
        values += [
            (sensor_id, local(start) + timedelta(minutes=m), 7, 0)
            for m in range(length)
        ] * 2
    rng.shuffle(values)
    rows = [reading(3 * i, *value) for i, value in enumerate(values)]
    for row in rows:
        row["ingested_at"] += timedelta(
            seconds=rng.choice([0, 1, 2, -60, -61, 600, 86400, 86401])
        )
        row["processing_time"] = row["ingested_at"].replace(second=0, microsecond=0)
        row["processing_time"] += timedelta(minutes=1)
    return rows


def _alerts(rng: random.Random, readings: list[dict]) -> list[dict]:
    alert_readings = [
        row for row in readings if row["avg_speed"] <= 10 and rng.random() < 0.8
    ]
    alert_readings += rng.choices(readings, k=20)
    return [
        {**row, "id": i + 1, "alerted_at": row["processing_time"]}
        for i, row in enumerate(alert_readings)
    ]


def _make_windows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1500):
        minutes = 5 * rng.choice([0, 1, 2, 3, 4, 10, 17, 29]) + (
            2 if rng.random() < 0.03 else 0
        )
        start = local(rng.choice(_STORED_TIMES)) + timedelta(minutes=minutes)
        sensor_id = _random_sensor(rng)
        total = _random_count(rng)
        speed = _random_speed(rng)
        congestion_index = rng.choice(["-1.5", "0.2", "0.6", "0.6001", "8", "1e9"])
        row = window(2 * i, sensor_id, start, total, speed, congestion_index)
        row["is_congested"] = rng.random() < 0.6
        row["computed_at"] = start + timedelta(minutes=rng.choice([1, 6, 11]))
        rows.append(row)
    return rows


def _make_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    events = []
    for _ in range(700):
        time = _random_time(rng, _BACKLOG_TIMES)
        speed = rng.choice(
            [9.995, 9.997, 14.995, 29.995, 1.005, -0.005, float(_random_speed(rng))]
        )
        value = payload(
            _random_sensor(rng), time.astimezone(UTC), _random_count(rng), speed
        )
        delay = timedelta(minutes=rng.choice([0, 0, 20]))
        events.append((max(time + delay, local("17:00")), value))
    for row in rng.sample(readings, 60):
        speed = float(row["avg_speed"]) + rng.choice([0, -0.004, -0.01])
        value = payload(
            row["sensor_id"], row["event_time"], row["vehicle_count"], speed
        )
        events.append((local("17:00"), value))
    events += rng.choices(events, k=50) + [
        (local("18:00"), value) for value in _BAD_PAYLOADS * 3
    ]
    events += [
        (local("18:00"), payload(*args))
        for args in _make_invalid_values(local("18:00"))
    ]

    offsets, rows = [0, 0, 2**40], []
    for time, value in sorted(events, key=lambda event: event[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 9])
        key = rng.choice([b"J1", None])
        rows.append(
            message(
                offsets[partition], value, time, msg_partition=partition, msg_key=key
            )
        )
    return rows


def _make_invalid_values(time: datetime) -> list[tuple]:
    return [
        ("X" * 51, time),
        (1.5, time),
        (HOT_SENSOR, time.replace(tzinfo=None)),
        (HOT_SENSOR, time, 2**31),
        (HOT_SENSOR, time, "7"),
        (HOT_SENSOR, time, 7, 999.995),
        (HOT_SENSOR, time, 7, float("nan")),
    ]


def _make_junctions() -> list[dict]:
    junctions = [
        (HOT_SENSOR, "Harbour", 100, 50),
        ("J2_JETTY", "Harbour", 0, None),
        ("J2_Jetty", "Harbour", 80, 40),
        (OTHER_SENSORS[3], "Harbour", None, -5),
        (OTHER_SENSORS[4], "Harbour", 2**31 - 1, 2**31 - 1),
        (OTHER_SENSORS[5], 'Old, "Town"', 1, 1),
        (OTHER_SENSORS[6], 'Old, "Town"', 150, 60),
        ("9001", None, 150, 60),
        ("", "", 150, 60),
        ("J8_PLANNED", "Hills", 150, 60),
    ]
    columns = ("sensor_id", "district", "max_vehicle_count", "speed_limit")
    return [dict(zip(columns, junction)) for junction in junctions]


def to_csv_record(row: dict, columns: list[str]) -> str:
    """Serialize a row with Python's CSV writer, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([row[column] for column in columns])
    return buffer.getvalue().removesuffix("\r\n")


def _make_export_lines(readings: list[dict]) -> list[dict]:
    def to_csv_lines(rows: list[dict]) -> list[str]:
        return [
            ",".join(READINGS.columns),
            *[to_csv_record(row, READINGS.columns) for row in rows],
        ]

    renumbered = [{**row, "id": i} for i, row in enumerate(readings[:90])]
    edited = [{**row, "avg_speed": Decimal("1.23")} for row in renumbered[:30]]
    oldest_day = min(row["event_time"].date() for row in readings)
    files = {
        "reports/a.csv": to_csv_lines(renumbered),
        "rerun/a.csv": to_csv_lines(edited),
        "reports/b.csv": to_csv_lines(
            [r for r in readings if r["event_time"].date() == oldest_day]
        ),
        "reports/damaged.csv": ["", *MALFORMED_LINES],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
