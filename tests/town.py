"""Generate synthetic town traffic with daily patterns and injected faults for model tests."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from statistics import mean

from tests.support import local, reading, window

PEAK_HOURS = (2, 8, 13, 18)
PEAK_HOUR_BY_SENSOR = {f"J{i}": PEAK_HOURS[i % 4] for i in range(28)}
DAYS = [local("2025-03-01 00:00") + timedelta(days=offset) for offset in range(10)]


def generate_town_tables(seed: int = 10) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = [
        (sensor_id, *sample)
        for sensor_id, peak_hour in PEAK_HOUR_BY_SENSOR.items()
        for day in DAYS
        for sample in (
            *_generate_normal_day(rng, day, peak_hour),
            *_generate_incident(rng, day),
        )
    ]
    records += [
        ("J0_TWIN", *sample) for sensor_id, *sample in records if sensor_id == "J0"
    ]
    records += [("NEW", DAYS[-1] + timedelta(hours=hour), 20, 40) for hour in range(5)]
    records += [("IDLE", DAYS[0] + timedelta(hours=hour), 0, 60) for hour in range(24)]
    records += [
        ("J1", DAYS[-1], 2**31 - 1, 999.99),
        ("J1", local("2000-01-01 00:00"), 10, 40),
    ]
    records += rng.choices(records, k=50)
    readings = [reading(row_id, *record) for row_id, record in enumerate(records)]
    return {
        "sensor_readings": readings,
        "critical_alerts": [row for row in readings if row["avg_speed"] < 10],
        "congestion_windows": _aggregate_windows(readings),
    }


def _generate_normal_day(
    rng: random.Random, day: datetime, peak_hour: int
) -> list[tuple]:
    def generate_sample(hour: int) -> tuple:
        load = math.exp(-((hour - peak_hour) ** 2) / 4)
        time = day + timedelta(hours=hour, minutes=rng.randrange(10))
        return (
            time,
            round(15 + 90 * load + rng.uniform(-5, 5)),
            55 - 25 * load + rng.uniform(-1, 1),
        )

    return [generate_sample(hour) for hour in range(24) if rng.random() < 0.95]


def _generate_incident(rng: random.Random, day: datetime) -> list[tuple]:
    """Generate a random incident: a temporary jam, a stuck sensor or an out-of-range reading."""
    speeds = (24, 18, 14, 11, 8, 5, 4, 7, 20)
    jam = [(rng.randint(90, 150), speed + rng.random()) for speed in speeds]
    samples = rng.choice(
        [jam, jam, [(rng.randint(0, 150), rng.randint(0, 9))] * 12, [(-1, -1)]]
    )
    start = day + timedelta(hours=rng.randrange(24), minutes=12)
    return [
        (start + timedelta(minutes=3 * i), *sample) for i, sample in enumerate(samples)
    ]


def _aggregate_windows(readings: list[dict]) -> list[dict]:
    rows_by_window, ids = defaultdict(list), count()
    for row in readings:
        time = row["event_time"]
        rows_by_window[
            row["sensor_id"], time.replace(minute=time.minute // 5 * 5)
        ].append(row)
    return [
        window(
            next(ids),
            *key,
            total=sum(row["vehicle_count"] for row in rows),
            speed=mean(row["avg_speed"] for row in rows),
        )
        for key, rows in rows_by_window.items()
    ]
