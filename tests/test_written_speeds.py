"""Test that reported speeds are used at full precision. Expected values come from `Fraction`."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from junctionflow.plans.alerts.queries import baseline_deviation_stream
from junctionflow.plans.congestion import queries
from junctionflow.schemas import MESSAGES, READINGS
from tests.support import (
    append_parquet_file,
    local,
    message,
    payload,
    reading,
    collect_tuples,
    write_dataset,
)

NOON = local("12:00")


def sent(
    windows: dict[str, list[tuple[int, float]]], first_offset: int = 0
) -> list[dict]:
    payloads = [
        payload(sensor, NOON, *r)
        for sensor, readings in windows.items()
        for r in readings
    ]
    return [message(*record) for record in enumerate(payloads, first_offset)]


def rounded(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_near_boundary_speeds_are_rounded_and_classified_correctly(spark, tmp_path):
    windows = {
        "fastest": [(1, 999.9949999999997)],
        "jammed": [(180, 29.999999999999996)],
        "on the line": [(180, 30.0)],
        "under ten": [(1, 10.004999999999999)],
    }
    data_dir = write_dataset(tmp_path, traffic_messages=sent(windows))
    df = queries.congestion_windows_stream(spark, data_dir)
    assert sorted(
        collect_tuples(df.select("sensor_id", "avg_speed_window", "is_congested"))
    ) == [
        ("fastest", Decimal("999.99"), False),
        ("jammed", Decimal("30.00"), True),
        ("on the line", Decimal("30.00"), False),
        ("under ten", Decimal("10.00"), False),
    ]


def test_congestion_metrics_match_exact_arithmetic_on_unrounded_speeds(spark, tmp_path):
    rng = random.Random(4)
    windows = {"tiny": [(90, 60.0), (90, -1.5e-30)]}
    windows["huge"] = [(2**31 - 1, -999.9949999999997)] * 3000
    for i in range(600):
        count, speed = rng.choice(
            [(180, 30), (18, 59.975), (6, 60), (6, -10.005), (6, 0.005)]
        )
        size = rng.randint(1, 3)
        ulp_offsets = [rng.choice([-5000, -1, 0, 1, 5000]) for _ in range(size)]
        windows[str(i)] = [
            (count // size, speed + n * math.ulp(speed)) for n in ulp_offsets
        ]
    expected, expected_floored = {}, set()
    for sensor_id, readings in windows.items():
        mean = sum(Fraction(repr(speed)) for _, speed in readings) / len(readings)
        index = Fraction(sum(count for count, _ in readings), 150) * (1 - mean / 60)
        expected[sensor_id] = (
            rounded(mean, 2),
            rounded(index, 4),
            index > Fraction(3, 5),
        )
        expected_floored |= {sensor_id} if index < 0 else set()

    data_dir = write_dataset(tmp_path, traffic_messages=sent(windows))
    actual = collect_tuples(queries.congestion_windows_stream(spark, data_dir))
    assert {row[0]: row[-3:] for row in actual} == expected
    floored_df = queries.floored_congestion_index(spark, data_dir).filter("was_floored")
    assert {row[0] for row in collect_tuples(floored_df)} == expected_floored


def test_deviation_warnings_use_full_precision_and_initial_baseline(spark, tmp_path):
    history = [reading(row_id, "J1", NOON, speed=40) for row_id in range(5)]
    speeds = {"J1": [(1, 19.999999999999996), (1, 20.0), (1, 20.000000000000004)]}
    data_dir = write_dataset(
        tmp_path, sensor_readings=history, traffic_messages=sent(speeds)
    )
    baseline_deviation_stream(spark, data_dir, str(tmp_path / "out"))

    append_parquet_file(
        tmp_path, READINGS, [reading(10 + n, "J1", NOON, speed=80) for n in range(5)]
    )
    append_parquet_file(tmp_path, MESSAGES, sent(speeds, first_offset=10))
    warnings = baseline_deviation_stream(spark, data_dir, str(tmp_path / "out"))
    assert sorted(collect_tuples(warnings.select("msg_offset", "usual_speed"))) == [
        (0, 40),
        (10, 40),
    ]
