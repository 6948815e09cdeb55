"""Boundary tests using readings at the rule thresholds, with hand-computed expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from junctionflow.functions.clock import within_days
from junctionflow.operators import dashboard, deployment, ingest
from junctionflow.operators.congestion import WindowRule, congestion_windows

DAY = date(2026, 5, 9)

# Sensor ID, event time (UTC), vehicle count and average speed.
MEASUREMENTS = [
    ("J1_A", "2026-05-08 18:29:59.999999", 50, 5.0),
    ("J1_A", "2026-05-08 18:30:00", 60, 10.0),
    ("J2_B", "2026-05-09 06:30:00", 90, 30.0),
    ("J2_B", "2026-05-09 06:34:59.999999", 90, 30.0),
    ("J2_B", "2026-05-09 06:35:00", 20, 15.0),
    ("J3_C", "2026-05-09 03:00:00", 100, 0.0),
    ("J4_D", "2026-05-09 01:00:00", 30, 90.0),
    ("J4_D", "2026-05-09 02:00:00", 30, 14.99),
    ("J5_JAM", "2026-05-09 04:00:00", 120, 9.996),
    ("J5_JAM", "2026-05-09 04:00:00", 10, 40.0),
    ("J6_F", "2026-05-09 18:30:00", 7, 25.0),
]


@pytest.fixture(scope="module")
def measured(spark):
    rows = [
        (
            row_id,
            sensor_id,
            datetime.fromisoformat(time).replace(tzinfo=UTC),
            count,
            speed,
        )
        for row_id, (sensor_id, time, count, speed) in enumerate(MEASUREMENTS, start=1)
    ]
    schema = "id long, sensor_id string, event_time timestamp, vehicle_count int, avg_speed double"
    return spark.createDataFrame(rows, schema)


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in df.collect()]


def test_alert_threshold_uses_unrounded_speed(measured):
    alerts_df = dashboard.recent_alerts(ingest.to_alerts(measured))
    assert collect_as_strings(alerts_df.select("place", "sensor_id", "avg_speed")) == [
        "1 J5_JAM 10.00",
        "2 J3_C 0.00",
        "3 J1_A 5.00",
    ]


def test_live_traffic_breaks_ties_by_id_and_flags_speed_below_15_as_slow(measured):
    live_df = dashboard.live_traffic(ingest.to_readings(measured)).orderBy("sensor_id")
    assert collect_as_strings(
        live_df.select("display_name", "time_text", "speed_text", "is_slow")
    ) == [
        "Junction 1_A 00:00:00 10.0 km/h True",
        "Junction 2_B 12:05:00 15.0 km/h False",
        "Junction 3_C 08:30:00 0.0 km/h True",
        "Junction 4_D 07:30:00 15.0 km/h True",
        "Junction 5_JAM 09:30:00 40.0 km/h False",
        "Junction 6_F 00:00:00 25.0 km/h False",
    ]


def test_window_at_threshold_is_not_congested(measured):
    windows_df = congestion_windows(measured).orderBy("sensor_id", "window_start")
    assert collect_as_strings(
        windows_df.select("sensor_id", "congestion_index", "is_congested")
    ) == [
        "J1_A 0.3056 False",
        "J1_A 0.3333 False",
        "J2_B 0.6000 False",
        "J2_B 0.1000 False",
        "J3_C 0.6667 True",
        "J4_D -0.1000 False",
        "J4_D 0.1500 False",
        "J5_JAM 0.5056 False",
        "J6_F 0.0272 False",
    ]


def test_window_rule_overrides_capacity_limits_and_floor(measured):
    rule = WindowRule(
        capacity=30, speed_limit=45, congested_above=Decimal("0.5"), floored=True
    )
    windows_df = congestion_windows(measured.filter(F.col("sensor_id") == "J4_D"), rule)
    sorted_df = windows_df.orderBy("window_start")
    result_df = sorted_df.select("congestion_index", "was_floored", "is_congested")
    assert collect_as_strings(result_df) == ["0.0000 True False", "0.6669 False True"]


EXPECTED_RANKING = [
    "J3_C 1 08:00 100 0.0 1 None MONITOR",
    "J5_JAM 2 09:00 130 25.0 1 10.40 DEPLOY POLICE",
    "J2_B 3 12:00 200 25.0 0 8.00 DEPLOY POLICE",
    "J1_A 4 00:00 60 10.0 0 6.00 DEPLOY POLICE",
    "J4_D 5 06:00 30 90.0 0 0.33 MONITOR",
]


@pytest.mark.parametrize(
    ("last_day", "expected"),
    [
        (DAY, EXPECTED_RANKING),
        (None, [*EXPECTED_RANKING, "J6_F 6 00:00 7 25.0 0 0.28 MONITOR"]),
    ],
)
def test_zero_speed_ranks_first_and_score_of_six_triggers_deployment(
    measured, last_day, expected
):
    df = measured.filter(within_days("event_time", DAY, last_day))
    assert (
        collect_as_strings(
            deployment.ranking(ingest.to_readings(df), ingest.to_alerts(df))
        )
        == expected
    )
