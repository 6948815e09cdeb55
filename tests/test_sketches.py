"""Compare estimates with exact counts on small edge-case data and data beyond sketch capacity."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from junctionflow.plans.alerts.queries import approx_frequent_alert_sensors
from junctionflow.plans.planning.queries import approx_speed_percentiles
from junctionflow.plans.quality.queries import approx_sensor_coverage
from tests.support import local, reading, write_dataset


def many_sensors() -> dict[str, list[dict]]:
    rng = random.Random(9)
    rows = []
    for row_id in range(60_000):
        sensor = (
            int(rng.paretovariate(0.7)) if rng.random() < 0.4 else rng.randrange(30_000)
        )
        time = local("08:00") + timedelta(
            days=rng.choice([0, 6, 7]), seconds=rng.randrange(7200)
        )
        rows.append(reading(row_id, f"J{sensor}", time, speed=rng.uniform(-1, 90)))
    return {"sensor_readings": rows, "critical_alerts": rows}


@pytest.fixture(scope="module", params=["awkward", "many_sensors"])
def tables(request, awkward):
    return awkward if request.param == "awkward" else many_sensors()


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("sketched"), **tables)


def group_rows_by(rows: list[dict], key_fn) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row["event_time"])].append(row)
    return dict(groups)


def test_percentile_rank_error_is_within_one_percent(spark, tables, folder):
    by_hour = group_rows_by(tables["sensor_readings"], lambda time: time.hour)
    estimates = approx_speed_percentiles(spark, folder).collect()
    assert {row.hour: row.readings for row in estimates} == {
        h: len(r) for h, r in by_hour.items()
    }
    for hour, count, *percentiles in estimates:
        speeds = [row["avg_speed"] for row in by_hour[hour]]
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.15, 0.5, 0.85), percentiles):
            assert (
                sum(speed < estimate for speed in speeds) <= (quantile + 0.01) * count
            )
            assert (
                sum(speed <= estimate for speed in speeds) >= (quantile - 0.01) * count
            )


def test_coverage_is_within_five_percent(spark, tables, folder):
    by_day = group_rows_by(tables["sensor_readings"], lambda time: time.date())
    estimates = approx_sensor_coverage(spark, folder).collect()
    assert dict(row[:2] for row in estimates) == {
        day: len(rows) for day, rows in by_day.items()
    }
    for day, _, *approx_counts in estimates:
        week_rows = [
            row for lag in range(7) for row in by_day.get(day - timedelta(days=lag), [])
        ]
        distinct_sets = (
            {row["sensor_id"] for row in by_day[day]},
            {
                (row["sensor_id"], row["event_time"].timestamp() // 300)
                for row in by_day[day]
            },
            {row["sensor_id"] for row in week_rows},
        )
        assert approx_counts == pytest.approx(
            [len(s) for s in distinct_sets], rel=0.05, abs=2
        )


def test_frequent_sensors_are_included_and_rare_sensors_excluded(spark, tables, folder):
    estimates = approx_frequent_alert_sensors(spark, folder).collect()
    for day, alerts in group_rows_by(
        tables["critical_alerts"], lambda time: time.date()
    ).items():
        counts = Counter(alert["sensor_id"] for alert in alerts)
        day_estimates = [row for row in estimates if row.local_day == day]
        frequent_ids = {
            sensor_id for sensor_id, n in counts.items() if n >= 0.01 * len(alerts)
        }
        assert frequent_ids <= {row.sensor_id for row in day_estimates}
        for row in day_estimates:
            assert row.day_alerts == len(alerts)
            assert counts[row.sensor_id] >= 0.005 * len(alerts)
            assert abs(row.estimated_alerts - counts[row.sensor_id]) <= 0.005 * len(
                alerts
            )
