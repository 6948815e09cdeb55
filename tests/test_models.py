"""Test models against held-out data and brute-force results, and check for temporal leakage."""

from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from junctionflow.plans.defaults import TRAINING_CUTOFF
from junctionflow.plans.predictions import queries
from tests.support import local, reading, collect_dicts, collect_tuples, write_dataset
from tests.town import PEAK_HOUR_BY_SENSOR, generate_town_tables

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
TRAIN_TEST_CUTOFF = local("2025-03-09 12:00")


@pytest.fixture(scope="module")
def town():
    return generate_town_tables()


@pytest.fixture(scope="module")
def town_dir(town, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("town"), **town)


@pytest.fixture(scope="module", params=["town_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def other_future_dir(town, tmp_path_factory):
    """Write the town dataset with rows from the cutoff onward regenerated from another seed."""

    def is_before_cutoff(row: dict) -> bool:
        return row.get("event_time", row.get("window_start")) < TRAIN_TEST_CUTOFF

    reseeded = generate_town_tables(seed=11)
    tables = {
        name: [*filter(is_before_cutoff, rows)]
        + [
            {**row, "id": row["id"] + 10**6}
            for row in reseeded[name]
            if not is_before_cutoff(row)
        ]
        for name, rows in town.items()
    }
    return write_dataset(tmp_path_factory.mktemp("other_future"), **tables)


def compute_hourly_means(readings: list[dict], column: str) -> dict[tuple, float]:
    hourly_values = defaultdict(list)
    for row in readings:
        if 0 <= row[column] <= 150:
            hourly_values[row["sensor_id"], row["event_time"].replace(minute=0)].append(
                row[column]
            )
    return {key: fmean(values) for key, values in hourly_values.items()}


def mean_absolute_error(rows: list[dict], prediction_col: str, label_col: str) -> float:
    return fmean(abs(row[prediction_col] - row[label_col]) for row in rows)


def area_under_roc(rows: list[dict], score_col: str, label_col: str) -> float:
    pos, neg = (
        [r[score_col] for r in rows if r[label_col] is label] for label in (True, False)
    )
    assert min(len(pos), len(neg)) >= 20
    assert 0 <= min(pos + neg) <= max(pos + neg) <= 1
    ranks = [np.searchsorted(sorted(neg), pos, side) for side in ("left", "right")]
    return np.mean(ranks) / len(neg)


def test_speed_forecast_beats_previous_hour_baseline(spark, folder):
    rows = collect_dicts(queries.next_hour_speed_forecast(spark, folder))
    baseline_mae = mean_absolute_error(rows, "previous_speed", "actual_speed")
    assert (
        mean_absolute_error(rows, "predicted_speed", "actual_speed")
        <= 0.95 * baseline_mae
    )


def test_count_forecast_beats_sensor_mean_baseline(spark, folder):
    rows = collect_dicts(queries.week_ahead_count_forecast(spark, folder))
    baseline_mae = mean_absolute_error(rows, "baseline_count", "actual_count")
    assert (
        mean_absolute_error(rows, "predicted_count", "actual_count")
        <= 0.75 * baseline_mae
    )
    assert min(row["predicted_count"] for row in rows) >= 0


def test_jam_risk_ranks_pre_alert_windows_higher(spark, folder):
    rows = collect_dicts(queries.jam_risk_model(spark, folder))
    assert area_under_roc(rows, "risk", "alert_follows") >= 0.85


def test_false_alert_classifier_separates_sensor_faults_from_jams(
    spark, town, town_dir
):
    rows = collect_dicts(queries.false_alert_classifier(spark, town_dir))
    assert len(rows) == len(town["critical_alerts"])
    rows = [row for row in rows if row["held_out"]]
    held_out = [
        row for row in town["critical_alerts"] if row["event_time"] >= TRAINING_CUTOFF
    ]
    assert sorted(row["alert_id"] for row in rows) == sorted(
        row["id"] for row in held_out
    )
    assert area_under_roc(rows, "fault_risk", "was_faulty") >= 0.95
    assert fmean(row["looks_faulty"] == row["was_faulty"] for row in rows) >= 0.9


def test_speed_forecast_covers_every_hour_with_previous_hour_data(
    spark, town, town_dir
):
    means = compute_hourly_means(town["sensor_readings"], "avg_speed")
    rows = collect_tuples(queries.next_hour_speed_forecast(spark, town_dir))
    assert {row[:2]: row[2:4] for row in rows} == {
        (sensor_id, hour): pytest.approx((means[sensor_id, hour - HOUR], speed))
        for (sensor_id, hour), speed in means.items()
        if hour >= TRAINING_CUTOFF and (sensor_id, hour - HOUR) in means
    }


def test_unseen_sensor_baseline_falls_back_to_global_mean(spark, town, town_dir):
    means = compute_hourly_means(town["sensor_readings"], "vehicle_count")
    training_counts = defaultdict(list)
    for (sensor_id, hour), count in means.items():
        if hour < TRAINING_CUTOFF:
            training_counts[sensor_id].append(count)
    all_counts = [count for counts in training_counts.values() for count in counts]
    rows = collect_tuples(queries.week_ahead_count_forecast(spark, town_dir))
    assert "NEW" not in training_counts
    assert {row[:2]: row[2:4] for row in rows} == {
        (sensor_id, hour): pytest.approx(
            (count, fmean(training_counts.get(sensor_id, all_counts)))
        )
        for (sensor_id, hour), count in means.items()
        if hour >= TRAINING_CUTOFF
    }


def test_jam_label_uses_alerts_from_5_to_under_15_minutes_ahead(
    spark, awkward, awkward_dir
):
    def has_upcoming_alert(sensor_id, start) -> bool:
        sensor_alerts = [
            row for row in awkward["critical_alerts"] if row["sensor_id"] == sensor_id
        ]
        return any(
            5 * MINUTE <= row["event_time"] - start < 15 * MINUTE
            for row in sensor_alerts
        )

    keys = {
        (row["sensor_id"], row["window_start"]) for row in awkward["congestion_windows"]
    }
    expected = [
        (*key, has_upcoming_alert(*key)) for key in keys if key[1] >= TRAINING_CUTOFF
    ]
    actual = collect_tuples(queries.jam_risk_model(spark, awkward_dir).drop("risk"))
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "key", "time", "prediction", "unaffected_until"),
    [
        (
            queries.next_hour_speed_forecast,
            "sensor_id",
            "hour_start",
            "predicted_speed",
            HOUR,
        ),
        (
            queries.week_ahead_count_forecast,
            "sensor_id",
            "hour_start",
            "predicted_count",
            WEEK,
        ),
        (queries.jam_risk_model, "sensor_id", "window_start", "risk", 0 * HOUR),
        (
            queries.false_alert_classifier,
            "alert_id",
            "event_time",
            "fault_risk",
            0 * HOUR,
        ),
    ],
)
def test_predictions_have_no_temporal_leakage(
    spark, town_dir, other_future_dir, query, key, time, prediction, unaffected_until
):
    original, altered = (
        {
            (row[key], row[time]): row[prediction]
            for row in collect_dicts(query(spark, data_dir))
        }
        for data_dir in (town_dir, other_future_dir)
    )
    shared = [
        k
        for k in original.keys() & altered
        if k[1] < TRAIN_TEST_CUTOFF + unaffected_until
    ]
    assert len(shared) > 100
    assert [original[k] for k in shared] == pytest.approx(
        [altered[k] for k in shared], abs=1e-6
    )


def test_junctions_cluster_by_peak_hour(spark, town, town_dir):
    clusters_df = queries.junction_profile_clusters(spark, town_dir)
    rows = {row["sensor_id"]: row for row in collect_dicts(clusters_df)}
    peak_hours = {**PEAK_HOUR_BY_SENSOR, "J0_TWIN": PEAK_HOUR_BY_SENSOR["J0"]}
    assert rows.keys() == peak_hours.keys()
    assert {row["cluster"] for row in rows.values()} == {0, 1, 2, 3}
    assert (
        len(
            {(peak_hours[sensor_id], row["cluster"]) for sensor_id, row in rows.items()}
        )
        == 4
    )

    counts = defaultdict(list)
    for row in town["sensor_readings"]:
        if 0 <= row["vehicle_count"] <= 150:
            counts[row["sensor_id"], row["event_time"].hour].append(
                row["vehicle_count"]
            )
    for sensor_id, row in rows.items():
        means = np.array([fmean(counts[sensor_id, hour] or [0]) for hour in range(24)])
        cluster_profiles = [
            r["profile"] for r in rows.values() if r["cluster"] == row["cluster"]
        ]
        centroid_offset = row["profile"] - np.mean(cluster_profiles, axis=0)
        assert row["profile"] == pytest.approx(means / means.sum())
        assert row["distance"] == pytest.approx(np.linalg.norm(centroid_offset))


def test_clusters_explain_sufficient_variance(spark, folder):
    rows = collect_dicts(queries.junction_profile_clusters(spark, folder))
    total_variance = np.var([row["profile"] for row in rows], axis=0).sum()
    assert fmean(row["distance"] ** 2 for row in rows) <= 0.65 * total_variance


def test_single_junction_forms_one_cluster(spark, town, tmp_path):
    readings = [row for row in town["sensor_readings"] if row["sensor_id"] == "J0"]
    df = queries.junction_profile_clusters(
        spark, write_dataset(tmp_path, sensor_readings=readings)
    )
    assert collect_tuples(df.drop("profile")) == [("J0", 0, 0.0)]


def fit_least_squares_levels(readings: list[dict]) -> dict[str, float]:
    """Fit hour-adjusted speeds by least squares. All sensors must be connected by shared hours."""
    sensors = sorted({row["sensor_id"] for row in readings})
    design = np.zeros((len(readings), 24 + len(sensors)))
    for design_row, row in zip(design, readings):
        design_row[[row["event_time"].hour, 24 + sensors.index(row["sensor_id"])]] = 1
    solution = np.linalg.lstsq(design, [float(row["avg_speed"]) for row in readings])[0]
    return dict(zip(sensors, solution[24:] + np.mean(design[:, :24] @ solution[:24])))


def test_adjusted_speeds_match_least_squares_per_connected_component(
    spark, awkward, tmp_path
):
    connected = [
        row for row in awkward["sensor_readings"] if 0 <= row["avg_speed"] <= 150
    ]
    evening = [
        ("E1", "21:00", 20),
        ("E1", "22:00", 50),
        ("E1", "22:30", 52),
        ("E2", "22:00", 70),
    ]
    isolated = [
        reading(-1, sensor_id, local(ts), speed=speed)
        for sensor_id, ts, speed in evening
    ]
    data_dir = write_dataset(
        tmp_path, sensor_readings=awkward["sensor_readings"] + isolated
    )
    actual_df = queries.hour_adjusted_junction_speed(spark, data_dir).drop(
        "readings", "mean_speed"
    )
    expected = fit_least_squares_levels(connected) | fit_least_squares_levels(isolated)
    assert dict(actual_df.collect()) == pytest.approx(expected)
