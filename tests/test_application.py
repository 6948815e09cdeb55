"""Tests for the streaming application: stored output, late data and failure handling."""

import os
import re
from dataclasses import replace
from datetime import datetime

import pytest

from junctionflow.config import RAW_TOPIC
from junctionflow.operators.congestion import current_windows
from junctionflow.plans.catalog import render_sql
from junctionflow.plans.deployment.queries import messages_to_deployment
from junctionflow.plans.ingestion import queries
from junctionflow.schemas import HISTORY_TABLES, MESSAGES
from junctionflow.sources.store import TrafficStore
from junctionflow.streaming import runner
from tests.support import (
    assert_same_rows,
    local,
    message,
    payload,
    reading,
    run_sql,
    write_dataset,
)


def make_reading_payload(
    time: str, count: int, speed: float = 5.0, sensor_id: str = "J1"
) -> bytes:
    return payload(sensor_id, local(time), count, speed)


@pytest.mark.parametrize(
    ("query", "audit_time", "last_column", "condition"),
    [
        (
            queries.ingest_readings_stream,
            "processing_time",
            "msg_time AS ingested_at",
            "true",
        ),
        (
            queries.critical_alerts_stream,
            "alerted_at",
            "'SPEED_BELOW_10' alert_type",
            "speed < 10",
        ),
    ],
)
def test_ingests_valid_messages(
    spark, awkward_dir, query, audit_time, last_column, condition
):
    actual = query(spark, awkward_dir).toArrow()
    expected_sql = (
        "SELECT msg_partition, msg_offset, sensor_id, event_time, vehicle_count, avg_speed, "
        f"{last_column} FROM ({render_sql('valid_messages')}) WHERE {condition}"
    )
    assert_same_rows(
        actual.drop_columns(["id", audit_time]), run_sql(awkward_dir, expected_sql)
    )
    assert len(set(actual["id"].to_pylist()) - {None}) == actual.num_rows
    assert actual[audit_time].null_count == 0


def test_pipeline_handles_invalid_and_extreme_payloads(spark, tmp_path):
    # Synthetic adversarial payloads.
    valid_payload = make_reading_payload("12:01", 1)
    bad_ids = [b"[" * 50_000, b"1e999999999", b"9" * 5000, b'{"a": 1, "a": 2}', b"\0"]
    edge_times = [
        "0001-01-01T00:00:00+14:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-12:00",
    ]
    invalid_payloads = [valid_payload.replace(b'"J1"', bad_id) for bad_id in bad_ids]
    extreme_payloads = [
        *[payload("J1", datetime.fromisoformat(time), 1, 5.0) for time in edge_times],
        *[
            make_reading_payload("12:01", 2**31 - 1, speed, "J\0/..")
            for speed in (-999.994, 999.99, 0.01)
        ],
        make_reading_payload("12:01", 1, 5e-324)[:-1]
        + b', "diag": "'
        + b"x" * 2_000_000
        + b'"}',
    ]
    messages = [
        message(*args) for args in enumerate(invalid_payloads + extreme_payloads)
    ]
    out = str(tmp_path / "out")
    scores_df = messages_to_deployment(
        spark, write_dataset(tmp_path, traffic_messages=messages), out
    )
    totals = (
        queries.traffic_stream_job(spark, str(tmp_path), out).groupBy().sum().first()
    )
    assert scores_df.count() == len(list(tmp_path.glob("out/reports/*.csv"))) + 1 == 5
    assert totals["sum(readings)"] == len(extreme_payloads)
    assert totals["sum(vehicles)"] == totals["sum(window_vehicles)"]
    assert TrafficStore(spark, out).rejects.read().count() == len(invalid_payloads)
