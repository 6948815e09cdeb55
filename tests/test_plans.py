"""Test the physical plan properties that determine whether a query scales to a large cluster."""

import re
from datetime import date

import pytest

from junctionflow.operators import congestion, dashboard, deployment, messages
from junctionflow.plans.catalog import all_queries
from junctionflow.schemas import ALERTS, MESSAGES, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.store import TrafficStore
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    plan_of,
    running_ahead,
    create_isolated_session,
)

DAY = date(2025, 3, 14)

# Queries that process rows in order within a sensor, day or topic partition.
SEQUENTIAL = [
    "alert_latency_by_day",
    "alerts_with_known_congestion",
    "assign_reading_ids",
    "daily_deployment_history",
    "ingestion_delay_by_sensor",
    "jam_recovery_time",
    "rolling_peak_hour",
    "stuck_sensor_runs",
    "sudden_speed_drops",
    "topic_offset_audit",
    "traffic_before_alert",
]


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(create_isolated_session(spark, NON_DEFAULT_SPARK_CONF), awkward_dir)


@pytest.fixture(scope="module")
def plans(request, data):
    def explain_query(name: str) -> str:
        return plan_of(all_queries()[name](data.spark, data.folder))

    with running_ahead(request, explain_query) as futures:
        yield futures


@pytest.mark.parametrize("case", SEQUENTIAL)
def test_sequential_queries_avoid_single_partition_nested_loops_and_python_udfs(
    plans, case
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas", plans[case].result()
    )


def test_ranking_pushes_down_date_filter_and_prunes_columns(data):
    plan = plan_of(deployment.scores(data.read(READINGS, DAY), data.read(ALERTS, DAY)))
    assert plan.count("GreaterThanOrEqual(event_time") == 2
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == [
        "sensor_id:string,event_time:timestamp,vehicle_count:int,avg_speed:decimal(5,2)",
        "sensor_id:string,event_time:timestamp",
    ]


def test_store_read_prunes_day_partitions(data, tmp_path):
    store = TrafficStore(data.spark, str(tmp_path)).create()
    store.load(data, (READINGS,))
    files = store.read(READINGS, DAY, DAY).inputFiles()
    assert files and all(f"local_day={DAY}" in path for path in files)


def test_filters_do_not_duplicate_json_parsing(data):
    df = messages.parse_measurements(data.read(MESSAGES)).where(
        "avg_speed < 10 AND vehicle_count > 0"
    )
    assert plan_of(df).count("from_json(StructField") == 1


def test_recent_alerts_uses_top_k_without_shuffle(data):
    plan = plan_of(dashboard.recent_alerts(data.read(ALERTS)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (dashboard.live_traffic, READINGS),
        (congestion.congestion_windows, READINGS),
        (congestion.current_windows, WINDOWS),
    ],
)
def test_partial_aggregation_precedes_single_shuffle(data, operator, table):
    _, before_shuffle = plan_of(operator(data.read(table))).split("Exchange")
    assert "partial_" in before_shuffle
