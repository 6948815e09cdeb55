"""Queries on critical alerts and the traffic jams that trigger them."""

from pyspark.sql import DataFrame, SparkSession

from junctionflow.operators import (
    alert_context,
    cooldown,
    jam_network,
    sketches,
    speeds,
)
from junctionflow.plans.workspace import prepare_stream_workspace
from junctionflow.schemas import ALERTS, JUNCTIONS, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.streaming import monitors
from junctionflow.streaming.runner import await_all


def jam_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when traffic speed at the junction recovered after each alert."""
    dataset = Dataset(spark, data_dir)
    return alert_context.compute_recovery_times(
        dataset.read(ALERTS), dataset.read(READINGS)
    )


def alerts_with_known_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to the congestion index available as of the time it was logged."""
    dataset = Dataset(spark, data_dir)
    return alert_context.join_congestion_as_of_alert(
        dataset.read(ALERTS), dataset.read(WINDOWS)
    )


def traffic_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic in the ten minutes before each alert."""
    dataset = Dataset(spark, data_dir)
    return alert_context.aggregate_pre_alert_traffic(
        dataset.read(ALERTS), dataset.read(READINGS)
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts so that each junction's notifications are at least ten minutes apart."""
    return cooldown.throttle_alerts(Dataset(spark, data_dir).read(ALERTS))


def sudden_speed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speed drops of 20 km/h or more between consecutive readings within five minutes."""
    return speeds.detect_sudden_drops(Dataset(spark, data_dir).read(READINGS))


def co_alerting_junction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find junction pairs in a district that alerted in the same five minutes at least twice."""
    dataset = Dataset(spark, data_dir)
    return jam_network.find_co_alerting_pairs(
        dataset.read(ALERTS), dataset.read(JUNCTIONS)
    )


def jam_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of junctions that jam together, so each can be assigned a patrol."""
    dataset = Dataset(spark, data_dir)
    return jam_network.find_jam_groups(dataset.read(ALERTS), dataset.read(JUNCTIONS))


def approx_frequent_alert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which junctions raise at least 1% of each day's alerts, using a top-k sketch."""
    return sketches.find_frequent_alert_sensors(Dataset(spark, data_dir).read(ALERTS))


def jam_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the readings, emitting a row only when a junction becomes jammed or clears."""
    work_dir, runner = prepare_stream_workspace(spark, out_dir)
    monitor = monitors.JamMonitor(spark, work_dir)
    await_all(
        monitor.start(
            Dataset(spark, data_dir).stream(READINGS, in_portions=False), runner
        )
    )
    return monitor.read()


def alert_incidents_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the alert stream into incidents, which close after a gap of over five minutes."""
    work_dir, runner = prepare_stream_workspace(spark, out_dir)
    monitor = monitors.IncidentMonitor(spark, work_dir)
    await_all(monitor.start(Dataset(spark, data_dir).stream(ALERTS), runner))
    return monitor.read()


def alert_confirmation_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the alert and window streams, keeping the alerts whose window was congested."""
    dataset = Dataset(spark, data_dir)
    work_dir, runner = prepare_stream_workspace(spark, out_dir)
    confirmer = monitors.AlertConfirmer(spark, work_dir)
    await_all(confirmer.start(dataset.stream(ALERTS), dataset.stream(WINDOWS), runner))
    return confirmer.read()


def baseline_deviation_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the messages, flagging speeds below half of the junction's baseline for that hour."""
    dataset = Dataset(spark, data_dir)
    work_dir, runner = prepare_stream_workspace(spark, out_dir)
    monitor = monitors.SlownessMonitor(spark, work_dir)
    if not monitor.has_learnt():
        monitor.learn(dataset.read(READINGS))
    await_all(monitor.start(dataset.message_stream(), runner))
    return monitor.read()
