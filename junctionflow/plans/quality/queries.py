"""Queries that find faulty sensors, lost messages and late data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctionflow.operators import (
    reconciliation,
    sensor_health,
    sketches,
    speeds,
    timeliness,
)
from junctionflow.operators.congestion import WINDOW_KEY, current_windows
from junctionflow.operators.ingest import check_constraints
from junctionflow.operators.repair import parse_export_lines
from junctionflow.plans.defaults import NOW
from junctionflow.plans.workspace import prepare_stream_workspace
from junctionflow.schemas import (
    ALERTS,
    JUNCTIONS,
    MESSAGES,
    NARROW_WINDOWS,
    READINGS,
    WINDOWS,
)
from junctionflow.sources.dataset import Dataset
from junctionflow.streaming.monitors import SilenceMonitor
from junctionflow.streaming.runner import await_all


def daily_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and newly inactive sensors per day."""
    return sensor_health.compute_daily_activity(Dataset(spark, data_dir).read(READINGS))


def approx_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors and sensor windows per day and trailing week using sketches."""
    return sketches.estimate_sensor_coverage(Dataset(spark, data_dir).read(READINGS))


def sensor_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered sensors without readings, and reported IDs that are unknown or misspelt."""
    dataset = Dataset(spark, data_dir)
    return sensor_health.audit_sensor_list(
        dataset.read(READINGS), dataset.read(JUNCTIONS)
    )


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile implausible values and clock errors per sensor and day."""
    return sensor_health.profile_data_quality(Dataset(spark, data_dir).read(READINGS))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's runs of consecutive readings with identical count and speed."""
    return sensor_health.find_stuck_runs(Dataset(spark, data_dir).read(READINGS))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings whose speed is an outlier for their junction and hour of day."""
    return speeds.detect_anomalies(Dataset(spark, data_dir).read(READINGS))


def silent_sensor_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Stream readings and return reporting gaps over two hours, including those open at `now`."""
    folder, runner = prepare_stream_workspace(spark, out_dir)
    monitor = SilenceMonitor(spark, folder)
    await_all(
        monitor.start(
            Dataset(spark, data_dir).stream(READINGS, in_portions=False), runner
        )
    )
    return monitor.read(now)


def window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed windows that differ from aggregates recomputed from stored readings."""
    dataset = Dataset(spark, data_dir)
    windows = current_windows(dataset.read(WINDOWS))
    return reconciliation.reconcile_windows(windows, dataset.read(READINGS))


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-speed readings with no alert, duplicate alerts and alerts with no reading."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_alerts(dataset.read(ALERTS), dataset.read(READINGS))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, resent and keyless messages per topic partition."""
    return reconciliation.audit_offsets(Dataset(spark, data_dir).read(MESSAGES))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incorrect message keys per sensor, which can break message ordering."""
    return reconciliation.audit_keys(Dataset(spark, data_dir).messages())


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored readings with CSV exports per day, flagging where a purge would lose data."""
    dataset = Dataset(spark, data_dir)
    exported = parse_export_lines(dataset.export_lines()).filter("is_good")
    return reconciliation.reconcile_exports(exported, dataset.read(READINGS))


def window_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find window rows that violate a schema with 32-bit totals and a congestion index below 10."""
    validated = check_constraints(
        Dataset(spark, data_dir).read(WINDOWS), NARROW_WINDOWS
    )
    return validated.filter(validated["violation"].isNotNull()).select(
        "id", *WINDOW_KEY, "total_vehicle_count", "congestion_index", "violation"
    )


def alert_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily measurement-to-alert latency with the 10-second trigger interval."""
    return timeliness.compute_alert_latency(Dataset(spark, data_dir).read(ALERTS))


def ingestion_delay_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transit delay, queueing delay and out-of-order readings per sensor."""
    return timeliness.compute_ingestion_delay(Dataset(spark, data_dir).read(READINGS))


def lateness_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings that each candidate lateness bound would have dropped from windows."""
    return timeliness.sweep_lateness_bounds(Dataset(spark, data_dir).read(READINGS))


def event_versus_processing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose volume differs between event-time and processing-time aggregation."""
    return timeliness.compare_event_and_processing_volume(
        Dataset(spark, data_dir).read(READINGS)
    )
