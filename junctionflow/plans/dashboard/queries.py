"""Dashboard queries. "Today" starts at local midnight and has no upper bound."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import to_local_date
from junctionflow.operators import dashboard
from junctionflow.plans.defaults import NOW, SELECTED_JUNCTIONS
from junctionflow.plans.workspace import resolve_output_folder, prepare_stream_workspace
from junctionflow.schemas import ALERTS, READINGS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.formats import write_json
from junctionflow.streaming.runner import await_all
from junctionflow.streaming.views import LiveTraffic


def live_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest reading per junction as JSON, formatted for display, and return it."""
    view = dashboard.live_traffic(Dataset(spark, data_dir).read(READINGS))
    return write_json(view, resolve_output_folder(spark, out_dir), "live_traffic")


def live_traffic_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the latest reading per junction from the message stream and return the view."""
    folder, runner = prepare_stream_workspace(spark, out_dir)
    live_view = LiveTraffic(spark, folder)
    await_all(live_view.start(Dataset(spark, data_dir).message_stream(), runner))
    return live_view.read()


def recent_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ten most recent alerts as JSON and return them."""
    view = dashboard.recent_alerts(Dataset(spark, data_dir).read(ALERTS))
    return write_json(view, resolve_output_folder(spark, out_dir), "recent_alerts")


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent alerts with speed and local time formatted as text."""
    return dashboard.with_alert_text(
        dashboard.recent_alerts(Dataset(spark, data_dir).read(ALERTS))
    )


def hourly_analytics(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    zone: str = TIME_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate today's vehicle count and mean speed by hour and junction, and write as JSON."""
    view = dashboard.hourly_analytics(
        _read_todays_readings(spark, data_dir, now, zone), zone
    )
    return write_json(view, resolve_output_folder(spark, out_dir), "hourly_analytics")


def active_sensors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the junctions that have reported today, for the chart's junction picker."""
    return dashboard.active_sensors(_read_todays_readings(spark, data_dir, now))


def volume_profile(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's 24 hourly volumes for each junction that has reported."""
    return dashboard.volume_profile(_read_todays_readings(spark, data_dir, now))


def junction_volume_profile(
    spark: SparkSession,
    data_dir: str,
    sensors: Sequence[str] = SELECTED_JUNCTIONS,
    now: datetime = NOW,
) -> DataFrame:
    """Return today's hourly series per selected junction, zero-filled if it has no readings."""
    return dashboard.build_volume_series(
        dashboard.volume_profile(_read_todays_readings(spark, data_dir, now), sensors)
    )


def _read_todays_readings(
    spark: SparkSession, data_dir: str, now: datetime, zone: str = TIME_ZONE
) -> DataFrame:
    return Dataset(spark, data_dir, zone).read(
        READINGS, first_day=to_local_date(now, zone)
    )
