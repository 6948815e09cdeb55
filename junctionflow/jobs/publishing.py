"""Publish readings to topics and dashboard views to JSON files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import FEED_LENGTH
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import to_local_date
from junctionflow.operators import dashboard, deployment
from junctionflow.operators.messages import MEASUREMENT_COLUMNS, route_readings
from junctionflow.schemas import ALERTS, READINGS
from junctionflow.sources.formats import write_json
from junctionflow.sources.history import History
from junctionflow.sources.topics import Broker


def publish_readings(
    readings: DataFrame, broker: Broker, num_partitions: int = 4
) -> None:
    """Send stored readings as sensor messages to the raw topic, and critical ones to both topics.

    Kafka assigns partitions and offsets itself. In a folder-backed topic, messages are
    hash-partitioned by sensor into `num_partitions`, and the reading id is used as the offset.
    """
    with_metadata = readings.withColumns(
        {
            "msg_partition": F.pmod(F.hash("sensor_id"), num_partitions),
            "msg_offset": F.col("id"),
            "msg_time": F.col("ingested_at"),
        }
    )
    routes = route_readings(with_metadata).items()
    publish_tasks = [
        partial(broker.publish, messages, topic) for topic, messages in routes
    ]
    run_concurrently(readings.sparkSession, publish_tasks)


def publish_dashboard(
    history: History,
    now: datetime,
    folder: str,
    latest_readings: DataFrame | None = None,
) -> None:
    """Write every dashboard view to `<folder>/<view>.json`, as of `now`.

    If `latest_readings` is given (one per junction, as maintained by `LiveTraffic`), a refresh
    reads only today's data, unless today has too few alerts to fill the feed.
    """
    zone = history.zone
    today = to_local_date(now, zone)
    readings = history.read(READINGS, today)
    alerts = history.read(ALERTS, today)
    if latest_readings is None:
        latest_readings = dashboard.get_latest_per_sensor(
            history.read(READINGS).select("id", *MEASUREMENT_COLUMNS)
        )
    has_enough_alerts = len(alerts.take(FEED_LENGTH)) == FEED_LENGTH
    recent_alerts = dashboard.recent_alerts(
        alerts if has_enough_alerts else history.read(ALERTS)
    )
    views = {
        "live_traffic": dashboard.build_live_view(latest_readings, zone=zone),
        "recent_alerts": dashboard.with_alert_text(recent_alerts, zone),
        "active_sensors": dashboard.active_sensors(readings),
        "hourly_analytics": dashboard.hourly_analytics(readings, zone),
        "volume_profile": dashboard.volume_profile(readings, zone=zone),
        "deployment_ranking": deployment.ranking(readings, alerts, zone=zone),
    }
    write_tasks = [
        partial(write_json, view, folder, name) for name, view in views.items()
    ]
    run_concurrently(history.spark, write_tasks)
