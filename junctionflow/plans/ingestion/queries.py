"""Queries that decode, stream and publish sensor messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.config import CRITICAL_TOPIC, RAW_TOPIC
from junctionflow.distributed.balancing import spread
from junctionflow.functions.clock import floor_timestamp
from junctionflow.functions.traffic import to_stored_speed
from junctionflow.jobs import publishing
from junctionflow.operators import ingest, messages
from junctionflow.operators.congestion import WINDOW_KEY, current_windows
from junctionflow.operators.messages import MEASUREMENT_COLUMNS
from junctionflow.plans.defaults import CRASH_TIME, NOW
from junctionflow.plans.workspace import (
    resolve_output_folder,
    stream_backlog,
    prepare_stream_workspace,
)
from junctionflow.schemas import ALERTS, ORIGIN_FIELDS, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.files import Location
from junctionflow.sources.history import History
from junctionflow.sources.replay import MessageReplay
from junctionflow.sources.store import TrafficStore
from junctionflow.sources.topics import Broker, FolderBroker
from junctionflow.streaming.drill import run_until_crash
from junctionflow.streaming.runner import Runner, await_all
from junctionflow.streaming.views import DistinctReadings


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages into typed columns, with nulls for fields that cannot be parsed."""
    decoded = messages.decode(Dataset(spark, data_dir).messages())
    return decoded.select(
        *ORIGIN_FIELDS, *MEASUREMENT_COLUMNS, F.col("msg_time").alias("ingested_at")
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    quarantine = _ingest_with_quarantine(spark, data_dir, out_dir).rejects
    value_bytes = F.octet_length("msg_value").alias("value_bytes")
    return quarantine.read().select(*ORIGIN_FIELDS, "msg_time", value_bytes, "reason")


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to valid messages in arrival order, after the stored reading IDs."""
    dataset = Dataset(spark, data_dir)
    new_readings = messages.parse_measurements(dataset.messages()).drop(
        "vehicle_count", "avg_speed"
    )
    readings_with_ids = ingest.assign_ids(new_readings, dataset.read(READINGS))
    return readings_with_ids.select(*ORIGIN_FIELDS, "id", "sensor_id", "event_time")


def traffic_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full application on the message backlog and summarize its tables per sensor."""
    return _build_sensor_summary(stream_backlog(spark, data_dir, out_dir))


def ingest_readings_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream valid messages into the readings table and return its contents."""
    store = stream_backlog(spark, data_dir, out_dir, tables=(READINGS,))
    return store.readings.scan().select(*ORIGIN_FIELDS, *READINGS.columns)


def critical_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream an alert per message under 10 km/h into the alerts table and return its contents."""
    store = stream_backlog(spark, data_dir, out_dir, tables=(ALERTS,))
    return store.alerts.scan().select(*ORIGIN_FIELDS, *ALERTS.columns)


def dedup_messages_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the message stream and return the distinct readings."""
    folder, runner = prepare_stream_workspace(spark, out_dir)
    readings = DistinctReadings(spark, folder)
    await_all(readings.start(Dataset(spark, data_dir).message_stream(), runner))
    return readings.read()


def publish_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish stored readings to the raw and critical topics, then read and decode both topics."""
    broker = FolderBroker(spark, resolve_output_folder(spark, out_dir))
    publishing.publish_readings(
        spread(Dataset(spark, data_dir).read(READINGS), ["id"]), broker
    )
    raw, critical = (
        broker.read(topic).withColumn("topic", F.lit(topic))
        for topic in (RAW_TOPIC, CRITICAL_TOPIC)
    )
    return messages.decode(raw.union(critical)).select(
        F.col("msg_offset").alias("id"),
        "topic",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        "sensor_id",
        "event_time",
        "vehicle_count",
        to_stored_speed(F.col("avg_speed")).alias("avg_speed"),
    )


def _ingest_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TrafficStore:
    store = TrafficStore(spark, resolve_output_folder(spark, out_dir))
    validated = messages.validate(Dataset(spark, data_dir).messages())
    store.rejects.load(messages.get_rejected_messages(validated), batch="dump")
    return store


def _split_backlog(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    backlog = Dataset(spark, data_dir).messages()
    is_before_cutoff = F.col("msg_time") < F.lit(cutoff)
    return backlog.filter(is_before_cutoff), backlog.filter(~is_before_cutoff)


def _union_events(store: History) -> DataFrame:
    """Union readings and alerts so that a single aggregation can count both."""
    readings = store.read(READINGS).withColumn("is_alert", F.lit(False))
    alerts = store.read(ALERTS).select(
        "sensor_id", "event_time", F.lit(True).alias("is_alert")
    )
    return readings.unionByName(alerts, allowMissingColumns=True)


def _event_counts() -> list[Column]:
    is_alert = F.col("is_alert")
    return [
        F.count_if(~is_alert).alias("readings"),
        F.count_if(is_alert).alias("alerts"),
    ]


def _count_events_per_window(store: History) -> DataFrame:
    window_start = floor_timestamp("event_time").alias("window_start")
    return _union_events(store).groupBy("sensor_id", window_start).agg(*_event_counts())


def _build_sensor_summary(store: TrafficStore) -> DataFrame:
    vehicles = F.sum("vehicle_count").alias("vehicles")
    window_totals = (
        current_windows(store.windows.read())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("windows"),
            F.count_if("is_congested").alias("congested_windows"),
            F.sum("total_vehicle_count").alias("window_vehicles"),
        )
    )
    metrics = (
        "readings",
        "alerts",
        "windows",
        "congested_windows",
        "vehicles",
        "window_vehicles",
    )
    event_totals = (
        _union_events(store).groupBy("sensor_id").agg(*_event_counts(), vehicles)
    )
    return (
        event_totals.join(window_totals, "sensor_id", "left")
        .select("sensor_id", *metrics)
        .fillna(0)
    )
