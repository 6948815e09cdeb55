"""Test publishing and subscribing to topics."""

import json
from collections import Counter
from datetime import UTC
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from junctionflow.operators.messages import MEASUREMENT_COLUMNS
from junctionflow.plans.ingestion import queries
from junctionflow.schemas import MESSAGES
from junctionflow.sources.topics import KafkaBroker
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    create_dataframe,
    local,
    message,
    collect_dicts,
    create_isolated_session,
)


def format_iso_timestamp(timestamp) -> str:
    return timestamp.astimezone(UTC).isoformat(timespec="microseconds")


def test_published_readings_decode_to_stored_values(spark, awkward, awkward_dir):
    published = collect_dicts(
        queries.publish_readings(
            create_isolated_session(spark, NON_DEFAULT_SPARK_CONF), awkward_dir
        )
    )
    stored = {row["id"]: row for row in awkward["sensor_readings"]}
    assert Counter((row["id"], row["topic"]) for row in published) == Counter(
        [(row_id, "traffic-raw") for row_id in stored]
        + [
            (row_id, "traffic-critical")
            for row_id, row in stored.items()
            if row["avg_speed"] < 10
        ]
    )
    for row in published:
        original = stored[row["id"]]
        assert [row[column] for column in MEASUREMENT_COLUMNS] == [
            original[c] for c in MEASUREMENT_COLUMNS
        ]
        assert row["msg_key"] == original["sensor_id"]
        assert json.loads(row["msg_value"], parse_float=Decimal) == {
            "sensor_id": original["sensor_id"],
            "timestamp": format_iso_timestamp(original["event_time"]),
            "vehicle_count": original["vehicle_count"],
            "avg_speed_kmh": original["avg_speed"],
        }


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock Spark's Kafka connector and capture the options and rows passed to it."""
    captured = {}
    record = (b"J1", b"{}", "raw", 3, 7, local("12:00"), 0)
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int"
    )

    def capture_options(reader_or_writer, **options):
        captured.update(options)
        return reader_or_writer

    monkeypatch.setattr(DataStreamReader, "options", capture_options)
    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    records_df = spark.createDataFrame([record], schema)
    monkeypatch.setattr(DataStreamReader, "load", lambda _: records_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(rows=collect_dicts(writer._df)),
    )
    return captured


def test_kafka_subscribe_reads_latest_offsets_with_bounded_partitions(spark, connector):
    messages_df = KafkaBroker(spark, "broker.invalid:9092").subscribe(
        "raw", checkpoints=""
    )
    assert collect_dicts(messages_df) == [
        message(7, b"{}", msg_partition=3, msg_key=b"J1")
    ]
    assert connector == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "250000",
    }


def test_kafka_publish_writes_keys_and_values(spark, connector):
    messages_df = create_dataframe(spark, MESSAGES, [message(7, b"{}", msg_key=b"J1")])
    KafkaBroker(spark, "broker.invalid:9092", {"kafka.acks": "all"}).publish(
        messages_df, "raw"
    )
    assert connector == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
        "topic": "raw",
        "rows": [{"key": b"J1", "value": b"{}"}],
    }
