"""Event detection: incidents, confirmed alerts, jam state changes, outages and speed anomalies.

Each operator can resume from its own previous output, which is how the streaming monitors carry
state between micro-batches.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow import config
from junctionflow.distributed.joins import broadcast_or_salted_join
from junctionflow.distributed.ordering import SlicedOrdering, previous_non_null
from junctionflow.functions import traffic
from junctionflow.functions.clock import (
    local_hour,
    to_micros,
    micros_between,
    floor_timestamp,
)
from junctionflow.schemas import ORIGIN_FIELDS
from junctionflow.sources.scratch import checkpoint

INCIDENT_GAP = timedelta(minutes=5)
OUTAGE_THRESHOLD = timedelta(hours=2)

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def build_partial_incidents(
    alerts: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Pre-aggregate alerts per sensor into `gap`-sized buckets, which cannot span two incidents.

    This bounds the number of rows per sensor and day, regardless of alert volume.
    """
    return (
        alerts.groupBy("sensor_id", floor_timestamp("event_time", gap).alias("cell"))
        .agg(
            F.min("event_time").alias("first_alert"),
            F.max("event_time").alias("last_alert"),
            F.count("*").alias("alerts"),
            F.min("avg_speed").alias("min_speed"),
            F.max("vehicle_count").alias("max_count"),
        )
        .drop("cell")
    )


def merge_incidents(
    partial_incidents: DataFrame,
    gap: timedelta = INCIDENT_GAP,
    within: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial incidents that overlap or are at most `gap` apart, per sensor and `within`."""
    sensor_window = Window.partitionBy("sensor_id", *within).orderBy("first_alert")
    idle_micros = micros_between(
        F.max("last_alert").over(sensor_window.rowsBetween(*_PRECEDING_ROWS)),
        "first_alert",
    )
    incident_start = F.when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col("first_alert")
    )
    return (
        partial_incidents.withColumn("opening", incident_start)
        .withColumn("first_alert", F.max("opening").over(sensor_window))
        .groupBy("sensor_id", "first_alert")
        .agg(
            F.max("last_alert").alias("last_alert"),
            F.sum("alerts").alias("alerts"),
            F.min("min_speed").alias("min_speed"),
            F.max("max_count").alias("max_count"),
        )
    )


def union_alerts_and_congestion(alerts: DataFrame, change_log: DataFrame) -> DataFrame:
    """Union alerts and congested windows into one schema. Window rows have a null `alert_id`."""
    alert_rows = alerts.select(
        F.col("id").alias("alert_id"),
        "sensor_id",
        "event_time",
        floor_timestamp("event_time").alias("window_start"),
    )
    congested = change_log.filter("is_congested").select(
        "sensor_id", "window_start", F.col("computed_at").alias("confirmed_at")
    )
    return alert_rows.unionByName(congested, allowMissingColumns=True)


def confirm_alerts(evidence: DataFrame) -> DataFrame:
    """Set each alert's `confirmed_at` to when its window was first flagged as congested, if ever.

    The result keeps one row per congested window so that late-arriving alerts can be confirmed.
    """
    window_key = ["sensor_id", "window_start"]
    is_alert = F.col("alert_id").isNotNull()
    first_confirmed_at = F.min("confirmed_at").alias("confirmed_at")
    congested = checkpoint(
        evidence.filter(~is_alert).groupBy(*window_key).agg(first_confirmed_at)
    )
    alerts = evidence.filter(is_alert).drop("confirmed_at")
    alerts = broadcast_or_salted_join(alerts, congested, window_key, "alert_id", "left")
    return alerts.unionByName(congested, allowMissingColumns=True)


def jam_changes(
    readings: DataFrame,
    last_changes: DataFrame | None = None,
    jam_threshold: float = config.CRITICAL_SPEED_THRESHOLD,
    clear_threshold: float = config.SLOW_SPEED_THRESHOLD,
) -> DataFrame:
    """Return the readings at which a sensor transitions to `jammed` or `clear`.

    Speeds between the thresholds leave the state unchanged (hysteresis). A sensor's initial state
    comes from `last_changes` and defaults to `clear`.
    """
    speed = F.col("avg_speed")
    reading_columns = ["id", "sensor_id", "event_time", "avg_speed"]
    states = readings.filter(
        (speed < jam_threshold) | (speed >= clear_threshold)
    ).select(
        *reading_columns,
        F.when(speed < jam_threshold, "jammed").otherwise("clear").alias("state"),
        F.lit(True).alias("is_new"),
    )
    if last_changes is not None:
        states = states.union(
            last_changes.select(*reading_columns, "state", F.lit(False))
        )

    ordering = SlicedOrdering(states, ["sensor_id"], ["is_new", "event_time", "id"])
    state_changed = F.col("state") != F.coalesce("state_before", F.lit("clear"))
    changes = ordering.scan(
        states, state_before=previous_non_null(F.col("state"))
    ).filter(state_changed | ~F.col("is_new"))
    return (
        ordering.scan(changes, previous_change=previous_non_null(F.col("event_time")))
        .filter("is_new")
        .select(*reading_columns, "state", "previous_change")
    )


def find_ended_outages(
    readings: DataFrame,
    last_seen: DataFrame | None = None,
    max_gap: timedelta = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Find gaps over `max_gap` between consecutive readings, or after a sensor's `last_seen` row.

    Such a gap cannot fit inside a `max_gap`-sized bucket, so only each bucket's first and last
    timestamps are needed.
    """
    buckets = (
        readings.groupBy(
            "sensor_id", floor_timestamp("event_time", max_gap).alias("cell")
        )
        .agg(
            F.min("event_time").alias("resumed_at"),
            F.max("event_time").alias("event_time"),
        )
        .drop("cell")
    )
    if last_seen is not None:
        buckets = buckets.unionByName(last_seen, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("resumed_at")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return buckets.select(
        "sensor_id",
        F.max("event_time").over(preceding_window).alias("silent_from"),
        "resumed_at",
    ).filter(micros_between("silent_from", "resumed_at") > to_micros(max_gap))


def find_open_outages(
    last_seen: DataFrame, now: datetime, max_gap: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find sensors whose last `event_time` is more than `max_gap` before `now`."""
    return last_seen.filter(
        micros_between("event_time", F.lit(now)) > to_micros(max_gap)
    ).select(
        "sensor_id",
        F.col("event_time").alias("silent_from"),
        F.lit(None).cast("timestamp").alias("resumed_at"),
    )


def usual_speeds(
    readings: DataFrame, min_readings: int = 5, zone: str = config.TIME_ZONE
) -> DataFrame:
    """Compute baseline totals for each sensor and hour of day with at least `min_readings`."""
    return (
        readings.groupBy("sensor_id", local_hour("event_time", zone).alias("hour"))
        .agg(*traffic.reading_totals())
        .filter(F.col("readings") >= min_readings)
        .drop("vehicles")
    )


def filter_unusually_slow(
    measurements: DataFrame, baseline: DataFrame, zone: str = config.TIME_ZONE
) -> DataFrame:
    """Keep measurements below half of their sensor's baseline speed for that hour."""
    scaled_speed = traffic.to_exact_speed(F.col("avg_speed")).times(
        2 * F.col("readings")
    )
    with_hour = measurements.withColumn("hour", local_hour("event_time", zone))
    return (
        broadcast_or_salted_join(
            with_hour, baseline, ["sensor_id", "hour"], "msg_offset"
        )
        .filter(scaled_speed.short_of(F.col("speed_sum")).exact().exceeds(0))
        .select(
            *ORIGIN_FIELDS,
            "sensor_id",
            "event_time",
            "avg_speed",
            traffic.mean_speed_from_totals().alias("usual_speed"),
        )
    )
