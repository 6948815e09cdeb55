"""Enrich alerts with preceding traffic, congestion at logging time and recovery times.

A range join would pair every alert in a traffic jam with every reading in it. Instead, alerts and
readings are unioned into one ordered sequence per sensor and scanned in a single pass.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.config import SLOW_SPEED_THRESHOLD
from junctionflow.distributed.joins import broadcast_or_salted_join, asof_join
from junctionflow.distributed.ordering import aggregate_preceding, add_scan_columns
from junctionflow.functions.clock import to_micros, micros_between, floor_timestamp
from junctionflow.functions.traffic import is_slow, mean_speed_from_totals
from junctionflow.sources.scratch import materialize


def compute_recovery_times(
    alerts: DataFrame, readings: DataFrame, slow_below: float = SLOW_SPEED_THRESHOLD
) -> DataFrame:
    """Match each alert to its sensor's first subsequent reading that is not slow, if any."""
    time_desc = (-F.unix_micros("event_time")).alias("backwards")
    id_desc = F.bitwise_not("id").alias("tie")
    alert_rows = alerts.select(
        "sensor_id", time_desc, F.lit(0).alias("kind"), id_desc, "id", "event_time"
    )
    recovery_readings = readings.filter(
        ~is_slow(F.col("avg_speed"), slow_below)
    ).select(
        "sensor_id",
        time_desc,
        F.lit(1).alias("kind"),
        id_desc,
        F.struct("event_time", "avg_speed").alias("match"),
    )
    return asof_join(
        alert_rows, recovery_readings, ["sensor_id"], ["backwards", "kind", "tie"]
    ).select(
        F.col("id").alias("alert_id"),
        "sensor_id",
        "event_time",
        F.col("match.event_time").alias("recovered_at"),
        F.col("match.avg_speed").alias("recovery_speed"),
        micros_between("event_time", "match.event_time").alias("recovery_us"),
    )


def join_congestion_as_of_alert(alerts: DataFrame, change_log: DataFrame) -> DataFrame:
    """Join each alert to its sensor's latest window version as of the time the alert was logged."""
    alert_rows = alerts.select(
        "sensor_id",
        F.col("alerted_at").alias("logged_at"),
        F.lit(1).alias("kind"),
        "id",
    )
    window_struct = F.struct(
        F.col("id").alias("window_id"),
        "window_start",
        "congestion_index",
        "is_congested",
    )
    versions = change_log.select(
        "sensor_id",
        F.col("computed_at").alias("logged_at"),
        F.lit(0).alias("kind"),
        "window_start",
        "id",
        window_struct.alias("match"),
    )
    order_by = ["logged_at", "kind", "window_start", "id"]
    return asof_join(alert_rows, versions, ["sensor_id"], order_by).select(
        F.col("id").alias("alert_id"),
        "sensor_id",
        F.col("logged_at").alias("alerted_at"),
        "match.*",
    )


def aggregate_pre_alert_traffic(
    alerts: DataFrame,
    readings: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
    slow_below: float = SLOW_SPEED_THRESHOLD,
) -> DataFrame:
    """Aggregate the sensor's traffic in the `lookback` before each alert, excluding the alert time.

    Time is split into blocks of length `lookback`. Each lookback window then combines two running
    aggregates: a forward scan of the head of the alert's block and a backward scan of the tail of
    the previous block.
    """
    block_size_us = to_micros(lookback)
    block = F.unix_micros(floor_timestamp("event_time", lookback))
    offset = F.unix_micros("event_time") - block

    def build_scan_key(scan_block: Column, is_tail: bool, position: Column) -> Column:
        return F.struct(
            scan_block.alias("block"),
            F.lit(is_tail).alias("tail"),
            position.alias("place"),
        )

    def explode_scan_keys(tail_block: Column, position: Column) -> Column:
        return F.inline(
            F.array(
                build_scan_key(block, False, position),
                build_scan_key(tail_block, True, -position),
            )
        )

    alert_blocks = alerts.select(
        "sensor_id", F.explode(F.array(block, block - block_size_us)).alias("near")
    )
    candidate_readings = broadcast_or_salted_join(
        readings.withColumn("near", block),
        materialize(alert_blocks.distinct()),
        alert_blocks.columns,
        "id",
    )
    # Shift alerts half a step earlier so the window includes its start but excludes the alert time.
    alert_rows = alerts.select(
        "sensor_id", "id", "event_time", explode_scan_keys(block, 2 * offset - 1)
    )
    reading_rows = candidate_readings.select(
        "sensor_id",
        "id",
        "vehicle_count",
        "avg_speed",
        explode_scan_keys(block + block_size_us, 2 * offset),
    )
    speed = F.col("avg_speed")
    running_aggregates = add_scan_columns(
        materialize(alert_rows.unionByName(reading_rows, allowMissingColumns=True)),
        ["sensor_id", "block", "tail"],
        ["place", "id"],
        readings=aggregate_preceding(F.sum, speed.isNotNull().cast("int")),
        slow_readings=aggregate_preceding(
            F.sum, is_slow(speed, slow_below).cast("int")
        ),
        vehicles=aggregate_preceding(F.sum, F.col("vehicle_count")),
        speed_sum=aggregate_preceding(F.sum, speed),
        max_speed=aggregate_preceding(F.max, speed),
    )
    count_columns = ("readings", "slow_readings", "vehicles")
    return (
        running_aggregates.filter(F.col("event_time").isNotNull())
        .groupBy(F.col("id").alias("alert_id"), "sensor_id", "event_time")
        .agg(
            *[
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in count_columns
            ],
            F.sum("speed_sum").alias("speed_sum"),
            F.max("max_speed").alias("max_speed"),
        )
        .select(
            "alert_id",
            "sensor_id",
            "event_time",
            *count_columns,
            mean_speed_from_totals().alias("mean_speed"),
            "max_speed",
        )
    )
