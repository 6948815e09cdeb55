"""Reconciliation checks that detect data lost or duplicated by the streaming jobs."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import CRITICAL_SPEED_THRESHOLD, TIME_ZONE
from junctionflow.distributed.ordering import previous_non_null, add_scan_columns
from junctionflow.functions.clock import local_day, floor_timestamp
from junctionflow.functions.traffic import reading_totals
from junctionflow.operators.congestion import WINDOW_KEY
from junctionflow.operators.messages import decode
from junctionflow.schemas import READINGS


def reconcile_windows(
    windows: DataFrame, readings: DataFrame, speed_tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find mismatches between the current windows and totals recomputed from stored readings."""
    recomputed = readings.groupBy(
        "sensor_id", floor_timestamp("event_time").alias("window_start")
    ).agg(*reading_totals())
    speed_error = F.abs(
        F.col("avg_speed_window") * F.col("readings") - F.col("speed_sum")
    )
    status = (
        F.when(F.col("total_vehicle_count").isNull(), "not_logged")
        .when(F.col("readings").isNull(), "no_readings")
        .when(F.col("total_vehicle_count") != F.col("vehicles"), "different")
        .when(speed_error > F.col("readings") * speed_tolerance, "different")
    )
    return (
        windows.join(recomputed, list(WINDOW_KEY), "full")
        .select(
            *WINDOW_KEY,
            status.alias("status"),
            F.col("total_vehicle_count").alias("logged_total"),
            F.col("vehicles").alias("recounted_total"),
            F.coalesce("readings", F.lit(0)).alias("readings"),
        )
        .filter(F.col("status").isNotNull())
    )


def reconcile_alerts(
    alerts: DataFrame,
    readings: DataFrame,
    critical_threshold: float = CRITICAL_SPEED_THRESHOLD,
) -> DataFrame:
    """Find missing or surplus alerts by sensor and event time.

    A reading stored at exactly the threshold may have been just below it before rounding, so an
    alert for it is allowed but not required.
    """
    keys = ["sensor_id", "event_time"]
    speed = F.col("avg_speed")
    alert_count = F.col("alerts")
    slow_count = F.col("slow_readings")
    borderline_count = F.col("borderline_readings")
    has_missing = alert_count < slow_count
    has_surplus = alert_count > slow_count + borderline_count
    status = F.when(has_missing, "missing_alert").when(has_surplus, "surplus_alert")
    return (
        readings.filter(speed <= critical_threshold)
        .select(*keys, "avg_speed")
        .unionByName(alerts.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(speed < critical_threshold).alias("slow_readings"),
            F.count_if(speed == critical_threshold).alias("borderline_readings"),
            F.count_if(speed.isNull()).alias("alerts"),
        )
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count missing offsets and duplicate payloads per topic partition."""
    offsets = messages.select(
        "msg_partition", "msg_offset", F.isnull("msg_key").alias("keyless")
    )
    gap = F.coalesce(F.col("msg_offset") - F.col("offset_before") - 1, F.lit(0))
    offset_stats = (
        add_scan_columns(
            offsets,
            ["msg_partition"],
            ["msg_offset"],
            offset_before=previous_non_null(F.col("msg_offset")),
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap > 0).alias("gaps"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("largest_gap"),
            F.count_if("keyless").alias("keyless"),
        )
    )
    # Payloads can be many kilobytes, so shuffle their SHA-256 digests instead.
    duplicate_counts = (
        messages.select(
            "msg_partition", F.unhex(F.sha2("msg_value", 256)).alias("digest")
        )
        .groupBy("msg_partition")
        .agg((F.count("digest") - F.count_distinct("digest")).alias("resent"))
    )
    return offset_stats.join(duplicate_counts, "msg_partition").select(
        *offset_stats.columns[:-1], "resent", "keyless"
    )


def audit_keys(messages: DataFrame) -> DataFrame:
    """Count, per sensor, messages with a missing or wrong key and the distinct partitions used.

    Only messages keyed by sensor id stay in one partition and therefore preserve their order.
    """
    key = F.col("msg_key")
    return (
        decode(messages)
        .filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(key.isNull()).alias("keyless"),
            F.count_if(key != F.col("sensor_id").cast("binary")).alias("wrong_key"),
            F.count_distinct("msg_partition").alias("partitions"),
        )
    )


def reconcile_exports(
    exported: DataFrame, stored: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Count, per day, the readings that are only stored, only exported, or both.

    `differing` counts readings in both sources where no export matches the stored row.
    `exports_conflict` counts readings whose exports differ from each other. A day is
    `safe_to_purge` if every stored reading has an identical export.
    """

    def hash_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        row_hash = F.xxhash64(*READINGS.columns).alias("content")
        return df.select(
            "id", "event_time", row_hash, F.lit(is_stored).alias("is_stored")
        )

    is_stored = F.col("is_stored")
    is_exported = F.col("is_exported")
    lacks_matching_export = is_stored & ~F.col("is_saved")
    return (
        hash_rows(stored, True)
        .union(hash_rows(exported, False))
        .groupBy("id", "event_time", "content")
        .agg(
            F.bool_or(~is_stored).alias("is_exported"),
            F.bool_or(is_stored).alias("is_stored"),
        )
        .groupBy("id")
        .agg(
            F.coalesce(
                F.min(F.when(is_stored, F.col("event_time"))), F.min("event_time")
            ),
            F.bool_or(is_stored),
            F.bool_or(is_exported),
            F.bool_or(is_stored & is_exported),
            F.count_if(is_exported) > 1,
        )
        .toDF("id", "event_time", "is_stored", "is_exported", "is_saved", "in_conflict")
        .groupBy(local_day("event_time", zone).alias("local_day"))
        .agg(
            F.count_if(is_stored & ~is_exported).alias("only_stored"),
            F.count_if(is_exported & ~is_stored).alias("only_exported"),
            F.count_if(is_stored & is_exported).alias("in_both"),
            F.count_if(lacks_matching_export & is_exported).alias("differing"),
            F.count_if("in_conflict").alias("exports_conflict"),
            (~F.bool_or(lacks_matching_export)).alias("safe_to_purge"),
        )
    )
