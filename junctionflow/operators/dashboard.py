"""Dashboard views: latest readings, recent alerts and hourly volumes.

The hourly views group by hour of day, so filter readings to the target day first. The dashboard
passes everything since midnight, so sensors whose clocks run ahead are still included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import FEED_LENGTH, SLOW_SPEED_THRESHOLD, TIME_ZONE
from junctionflow.functions import display
from junctionflow.functions.clock import HOURS_OF_DAY, local_hour
from junctionflow.functions.traffic import is_slow, mean_speed
from junctionflow.operators.messages import MEASUREMENT_COLUMNS


def get_latest_per_sensor(
    df: DataFrame, tie_breakers: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each sensor's latest row by event time, breaking ties by the greatest `tie_breakers`.

    Partial aggregation reduces each task's rows to one per sensor before the shuffle.
    """
    sort_columns = ["event_time", *tie_breakers]
    value_columns = [
        column for column in df.columns if column not in ("sensor_id", *sort_columns)
    ]
    latest = F.max(F.struct(*sort_columns, *value_columns)).alias("latest")
    return df.groupBy("sensor_id").agg(latest).select("sensor_id", "latest.*")


def live_traffic(
    readings: DataFrame, slow_below: float = SLOW_SPEED_THRESHOLD, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the latest reading for each junction, formatted by `build_live_view`."""
    return build_live_view(
        get_latest_per_sensor(readings.select("id", *MEASUREMENT_COLUMNS)),
        slow_below,
        zone,
    )


def build_live_view(
    latest: DataFrame, slow_below: float = SLOW_SPEED_THRESHOLD, zone: str = TIME_ZONE
) -> DataFrame:
    """Add an `is_slow` flag and display text to each junction's latest reading."""
    return latest.select(
        *MEASUREMENT_COLUMNS,
        is_slow(F.col("avg_speed"), slow_below).alias("is_slow"),
        display.display_name(F.col("sensor_id")).alias("display_name"),
        display.speed_text(F.col("avg_speed")).alias("speed_text"),
        display.format_time_of_day(F.col("event_time"), zone).alias("time_text"),
    )


def recent_alerts(alerts: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the most recent alerts across all sensors and days, with `place` 1 for the newest.

    Each task keeps only its top `limit` rows, and the ranking window sees at most `limit` in total.
    """
    newest_first = [F.desc("event_time"), F.desc("id")]
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return (
        alerts.orderBy(*newest_first)
        .limit(limit)
        .select(rank.alias("place"), *MEASUREMENT_COLUMNS)
    )


def with_alert_text(alerts: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Add each alert's speed and local date and time, formatted for the alert feed."""
    return alerts.withColumns(
        {
            "speed_text": display.speed_text(F.col("avg_speed")),
            "time_text": display.format_datetime(F.col("event_time"), zone),
        }
    )


def hourly_analytics(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Return total vehicles and mean speed, grouped and sorted by local hour of day and sensor."""
    return (
        readings.groupBy(local_hour("event_time", zone).alias("hour"), "sensor_id")
        .agg(
            F.sum("vehicle_count").alias("total_vehicles"),
            mean_speed().alias("avg_hourly_speed"),
        )
        .orderBy("hour", "sensor_id")
    )


def active_sensors(readings: DataFrame) -> DataFrame:
    """Return the distinct sensors and their display names for the junction picker."""
    sensors = readings.select("sensor_id").distinct()
    return sensors.withColumn("display_name", display.display_name(F.col("sensor_id")))


def collect_hourly_map(value: Column) -> Column:
    """Aggregate a group into a map from `hour` to `value`. Requires at most one row per hour."""
    return F.map_from_entries(F.collect_list(F.struct("hour", value)))


def hourly_map_to_array(hourly_map: Column, fill_value: Column) -> Column:
    """Convert a `collect_hourly_map` result to a 24-element array, filling gaps with `fill_value`."""
    return F.transform(
        F.lit(list(HOURS_OF_DAY)), lambda hour: F.coalesce(hourly_map[hour], fill_value)
    )


def volume_profile(
    readings: DataFrame, sensor_ids: Sequence[str] | None = None, zone: str = TIME_ZONE
) -> DataFrame:
    """Return 24 hourly `volumes` per sensor for the chart, with 0 for hours without readings.

    If `sensor_ids` is given, return exactly those sensors, zero-filling any without readings.
    """
    counts = readings.select(
        "sensor_id", local_hour("event_time", zone).alias("hour"), "vehicle_count"
    )
    if sensor_ids is not None:
        selected_ids = F.explode(F.lit(list(sensor_ids)).cast("array<string>"))
        placeholders = readings.sparkSession.range(1, numPartitions=1).select(
            selected_ids, F.lit(0), F.lit(0)
        )
        counts = counts.filter(F.col("sensor_id").isin(*sensor_ids)).union(placeholders)
    return (
        counts.groupBy("sensor_id", "hour")
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .groupBy("sensor_id")
        .agg(collect_hourly_map(F.col("vehicles")).alias("hourly"))
        .select(
            "sensor_id", hourly_map_to_array(F.col("hourly"), F.lit(0)).alias("volumes")
        )
    )


def build_volume_series(profile: DataFrame) -> DataFrame:
    """Explode a volume profile into one labeled row per sensor and hour."""
    exploded = profile.select(
        "sensor_id", F.posexplode("volumes").alias("hour", "total_vehicles")
    )
    label = display.hour_label(F.col("hour"), padded=False)
    return exploded.select(
        "sensor_id", "hour", label.alias("hour_label"), "total_vehicles"
    )
