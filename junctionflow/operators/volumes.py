"""Traffic volume aggregates for planning: by hour, junction, district and city-wide."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.ordering import (
    aggregate_preceding,
    previous_non_null,
    add_scan_columns,
)
from junctionflow.functions.clock import HOUR, local_day, local_hour, to_micros
from junctionflow.functions.traffic import mean_speed_from_totals, reading_totals
from junctionflow.operators.dashboard import hourly_map_to_array, collect_hourly_map

_TOTAL_COLUMNS = ("readings", "vehicles", "speed_sum")


def _aggregate_hourly_totals(readings: DataFrame, zone: str) -> DataFrame:
    return readings.groupBy(
        "sensor_id",
        local_day("event_time", zone).alias("local_day"),
        local_hour("event_time", zone).alias("hour"),
    ).agg(*reading_totals())


def build_hourly_grid(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Return 24 hourly rows for each day a sensor reported, with zero counts for missing hours."""
    metrics = F.struct("readings", "vehicles", mean_speed_from_totals().alias("speed"))
    exploded_hours = F.posexplode(
        hourly_map_to_array(F.col("hourly"), F.lit(None))
    ).alias("hour", "found")
    return (
        _aggregate_hourly_totals(readings, zone)
        .groupBy("sensor_id", "local_day")
        .agg(collect_hourly_map(metrics).alias("hourly"))
        .select("sensor_id", "local_day", exploded_hours)
        .select(
            "sensor_id",
            "local_day",
            "hour",
            F.coalesce("found.readings", F.lit(0)).alias("readings"),
            F.coalesce("found.vehicles", F.lit(0)).alias("total_vehicles"),
            F.col("found.speed").alias("avg_hourly_speed"),
        )
    )


def find_rolling_peak(
    readings: DataFrame, duration: timedelta = HOUR, zone: str = TIME_ZONE
) -> DataFrame:
    """Find the busiest rolling window per sensor and day that starts at one of the day's readings.

    As the window start advances, a reading enters the window `duration` before its event time and
    exits just after its event time. Window totals are running sums of these deltas, which avoids
    re-aggregating every window as a sliding frame would.
    """
    event_micros = F.unix_micros("event_time")
    boundaries = F.posexplode(
        F.array(event_micros, event_micros - to_micros(duration))
    ).alias("enters", "moment")
    sign = 2 * F.col("enters").cast("bigint") - 1
    running_totals = add_scan_columns(
        readings.select("id", "sensor_id", "vehicle_count", "avg_speed", boundaries),
        ["sensor_id"],
        ["moment", "enters", "id"],
        moment_before=previous_non_null(F.col("moment")),
        readings=aggregate_preceding(F.sum, sign),
        vehicles=aggregate_preceding(F.sum, sign * F.col("vehicle_count")),
        speed_sum=aggregate_preceding(
            F.sum, sign * (F.col("avg_speed") * 100).cast("int")
        ),
    )
    is_first_exit = (F.col("enters") == 0) & ~F.col("moment").eqNullSafe(
        F.col("moment_before")
    )
    rolling_windows = running_totals.filter(is_first_exit).withColumn(
        "event_time", F.timestamp_micros("moment")
    )
    peak_candidate = F.struct(
        "vehicles",
        -F.unix_micros("event_time"),
        F.col("event_time").alias("peak_start"),
        "readings",
        (F.col("speed_sum") / (100 * F.col("readings"))).alias("mean_speed"),
    )
    return (
        rolling_windows.groupBy(
            "sensor_id", local_day("event_time", zone).alias("local_day")
        )
        .agg(F.max(peak_candidate).alias("peak"))
        .select(
            "sensor_id",
            "local_day",
            "peak.peak_start",
            "peak.vehicles",
            "peak.readings",
            "peak.mean_speed",
        )
    )


def rollup(
    readings: DataFrame, junctions: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Roll up volume and speed by junction, district, day and grand total, labelled by `level`."""
    weighted_speed_sum = F.sum(F.col("vehicle_count") * F.col("avg_speed")).alias(
        "vehicle_speeds"
    )
    weighted_speed = F.try_divide(F.col("vehicle_speeds").cast("double"), "vehicles")
    rollup_keys = ["local_day", "district", "sensor_id"]
    level = F.lit(["junction", "district", "day", "total"])[
        F.bit_count(F.grouping_id())
    ]
    return (
        readings.groupBy(local_day("event_time", zone).alias("local_day"), "sensor_id")
        .agg(*reading_totals(), weighted_speed_sum)
        .join(junctions, "sensor_id", "left")
        .rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            F.count_distinct("sensor_id").alias("sensors"),
            *[F.sum(name).alias(name) for name in (*_TOTAL_COLUMNS, "vehicle_speeds")],
        )
        .select(
            "level",
            *rollup_keys,
            "readings",
            "sensors",
            "vehicles",
            mean_speed_from_totals().alias("mean_speed"),
            weighted_speed.alias("weighted_speed"),
        )
    )


def build_district_release(
    readings: DataFrame,
    junctions: DataFrame,
    min_sensors: int = 3,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Aggregate hourly district metrics, suppressing groups with fewer than `min_sensors` sensors.

    Metrics from only one or two junctions would reveal the travel patterns of a street's residents.
    """
    is_publishable = F.col("sensors") >= min_sensors
    return (
        _aggregate_hourly_totals(readings, zone)
        .join(junctions.filter(F.col("district").isNotNull()), "sensor_id")
        .groupBy("district", "local_day", "hour")
        .agg(
            F.count("*").alias("sensors"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        )
        .select(
            "district",
            "local_day",
            "hour",
            (~is_publishable).alias("suppressed"),
            F.when(is_publishable, F.col("vehicles")).alias("vehicles"),
            F.when(is_publishable, mean_speed_from_totals()).alias("mean_speed"),
        )
    )
