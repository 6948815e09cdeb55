"""Compute congestion windows from measurements and read their change log."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow import config
from junctionflow.functions import traffic
from junctionflow.functions.clock import to_interval_string, local_day, floor_timestamp
from junctionflow.functions.exact import exact
from junctionflow.schemas import READINGS

WINDOW_KEY = ("sensor_id", "window_start")


@dataclass(frozen=True)
class WindowRule:
    """Settings for windowing and congestion scoring.

    Windows are epoch-aligned and tumbling by default; set `slide` for sliding windows.
    `floored` clamps a negative index, caused by traffic above the speed limit, to zero.
    """

    size: timedelta = config.WINDOW_DURATION
    slide: timedelta | None = None
    capacity: int = config.CAPACITY
    speed_limit: int = config.SPEED_LIMIT
    congested_above: Decimal = config.CONGESTION_THRESHOLD
    floored: bool = False


DEFAULT_WINDOW_RULE = WindowRule()


def congestion_windows(
    measurements: DataFrame, rule: WindowRule = DEFAULT_WINDOW_RULE
) -> DataFrame:
    """Compute totals, mean speed and congestion index per sensor and window (batch or streaming).

    Only a count and sums are shuffled or kept as state; the index is derived from them.
    """
    return compute_congestion_index(aggregate_window_totals(measurements, rule), rule)


def aggregate_window_totals(
    measurements: DataFrame, rule: WindowRule, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the count and sums needed for the index, plus `extra_aggs`, per sensor and window."""
    if dict(measurements.dtypes)["avg_speed"] == READINGS.types["avg_speed"]:
        speed_aggs = [traffic.speed_sum().alias("speed_sum")]
    else:
        leading, remainder = traffic.to_exact_speed(F.col("avg_speed"))
        speed_aggs = [
            F.sum(leading).alias("speed_sum"),
            F.sum(remainder).alias("speed_rest"),
        ]
    window = F.window(
        "event_time",
        to_interval_string(rule.size),
        to_interval_string(rule.slide or rule.size),
    )
    totals = measurements.groupBy("sensor_id", window).agg(
        F.count("*").alias("readings"),
        F.sum("vehicle_count").alias("total_vehicle_count"),
        *speed_aggs,
        *extra_aggs,
    )
    bounds = [F.col("window")[end].alias(f"window_{end}") for end in ("start", "end")]
    return totals.select("sensor_id", *bounds, *totals.columns[2:])


def compute_congestion_index(totals: DataFrame, rule: WindowRule) -> DataFrame:
    """Derive the mean speed and congestion index from the output of `aggregate_window_totals`."""
    remainder = F.col("speed_rest") if "speed_rest" in totals.columns else None
    speed_totals = traffic.Speeds(F.col("speed_sum"), remainder), F.col("readings")
    index = traffic.congestion_index(
        F.col("total_vehicle_count"), *speed_totals, rule.capacity, rule.speed_limit
    )
    was_floored = index.is_negative() if rule.floored else F.lit(False)
    return totals.select(
        *totals.drop("speed_sum", "speed_rest").columns,
        traffic.rounded_mean_speed(*speed_totals).alias("avg_speed_window"),
        F.when(was_floored, 0)
        .otherwise(traffic.to_stored_index(index))
        .alias("congestion_index"),
        was_floored.alias("was_floored"),
        index.exceeds(rule.congested_above).alias("is_congested"),
    )


def current_windows(change_log: DataFrame) -> DataFrame:
    """Return the latest version of each window and its number of `versions` in the change log.

    The log stores running totals, so summing its rows would double-count vehicles. IDs are unique,
    so each column can use its own `max_by`. This keeps the plan a hash aggregate and lets Spark
    prune unused columns.
    """
    value_columns = [
        column for column in change_log.columns if column not in WINDOW_KEY
    ]
    return change_log.groupBy(*WINDOW_KEY).agg(
        *[F.max_by(column, "id").alias(column) for column in value_columns],
        F.count("*").alias("versions"),
    )


def compute_calibrated_congestion(
    readings: DataFrame,
    junctions: DataFrame,
    rule: WindowRule = DEFAULT_WINDOW_RULE,
    zone: str = config.TIME_ZONE,
) -> DataFrame:
    """Compute each sensor's daily congested window count and peak index using per-junction limits.

    The index uses the mean vehicle count instead of the sum, so frequent reporting does not inflate
    it. Missing or non-positive capacities and speed limits fall back to the values in `rule`.
    """

    def get_setting_or_default(setting: str, default: int) -> Column:
        return F.when(F.col(setting) > 0, F.col(setting)).otherwise(default)

    window_start = floor_timestamp("event_time", rule.size).alias("window_start")
    totals = readings.groupBy("sensor_id", window_start).agg(*traffic.reading_totals())
    index = traffic.congestion_index(
        exact(F.col("vehicles")) / F.col("readings"),
        traffic.Speeds(F.col("speed_sum")),
        F.col("readings"),
        capacity=get_setting_or_default("max_vehicle_count", rule.capacity),
        speed_limit=get_setting_or_default("speed_limit", rule.speed_limit),
    )
    return (
        totals.join(junctions, "sensor_id", "left")
        .groupBy("sensor_id", local_day("window_start", zone).alias("local_day"))
        .agg(
            F.count("*").alias("windows"),
            F.count_if(index.exceeds(rule.congested_above)).alias("congested_windows"),
            F.max(traffic.to_stored_index(index)).alias("peak_index"),
        )
    )
