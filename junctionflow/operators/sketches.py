"""Single-pass approximate city-wide aggregates. Tasks shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import local_day, local_hour, floor_timestamp
from junctionflow.operators.speeds import SPEED_PERCENTILES

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_speed_percentiles(
    readings: DataFrame, rank_error: float = 0.002, zone: str = TIME_ZONE
) -> DataFrame:
    """Estimate speed percentiles per hour of day, with relative rank error at most `rank_error`."""
    quantiles = [percent / 100 for percent in SPEED_PERCENTILES]
    estimates = F.percentile_approx("avg_speed", quantiles, math.ceil(1 / rank_error))
    return readings.groupBy(local_hour("event_time", zone).alias("hour")).agg(
        F.count("*").alias("readings"),
        *[
            estimates[i].alias(f"speed_p{percent}")
            for i, percent in enumerate(SPEED_PERCENTILES)
        ],
    )


def estimate_sensor_coverage(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Estimate daily distinct sensors and sensor windows, and rolling 7-day distinct sensors."""

    def build_hll_sketch(*columns: Column | str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)

    def current_day_value(metric: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, metric))

    daily_sketches = readings.groupBy(local_day("event_time", zone).alias("day")).agg(
        F.count("*").alias("readings"),
        build_hll_sketch("sensor_id").alias("sensors"),
        build_hll_sketch("sensor_id", floor_timestamp("event_time")).alias("windows"),
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "age").alias("local_day"))
        .agg(
            current_day_value(F.col("readings")).alias("readings"),
            current_day_value(F.hll_sketch_estimate("sensors")).alias("sensors"),
            current_day_value(F.hll_sketch_estimate("windows")).alias("sensor_windows"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors_7d"),
        )
        .filter(F.col("readings").isNotNull())
    )


def find_frequent_alert_sensors(
    alerts: DataFrame, min_share: float = 0.01, zone: str = TIME_ZONE
) -> DataFrame:
    """Return all sensors with at least `min_share` of a day's alerts, and none below half of that.

    The top-k sketch is sized to keep the count error under a quarter of `min_share`, and the
    cutoff is three quarters of `min_share`.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    heavy_hitters = F.call_function(
        "approx_top_k", F.col("sensor_id"), top_k, max_items_tracked
    )
    return (
        alerts.groupBy(local_day("event_time", zone).alias("local_day"))
        .agg(F.count("*").alias("day_alerts"), heavy_hitters.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("sensor_id", "estimated_alerts"))
        .filter(F.col("estimated_alerts") >= 0.75 * min_share * F.col("day_alerts"))
        .select("local_day", "sensor_id", "day_alerts", "estimated_alerts")
    )
