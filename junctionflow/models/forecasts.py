"""Hourly forecasts per junction, trained on data before a cutoff and scored on the rest.

Readings are aggregated to one row per sensor and hour, so the time range bounds each series' size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import VALID_SPEED_RANGE, TIME_ZONE
from junctionflow.functions import clock, traffic
from junctionflow.models.learners import fit_linear_regression
from junctionflow.sources.scratch import materialize

_TIME_SLOT_KEYS = ["hour", "is_weekend"]

# Grouping levels, from coarse to fine. Each level adds its mean residual to the current estimate.
# The mean is shrunk as if the group had `_SHRINKAGE` extra hours with zero residual.
_GROUPING_LEVELS = (
    ["sensor_id"],
    ["sensor_id", "hour"],
    ["sensor_id", *_TIME_SLOT_KEYS],
)
_SHRINKAGE = 3


def forecast_next_hour_speed(
    readings: DataFrame, cutoff: datetime, zone: str = TIME_ZONE
) -> DataFrame:
    """Predict hourly mean speed from the previous hour's speed and both hours' seasonal baselines."""
    valid_readings = readings.filter(traffic.has_valid_speed())
    hourly = _with_seasonal_baseline(
        _hourly(valid_readings, traffic.mean_speed(), cutoff, zone)
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_start")
    gap_us = clock.micros_between(F.lag("hour_start").over(sensor_window), "hour_start")
    examples = materialize(
        hourly.withColumns(
            {
                "follows": gap_us == clock.to_micros(clock.HOUR),
                "previous_speed": F.lag("actual").over(sensor_window),
                "previous_usual": F.lag("usual").over(sensor_window),
            }
        ).filter("follows")
    )
    features = ["previous_speed", "usual", "previous_usual"]
    predicted = fit_linear_regression(
        examples, features, "actual", fallback=F.col("previous_speed")
    )
    min_speed, max_speed = map(F.lit, VALID_SPEED_RANGE)
    return examples.filter(~F.col("is_training")).select(
        "sensor_id",
        "hour_start",
        "previous_speed",
        F.col("actual").alias("actual_speed"),
        F.least(F.greatest(predicted, min_speed), max_speed).alias("predicted_speed"),
    )


def forecast_week_ahead_counts(
    readings: DataFrame, cutoff: datetime, zone: str = TIME_ZONE
) -> DataFrame:
    """Predict each hour's mean vehicle count using only the sensor and calendar features.

    The comparison baseline is the sensor's mean over its training hours.
    """
    valid_readings = readings.filter(traffic.has_valid_count())
    hourly = _hourly(valid_readings, F.avg("vehicle_count"), cutoff, zone)
    sensor_mean = F.avg("known").over(Window.partitionBy("sensor_id"))
    return (
        _with_seasonal_baseline(hourly)
        .withColumn("baseline_count", F.coalesce(sensor_mean, "overall_mean"))
        .filter(~F.col("is_training"))
        .select(
            "sensor_id",
            "hour_start",
            F.col("actual").alias("actual_count"),
            "baseline_count",
            F.greatest("usual", F.lit(0.0)).alias("predicted_count"),
        )
    )


def _hourly(
    readings: DataFrame, mean_expr: Column, cutoff: datetime, zone: str
) -> DataFrame:
    """Aggregate `actual` per sensor and hour; `known` equals it before the cutoff, else null."""
    is_training = F.col("hour_start") < F.lit(cutoff)
    return materialize(
        readings.groupBy(
            "sensor_id", clock.hour_start("event_time", zone).alias("hour_start")
        )
        .agg(mean_expr.alias("actual"))
        .withColumns(
            {
                "hour": clock.local_hour("hour_start", zone),
                "is_weekend": clock.is_weekend("hour_start", zone),
                "is_training": is_training,
                "known": F.when(is_training, F.col("actual")),
            }
        )
    )


def _with_seasonal_baseline(hourly: DataFrame) -> DataFrame:
    """Add the seasonal baseline `usual` per sensor and time slot, estimated from training rows.

    The estimate starts from the citywide mean for the slot, which is also the fallback for unseen
    sensors. Sensor-level adjustments are leave-one-out for training rows to avoid target leakage.
    """
    overall_mean = hourly.agg(F.avg("known")).first()[0] or 0.0
    # Safe to broadcast: at most 48 rows (24 weekday hours and 24 weekend hours).
    city_means = F.broadcast(
        hourly.groupBy(*_TIME_SLOT_KEYS).agg(F.avg("known").alias("usual"))
    )
    estimated = hourly.join(city_means, _TIME_SLOT_KEYS).withColumns(
        {
            "usual": F.coalesce("usual", F.lit(overall_mean)),
            "overall_mean": F.lit(overall_mean),
        }
    )
    residual = F.col("known") - F.col("usual")
    for group_window in map(Window.partitionBy, _GROUPING_LEVELS):
        residual_count = F.count(residual).over(group_window) - F.col(
            "is_training"
        ).cast("int")
        residual_sum = F.zeroifnull(F.sum(residual).over(group_window)) - F.zeroifnull(
            residual
        )
        estimated = estimated.withColumn(
            "usual", F.col("usual") + residual_sum / (residual_count + _SHRINKAGE)
        )
    return estimated
