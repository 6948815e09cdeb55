"""Speed baselines, anomaly detection and change point detection per junction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.joins import broadcast_or_salted_join
from junctionflow.distributed.ordering import aggregate_preceding, add_scan_columns
from junctionflow.distributed.percentiles import percentile, rank_histogram
from junctionflow.functions.clock import (
    local_day,
    local_hour,
    to_micros,
    micros_between,
)
from junctionflow.functions.exact import integer_divide, to_wide_decimal
from junctionflow.functions.traffic import is_critical
from junctionflow.sources.scratch import materialize

# Standard traffic engineering percentiles for slow, median and free-flow speed.
SPEED_PERCENTILES = (15, 50, 85)


def _rank_speeds(
    readings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    histogram = readings.groupBy(*keys, "avg_speed").agg(
        F.count("*").alias("readings"), *extra_aggs
    )
    return rank_histogram(histogram, keys, "avg_speed")


def build_weekly_profile(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Compute exact speed percentiles and mean count per sensor, weekday (1 is Monday) and hour."""
    keys = ["sensor_id", "weekday", "hour"]
    with_time_keys = readings.withColumns(
        {
            "weekday": F.weekday(local_day("event_time", zone)) + 1,
            "hour": local_hour("event_time", zone),
        }
    )
    return (
        _rank_speeds(with_time_keys, keys, F.sum("vehicle_count").alias("vehicles"))
        .groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("vehicles") / F.sum("readings")).alias("mean_count"),
            *[
                percentile(F.col("avg_speed"), p).alias(f"speed_p{p}")
                for p in SPEED_PERCENTILES
            ],
        )
    )


def detect_anomalies(
    readings: DataFrame,
    mad_threshold: int = 5,
    min_readings: int = 10,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Return readings over `mad_threshold` MADs from the median speed for their sensor and hour.

    The median and median absolute deviation (MAD) are used because outliers would skew a mean.
    """
    keys = ["sensor_id", "hour"]
    with_hour = readings.withColumn("hour", local_hour("event_time", zone))
    abs_deviation = F.abs(F.col("avg_speed") - F.col("usual_speed"))
    median = percentile(F.col("avg_speed"), 50).over(Window.partitionBy(*keys))
    with_median = (
        _rank_speeds(with_hour, keys)
        .filter(F.col("total") >= min_readings)
        .withColumn("usual_speed", median)
    )
    baselines = (
        rank_histogram(with_median, keys, abs_deviation)
        .groupBy(*keys, "usual_speed")
        .agg(percentile(abs_deviation, 50).alias("usual_deviation"))
        .filter(F.col("usual_deviation") > 0)
    )
    return (
        broadcast_or_salted_join(with_hour, materialize(baselines), keys, "id")
        .filter(abs_deviation > mad_threshold * F.col("usual_deviation"))
        .select(
            "id",
            "sensor_id",
            "event_time",
            "avg_speed",
            "usual_speed",
            "usual_deviation",
        )
    )


def detect_sudden_drops(
    readings: DataFrame, min_drop: float = 20, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return readings at least `min_drop` km/h below the sensor's previous one, within `max_gap`.

    If a sensor has several readings with the same event time, only the highest ID is used.
    """
    # The highest ID sorts first among ties, so only that row has a strictly earlier preceding time.
    with_previous = add_scan_columns(
        readings.withColumn("highest_id_first", F.bitwise_not("id")),
        ["sensor_id"],
        ["event_time", "highest_id_first"],
        earlier=aggregate_preceding(F.max, F.struct("event_time", "id", "avg_speed")),
    )
    return with_previous.filter(
        micros_between("earlier.event_time", "event_time").between(
            1, to_micros(max_gap)
        )
        & (F.col("earlier.avg_speed") - F.col("avg_speed") >= min_drop)
    ).select(
        "id",
        "sensor_id",
        "event_time",
        "avg_speed",
        F.col("earlier.event_time").alias("previous_time"),
        F.col("earlier.avg_speed").alias("previous_speed"),
        is_critical(F.col("avg_speed")).alias("is_critical"),
    )


def detect_change_points(
    readings: DataFrame, min_segment_days: int = 3, zone: str = TIME_ZONE
) -> DataFrame:
    """Find the day that best splits each sensor's daily median speeds into two constant segments.

    Splitting n days after the k-th reduces the squared error in proportion to
    `(n * sum of the first k - k * sum of all) ** 2 / (k * (n - k))`. Unequal fractions of this
    form differ by more than `n ** -4`, so comparing them at that precision is exact.
    """
    keys = ["sensor_id", "local_day"]
    daily_medians = (
        _rank_speeds(
            readings.withColumn("local_day", local_day("event_time", zone)), keys
        )
        .groupBy(*keys)
        .agg(
            (percentile(F.col("avg_speed"), 50) * 100)
            .cast("bigint")
            .alias("hundredths")
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("local_day")
    preceding_frame = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.col("days")
    k = F.col("k")
    prefix_sum = F.col("head")
    total = F.col("total")
    splits = daily_medians.withColumns(
        {
            "days": F.count("*").over(full_frame),
            "k": F.count("*").over(preceding_frame),
            "head": F.sum("hundredths").over(preceding_frame),
            "total": F.sum("hundredths").over(full_frame),
        }
    ).filter((k >= min_segment_days) & (n - k >= min_segment_days))

    contrast = to_wide_decimal(n * prefix_sum - k * total)
    denominator = k * (n - k)
    numerator = contrast * contrast
    rank_window = Window.partitionBy("sensor_id").orderBy(
        integer_divide(numerator, denominator).desc(),
        integer_divide(
            to_wide_decimal(numerator % denominator) * (n * n) * (n * n), denominator
        ).desc(),
        "local_day",
    )
    return (
        splits.withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .select(
            "sensor_id",
            "days",
            F.col("local_day").alias("change_day"),
            (prefix_sum / (100 * k)).alias("speed_before"),
            ((total - prefix_sum) / (100 * (n - k))).alias("speed_after"),
        )
    )
