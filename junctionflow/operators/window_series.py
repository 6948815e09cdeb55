"""Time series analysis of each junction's congestion windows: episodes, gaps, smoothing and trends.

These operators take the output of `current_windows`. It has at most one row per sensor every five
minutes regardless of reporting rate (about 105,000 a year), so one task can sort a sensor's series.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from junctionflow.config import WINDOW_DURATION, TIME_ZONE
from junctionflow.functions.clock import (
    local_day,
    to_micros,
    micros_between,
    shifted,
    floor_timestamp,
)
from junctionflow.functions.exact import exact

CANDIDATE_THRESHOLDS = tuple(
    map(Decimal, ("0.2", "0.4", "0.6", "1.0", "2.0", "4.0", "8.0"))
)


def _sensor_window_spec(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("sensor_id", *extra_keys).orderBy("window_start")


def _cumulative_window_spec(*extra_keys: str) -> WindowSpec:
    return _sensor_window_spec(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _micros_since_previous() -> Column:
    return micros_between(
        F.lag("window_start").over(_sensor_window_spec()), "window_start"
    )


def _with_run_ids(windows: DataFrame, continues_run: Column) -> DataFrame:
    """Add a per-sensor `run` ID that increments wherever `continues_run` is false or null."""
    with_run_starts = windows.withColumn(
        "starts_run", F.when(continues_run, 0).otherwise(1)
    )
    return with_run_starts.withColumn(
        "run", F.sum("starts_run").over(_cumulative_window_spec())
    )


def find_congestion_episodes(
    windows: DataFrame, window_duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Group consecutive congested windows into episodes, with their vehicle totals and peaks."""
    continues_run = F.lag("is_congested").over(_sensor_window_spec()) & (
        _micros_since_previous() == to_micros(window_duration)
    )
    peak = F.min(F.struct(-F.col("congestion_index"), "window_start"))
    return (
        _with_run_ids(windows, continues_run)
        .filter("is_congested")
        .groupBy("sensor_id", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max_by("window_end", "window_start").alias("episode_end"),
            F.count("*").alias("windows"),
            F.sum("total_vehicle_count").alias("vehicles"),
            F.max("congestion_index").alias("peak_index"),
            peak["window_start"].alias("peak_start"),
        )
        .drop("run")
    )


def fill_gaps(
    windows: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
    window_duration: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Return the missing windows between rows at most `max_gap` apart, with interpolated speeds."""
    gap = micros_between("before_start", "after_start")
    elapsed = F.col("elapsed")
    weighted_sum = (
        F.col("before_speed") * (gap - elapsed) + F.col("after_speed") * elapsed
    )
    step = F.lit(to_micros(window_duration)).cast("bigint")
    return (
        windows.select(
            "sensor_id",
            F.lag("window_start").over(_sensor_window_spec()).alias("before_start"),
            F.lag("avg_speed_window").over(_sensor_window_spec()).alias("before_speed"),
            F.col("window_start").alias("after_start"),
            F.col("avg_speed_window").alias("after_speed"),
        )
        .filter((gap > step) & (gap <= to_micros(max_gap)))
        .withColumn("elapsed", F.explode(F.sequence(step, gap - 1, step)))
        .select(
            "sensor_id",
            F.timestamp_micros(F.unix_micros("before_start") + elapsed).alias(
                "window_start"
            ),
            "before_start",
            "after_start",
            (exact(weighted_sum, places=2) / gap)
            .rounded(5, 2)
            .alias("estimated_speed"),
        )
    )


def smooth_index(
    windows: DataFrame,
    weight: float = 0.3,
    reset_after: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Floor the congestion index at zero and smooth it exponentially, resetting after a long gap.

    The recurrence `s = weight * x + decay * s` becomes a running sum once each term is divided by
    its power of the decay. Those powers would underflow a double, so each run is summed in blocks
    over which the decay falls to 1e-150. Contributions from more than three blocks back are too
    small to represent, so only the previous three blocks are carried forward.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = int(150 / -math.log10(decay))

    floored_index = F.greatest(F.col("congestion_index").cast("double"), F.lit(0.0))
    term = F.when(F.col("run_length") == 1, floored_index).otherwise(
        weight * floored_index
    )
    block_position = (F.col("run_length") - 1) % block_size + 1
    decay_factor = F.pow(F.lit(decay), block_position)
    block_end_value = sum(
        F.lag("in_block", block_lag * block_size, 0.0).over(_sensor_window_spec("run"))
        * decay ** (block_lag * block_size)
        for block_lag in range(3)
    )
    preceding_frame = _sensor_window_spec("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = F.coalesce(
        F.last("at_block_end", ignorenulls=True).over(preceding_frame), F.lit(0.0)
    )
    return (
        _with_run_ids(windows, _micros_since_previous() <= to_micros(reset_after))
        .withColumn(
            "run_length", F.row_number().over(_sensor_window_spec("run")).cast("bigint")
        )
        .withColumn("block", F.col("run_length") - block_position)
        .withColumn(
            "in_block",
            decay_factor
            * F.sum(term / decay_factor).over(_cumulative_window_spec("run", "block")),
        )
        .withColumn(
            "at_block_end", F.when(block_position == block_size, block_end_value)
        )
        .select(
            "sensor_id",
            "window_start",
            (F.col("in_block") + decay_factor * carryover).alias("smoothed_index"),
            "run_length",
        )
    )


def compare_week_over_week(windows: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Compute daily vehicle totals per sensor, with week-over-week growth and a 7-day rolling mean."""
    sensor_window = Window.partitionBy("sensor_id").orderBy(F.unix_date("local_day"))
    prior_week_vehicles = F.max("vehicles").over(sensor_window.rangeBetween(-7, -7))
    return (
        windows.groupBy("sensor_id", local_day("window_start", zone).alias("local_day"))
        .agg(F.sum("total_vehicle_count").alias("vehicles"))
        .withColumns(
            {
                "week_before": prior_week_vehicles,
                "growth": F.try_divide(
                    F.col("vehicles") - prior_week_vehicles, prior_week_vehicles
                ),
                "trailing_mean": F.avg("vehicles").over(
                    sensor_window.rangeBetween(-6, 0)
                ),
            }
        )
    )


def rank_congested_junctions(
    windows: DataFrame, junctions: DataFrame, top_n: int = 3, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the `top_n` most often congested junctions per district and week (starting Monday)."""
    day = local_day("window_start", zone)
    weekly_stats = (
        windows.filter("is_congested")
        .groupBy("sensor_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(
            F.count("*").alias("congested_windows"),
            F.max("congestion_index").alias("peak_index"),
        )
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("district", "week_start").orderBy(
        F.desc("congested_windows"), F.desc("peak_index"), "sensor_id"
    )
    return (
        weekly_stats.join(junctions.filter(F.col("district").isNotNull()), "sensor_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "district",
            "week_start",
            "place",
            "sensor_id",
            "congested_windows",
            "peak_index",
        )
    )


def with_alert_flag(
    windows: DataFrame,
    alerts: DataFrame,
    flag_column: str,
    skip: int = 0,
    spans: int = 1,
) -> DataFrame:
    """Flag each window whose sensor has an alert in a time range relative to the window start.

    The range is offset by `skip` window durations and is `spans` durations long. Alerts are
    pre-aggregated to two timestamps per sensor and five-minute bucket, which determine the flag for
    any window starting in that bucket. This allows a one-to-one equi-join instead of a range join.
    """
    bucket_offset = F.col("back")
    bucket = F.unix_micros(floor_timestamp("event_time")) - (
        bucket_offset.cast("bigint") + skip
    ) * to_micros(WINDOW_DURATION)
    alert_bounds = (
        alerts.withColumn("back", F.explode(F.lit(list(range(spans + 1)))))
        .groupBy("sensor_id", bucket.alias("cell"))
        .agg(
            F.max(F.when(bucket_offset < spans, F.col("event_time"))).alias(
                "near_alert"
            ),
            F.min(F.when(bucket_offset == spans, F.col("event_time"))).alias(
                "far_alert"
            ),
        )
    )
    has_alert = (
        F.col("near_alert") >= shifted("window_start", skip * WINDOW_DURATION)
    ) | (F.col("far_alert") < shifted("window_start", (skip + spans) * WINDOW_DURATION))
    return (
        windows.withColumn("cell", F.unix_micros(floor_timestamp("window_start")))
        .join(alert_bounds, ["sensor_id", "cell"], "left")
        .select(
            *windows.columns, F.coalesce(has_alert, F.lit(False)).alias(flag_column)
        )
    )


def sweep_thresholds(
    windows: DataFrame,
    alerts: DataFrame,
    thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute each index threshold's precision and recall at identifying windows with an alert."""

    def count_outcomes(threshold: Decimal) -> Column:
        is_flagged = F.col("congestion_index") > threshold
        return F.struct(
            F.lit(threshold).cast("decimal(3,1)").alias("threshold"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if("has_alert").alias("with_alert"),
            F.count_if(is_flagged & F.col("has_alert")).alias("hits"),
        )

    return (
        with_alert_flag(windows, alerts, "has_alert")
        .agg(F.array(*map(count_outcomes, thresholds)).alias("candidates"))
        .select(F.inline("candidates"))
        .withColumns(
            {
                "hit_precision": F.try_divide("hits", "flagged"),
                "hit_recall": F.try_divide("hits", "with_alert"),
            }
        )
    )
