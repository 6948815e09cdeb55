"""Queries that compute congestion windows or read the stored ones."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.config import CLOCK_SKEW_TOLERANCE, WATERMARK_DELAY
from junctionflow.operators import congestion, window_series
from junctionflow.operators.congestion import WINDOW_KEY, WindowRule
from junctionflow.operators.messages import parse_measurements
from junctionflow.plans.workspace import stream_backlog, prepare_stream_workspace
from junctionflow.schemas import ALERTS, JUNCTIONS, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.replay import MessageReplay
from junctionflow.sources.store import TrafficStore
from junctionflow.streaming.guarded import GuardedWindows
from junctionflow.streaming.runner import parse_batch_number

_TOTAL_COLUMNS = ("readings", "total_vehicle_count")
_RATING_COLUMNS = ("avg_speed_window", "congestion_index", "is_congested")


def congestion_windows_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the messages into the window change log and return each window's latest version."""
    store = stream_backlog(spark, data_dir, out_dir, tables=(WINDOWS,))
    latest_windows = congestion.current_windows(store.read(WINDOWS))
    return latest_windows.select(
        *WINDOW_KEY, "window_end", "total_vehicle_count", *_RATING_COLUMNS
    )


def clock_guarded_windows_stream(
    spark: SparkSession,
    data_dir: str,
    watermark_delay: timedelta = WATERMARK_DELAY,
    clock_tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
) -> DataFrame:
    """Replay the backlog in six-hour batches with a watermark that clock skew cannot advance."""
    work_dir, runner = prepare_stream_workspace(spark, None)
    windows = GuardedWindows(spark, work_dir, watermark_delay, clock_tolerance)
    replay = MessageReplay(Dataset(spark, data_dir).messages(), timedelta(hours=6))
    replay.feed(
        windows.start(replay.stream, replace(runner, live=True), every=timedelta(0))
    )
    count_columns = "readings", "ahead_readings", "total_vehicle_count"
    return windows.read().select(
        *WINDOW_KEY, *count_columns, "congestion_index", "is_congested"
    )


def floored_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion windows from a message dump, with the index floored at zero."""
    readings = parse_measurements(Dataset(spark, data_dir).messages())
    windows = congestion.congestion_windows(readings, WindowRule(floored=True))
    return windows.select(
        *WINDOW_KEY, *_TOTAL_COLUMNS, "congestion_index", "was_floored", "is_congested"
    )


def rebuild_congestion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all windows from the stored readings, including late arrivals."""
    windows = congestion.congestion_windows(Dataset(spark, data_dir).read(READINGS))
    return windows.select(*WINDOW_KEY, "window_end", *_TOTAL_COLUMNS, *_RATING_COLUMNS)


def calibrated_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion per sensor and day using each junction's capacity and speed limit."""
    dataset = Dataset(spark, data_dir)
    return congestion.compute_calibrated_congestion(
        dataset.read(READINGS), dataset.read(JUNCTIONS)
    )


def current_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each window in the stored change log."""
    return congestion.current_windows(Dataset(spark, data_dir).read(WINDOWS))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive congested windows into episodes, with their length, volume and peak."""
    return window_series.find_congestion_episodes(current_windows(spark, data_dir))


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate speeds for the missing windows in gaps of up to 30 minutes."""
    return window_series.fill_gaps(current_windows(spark, data_dir))


def smoothed_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each junction's congestion index to dampen single-window outliers."""
    return window_series.smooth_index(current_windows(spark, data_dir))


def worst_junctions_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most often congested junctions per district and week."""
    junctions = Dataset(spark, data_dir).read(JUNCTIONS)
    return window_series.rank_congested_junctions(
        current_windows(spark, data_dir), junctions
    )


def congestion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate index threshold's precision and recall against the alerts."""
    alerts = Dataset(spark, data_dir).read(ALERTS)
    return window_series.sweep_thresholds(current_windows(spark, data_dir), alerts)
