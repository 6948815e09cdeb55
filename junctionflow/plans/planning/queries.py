"""Volume and speed queries over the full history."""

from pyspark.sql import DataFrame, SparkSession

from junctionflow.operators import congestion, sketches, speeds, volumes, window_series
from junctionflow.plans.workspace import resolve_output_folder
from junctionflow.schemas import JUNCTIONS, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.formats import read_csv, write_csv


def hourly_volume_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series for each junction and day on which it reported."""
    return volumes.build_hourly_grid(Dataset(spark, data_dir).read(READINGS))


def rolling_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest rolling 60-minute window per junction and day."""
    return volumes.find_rolling_peak(Dataset(spark, data_dir).read(READINGS))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily volume and speed by junction, district and city, with a grand total."""
    dataset = Dataset(spark, data_dir)
    return volumes.rollup(dataset.read(READINGS), dataset.read(JUNCTIONS))


def week_over_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume week over week using windows, which are retained longer than readings."""
    windows = congestion.current_windows(Dataset(spark, data_dir).read(WINDOWS))
    return window_series.compare_week_over_week(windows)


def public_district_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish hourly district traffic as CSV, suppressing metrics from fewer than three sensors."""
    dataset = Dataset(spark, data_dir)
    release = volumes.build_district_release(
        dataset.read(READINGS), dataset.read(JUNCTIONS)
    )
    path = write_csv(release, resolve_output_folder(spark, out_dir), "district_traffic")
    return read_csv(spark, path, release.schema)


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slow, median and free-flow speeds per junction, day of week and hour."""
    return speeds.build_weekly_profile(Dataset(spark, data_dir).read(READINGS))


def speed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the day of each junction's largest baseline speed shift, e.g. after roadworks."""
    return speeds.detect_change_points(Dataset(spark, data_dir).read(READINGS))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate city-wide speed percentiles by hour of day using a sketch."""
    return sketches.estimate_speed_percentiles(Dataset(spark, data_dir).read(READINGS))
