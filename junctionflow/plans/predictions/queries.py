"""Model queries. Those with a `cutoff` train on earlier data and predict from the cutoff onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctionflow.models import alert_models, forecasts, junction_types, speed_fits
from junctionflow.operators.congestion import current_windows
from junctionflow.plans.defaults import TRAINING_CUTOFF
from junctionflow.schemas import ALERTS, READINGS, WINDOWS
from junctionflow.sources.dataset import Dataset


def speed_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed against volume for each junction and estimate its free-flow speed."""
    return speed_fits.fit_speed_volume_model(Dataset(spark, data_dir).read(READINGS))


def hour_adjusted_junction_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each junction's baseline speed, controlling for hour of day."""
    return speed_fits.fit_hour_adjusted_speeds(Dataset(spark, data_dir).read(READINGS))


def junction_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group junctions into four clusters by daily traffic profile."""
    profiles = junction_types.build_daily_profiles(
        Dataset(spark, data_dir).read(READINGS)
    )
    return junction_types.cluster_profiles(profiles)


def next_hour_speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next-hour mean speed for each junction."""
    return forecasts.forecast_next_hour_speed(
        Dataset(spark, data_dir).read(READINGS), cutoff
    )


def week_ahead_count_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each junction's hourly traffic level for the days after the cutoff."""
    return forecasts.forecast_week_ahead_counts(
        Dataset(spark, data_dir).read(READINGS), cutoff
    )


def jam_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a critical alert within ten minutes after each window."""
    dataset = Dataset(spark, data_dir)
    return alert_models.predict_jam_risk(
        current_windows(dataset.read(WINDOWS)), dataset.read(ALERTS), cutoff
    )


def false_alert_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each alert is caused by a faulty sensor rather than a jam."""
    dataset = Dataset(spark, data_dir)
    return alert_models.predict_false_alerts(
        dataset.read(ALERTS), dataset.read(READINGS), cutoff
    )
